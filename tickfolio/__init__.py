"""Market time-series and portfolio analytics on PySpark.

Exports the core pipeline API, from file ingestion to risk snapshots. See the subpackages for everything else.
"""

import sys

from pyspark import cloudpickle

from tickfolio.batch import document_parts, run_batch, value_documents
from tickfolio.operators.drawdown import drawdown_series
from tickfolio.operators.per_symbol import RunningState, apply_per_symbol
from tickfolio.operators.risk import latest_prices, symbol_risk
from tickfolio.operators.rolling import (
    return_risk_metrics,
    rolling_metrics,
    rolling_statistics,
    rolling_volatility,
)
from tickfolio.operators.rollup import portfolio_rollup
from tickfolio.operators.valuation import position_metrics
from tickfolio.sources.clean_csv import read_inferred_ticks, read_uniform_ticks
from tickfolio.sources.portfolio_json import PortfolioDocuments
from tickfolio.sources.tick_store import TickStore

__all__ = [
    "PortfolioDocuments",
    "RunningState",
    "TickStore",
    "apply_per_symbol",
    "document_parts",
    "drawdown_series",
    "latest_prices",
    "portfolio_rollup",
    "position_metrics",
    "read_inferred_ticks",
    "read_uniform_ticks",
    "return_risk_metrics",
    "rolling_metrics",
    "rolling_statistics",
    "rolling_volatility",
    "run_batch",
    "symbol_risk",
    "value_documents",
]

# Pickle by value so that helpers running in Python workers are serialized with their tasks. Executors
# need numpy, pandas and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
