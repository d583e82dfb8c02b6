"""Value positions at their symbol's last price.

Market data is first aggregated to one row per symbol by `latest_prices` or `symbol_risk`, so each symbol's
metrics are computed once regardless of how many portfolios hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickfolio.functions.columns import quoted_columns
from tickfolio.functions.money import market_value
from tickfolio.plans.lookup import Lookup


def build_risk_lookup(risk: DataFrame | Lookup) -> Lookup:
    """Build a reusable lookup of the `symbol_risk` columns needed for valuation, with a `highest_price` metric."""
    if isinstance(risk, Lookup):
        return risk
    max_abs_price = expr("coalesce(max(abs(last_price)), 0d)")
    return Lookup(
        risk.select("symbol", "last_price", "volatility", "drawdown"),
        "symbol",
        highest_price=max_abs_price,
    )


def join_market_data(
    positions: DataFrame, market_data: DataFrame | Lookup
) -> DataFrame:
    """Left join positions to `market_data` on symbol. Unmatched positions get NULL market columns."""
    return (
        market_data
        if isinstance(market_data, Lookup)
        else Lookup(market_data, "symbol")
    ).join(positions)


def position_values(positions: DataFrame, market_data: DataFrame | Lookup) -> DataFrame:
    """Add the `market_data` columns and `value`: quantity times `last_price`, rounded to whole cents."""
    return join_market_data(positions, market_data).withColumn(
        "value", market_value("last_price", "quantity")
    )


def position_metrics(positions: DataFrame, risk: DataFrame | Lookup) -> DataFrame:
    """Add `value`, and the symbol's `volatility` and `drawdown` from `symbol_risk`, to every position."""
    valued_positions = position_values(positions, build_risk_lookup(risk))
    return valued_positions.select(
        *quoted_columns(positions), "value", "volatility", "drawdown"
    )


def unpriced_positions(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the positions that have no price in `latest_prices`, with the reason in `cause`."""
    cause_sql = "CASE WHEN symbol IS NULL THEN 'no_symbol' WHEN last_ts IS NULL THEN 'no_ticks' ELSE 'no_last_price' END"
    unpriced = join_market_data(positions, prices).filter("last_price IS NULL")
    return unpriced.select(*quoted_columns(positions), expr(cause_sql).alias("cause"))
