"""Exact monetary totals in a single pass, without a preliminary scan for the largest amount."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickfolio.functions.money import ExactSumAggregator
from tickfolio.functions.numbers import finite_sql
from tickfolio.plans.scratch import materialize_with_metrics

_MAX_AMOUNT = "_largest"


class Totals(NamedTuple):
    """A materialized `table` of totals, the aggregator that produced it (`ledger`), and global metrics (`figures`)."""

    table: DataFrame
    ledger: ExactSumAggregator
    figures: dict[str, Any]


def max_amount_metric(*amounts: str) -> Column:
    """Return an aggregate for the largest finite absolute value in `amounts`, as required by `materialize_totals`."""
    abs_amounts_sql = ", ".join(f"abs({finite_sql(amount)})" for amount in amounts)
    return expr(f"max(greatest({abs_amounts_sql}, 0d)) AS {_MAX_AMOUNT}")


def materialize_totals(
    build_totals: Callable[[ExactSumAggregator], DataFrame], **metric_exprs: Column
) -> Totals:
    """Materialize `build_totals(aggregator)` with enough precision. The aggregation must include `max_amount_metric`.

    The first pass assumes typical amounts and records the largest. It is rerun only if more limbs are required.
    """
    aggregator = ExactSumAggregator(0)
    while True:
        totals_df, metrics = materialize_with_metrics(
            build_totals(aggregator),
            **metric_exprs,
            **{_MAX_AMOUNT: F.max(_MAX_AMOUNT)},
        )
        required_aggregator = ExactSumAggregator(metrics[_MAX_AMOUNT] or 0)
        if required_aggregator.limbs <= aggregator.limbs:
            return Totals(totals_df.drop(_MAX_AMOUNT), aggregator, metrics)
        aggregator = required_aggregator
