"""Per-symbol daily return vectors, used as input to the correlation and factor models."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from tickfolio.operators.bars import daily_returns
from tickfolio.plans.calendar import Calendar
from tickfolio.plans.scratch import materialize_with_metrics
from tickfolio.plans.sizes import repartition_small_input


class ReturnVectors(NamedTuple):
    """Daily returns of `count` symbols. `rows` holds each `symbol` and its `vector`, one entry per `calendar` date."""

    rows: DataFrame
    count: int
    calendar: Calendar


def unit_return_vectors(ticks: DataFrame, min_days: int = 40) -> ReturnVectors:
    """Build a centered, unit-norm return vector for each symbol with at least `min_days` daily returns.

    Missing returns are filled with 0, and constant vectors are dropped. The dot product of two vectors is
    their Pearson correlation.
    """
    returns = daily_returns(ticks).withColumn(
        "days", F.count("*").over(Window.partitionBy("symbol"))
    )
    calendar = Calendar(
        returns.filter(col("days") >= min_days).select("symbol", "trade_date", "ret")
    )
    vectors = (
        calendar.vectors("ret", gap=0.0)
        .filter("array_min(ret) < array_max(ret)")
        .selectExpr(
            "*", "aggregate(ret, 0d, (total, x) -> total + x) / size(ret) AS centre"
        )
        .selectExpr(
            "*",
            "sqrt(aggregate(ret, 0d, (total, x) -> total + (x - centre) * (x - centre))) AS length",
        )
        .selectExpr(
            "symbol",
            "if(length > 0, transform(ret, x -> (x - centre) / length), NULL) AS vector",
        )
    )
    materialized, metrics = materialize_with_metrics(vectors, count=F.count("vector"))
    return ReturnVectors(
        materialized.filter("vector IS NOT NULL"), metrics["count"], calendar
    )


def return_series(ticks: DataFrame, min_days: int) -> DataFrame:
    """Collect date-ordered `dates` and `returns` arrays for each symbol with at least `min_days` daily returns."""
    series = (
        daily_returns(ticks)
        .groupBy("symbol")
        .agg(expr("sort_array(collect_list(struct(trade_date, ret))) AS days"))
        .filter(size("days") >= min_days)
        .selectExpr("symbol", "days.trade_date AS dates", "days.ret AS returns")
    )
    return repartition_small_input(series, "symbol", size("returns"))
