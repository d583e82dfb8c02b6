"""OHLC (open, high, low, close) bars and the daily series derived from them.

A daily series has one row per date, so window and array sizes are bounded by the number of dates rather
than by the symbol's tick volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, struct, xxhash64

from tickfolio.functions.returns import relative_change
from tickfolio.functions.times import trade_date
from tickfolio.operators.rolling import PRICE_METRICS, with_return, with_statistics
from tickfolio.operators.ticks import positive_ticks, priced_ticks
from tickfolio.plans.moments import validate_window
from tickfolio.plans.series import Series


def build_partial_bars(ticks: DataFrame, period: Column) -> DataFrame:
    """Aggregate ticks into one partial bar per symbol and `period`, which can be merged with later data."""
    tick = struct("ts", "seq", "price")
    return (
        priced_ticks(ticks)
        # Spark uses sort-based aggregation for structs, which is much faster if the first key distinguishes groups.
        .groupBy(xxhash64("symbol", period).alias("_group"), "symbol", period)
        .agg(
            F.min(tick).alias("first_tick"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(tick).alias("last_tick"),
            count("*").alias("tick_count"),
        )
        .drop("_group")
    )


def merge_bars(bars: DataFrame, period_col: str) -> DataFrame:
    """Merge partial bars with the same symbol and period."""
    return bars.groupBy("symbol", period_col).agg(
        F.min("first_tick").alias("first_tick"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("last_tick").alias("last_tick"),
        F.sum("tick_count").alias("tick_count"),
    )


def finalize_bars(bars: DataFrame, period_col: str) -> DataFrame:
    """Convert partial bars to `open`, `high`, `low`, `close` and `tick_count` columns."""
    return bars.selectExpr(
        "symbol",
        period_col,
        "first_tick.price AS open",
        "high",
        "low",
        "last_tick.price AS close",
        "tick_count",
    )


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Return one bar for each symbol and `trade_date` with a priced tick."""
    return finalize_bars(build_partial_bars(ticks, trade_date()), "trade_date")


def daily_closes(ticks: DataFrame) -> DataFrame:
    """Return the last finite price per symbol and `trade_date` as `close`."""
    return daily_bars(ticks).select("symbol", "trade_date", "close")


def daily_rolling_metrics(ticks: DataFrame, window: int = 5) -> DataFrame:
    """Compute rolling metrics over daily closes, so symbols with different tick volumes are comparable."""
    series = Series(
        daily_closes(ticks).withColumnRenamed("close", "price"),
        ["trade_date"],
        longest=0,
    )
    metrics = with_statistics(
        with_return(series.rows(), series),
        series,
        validate_window(window),
        PRICE_METRICS,
    )
    return series.own_rows(metrics).withColumnRenamed("price", "close")


def daily_returns(ticks: DataFrame) -> DataFrame:
    """Compute `ret` between each symbol's consecutive positive closes, from `previous_date` to `trade_date`."""
    date_window = Window.partitionBy("symbol").orderBy("trade_date")
    return (
        daily_closes(positive_ticks(ticks))
        .select(
            "symbol",
            "trade_date",
            lag("trade_date").over(date_window).alias("previous_date"),
            relative_change("close", lag("close").over(date_window)).alias("ret"),
        )
        .filter("previous_date IS NOT NULL")
    )
