"""Signals based on rolling statistics: moving average crossovers, return outliers and Sharpe ratio rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, max_by, row_number, when

from tickfolio.functions.times import trade_date
from tickfolio.operators.risk import is_end_of_day
from tickfolio.operators.rolling import DEFAULT_WINDOW, with_return, with_statistics
from tickfolio.plans.moments import validate_window
from tickfolio.plans.series import CONTEXT, SLICE, Series
from tickfolio.sources.tick_store import TickStore, price_slices


def _compute_statistics(
    ticks: DataFrame | TickStore, window: int, lookback: int, **statistics: str
) -> tuple[Series, DataFrame]:
    series = price_slices(ticks, lookback)
    return series, with_statistics(
        with_return(series.rows(), series), series, window, statistics
    )


def ma_crossovers(
    ticks: DataFrame | TickStore, window: int = DEFAULT_WINDOW, margin: float = 1e-6
) -> DataFrame:
    """Return the ticks where the price crosses its moving average.

    A price within `margin` of the average counts as neither above nor below it, however long it stays there.
    """
    series, stats = _compute_statistics(
        ticks, window, validate_window(window), ma="moving_average"
    )
    ma_diff = col("price") - col("ma")
    direction = when(ma_diff > margin, "up").when(ma_diff < -margin, "down")
    transitions = (
        stats.withColumn("direction", direction)
        .filter(f"direction IS NOT NULL AND NOT {CONTEXT}")
        .withColumn("before", lag("direction").over(series.window))
        .filter("NOT (before <=> direction)")
    )
    if series.is_sliced:
        # A slice's first direction is a crossover only if earlier slices ended in the opposite direction. Put each
        # slice's first and last transitions in one small window partition per symbol; partition the rest by slice.
        is_slice_boundary = (
            col("before").isNull() | lead("seq").over(series.window).isNull()
        )
        boundary_window = Window.partitionBy("symbol", "meeting").orderBy("ts", "seq")
        transitions = transitions.withColumn(
            "meeting", when(is_slice_boundary, -1).otherwise(col(SLICE))
        ).withColumn(
            "before", coalesce("before", lag("direction").over(boundary_window))
        )
    return transitions.filter("before != direction").select(
        "seq", "symbol", "ts", "price", "ma", "direction"
    )


def return_outliers(
    ticks: DataFrame | TickStore, window: int = DEFAULT_WINDOW, threshold: float = 3.0
) -> DataFrame:
    """Find ticks whose absolute return exceeds `threshold` rolling standard deviations, with the ratio as `score`.

    `next_ret` distinguishes a bad tick, which reverts immediately, from a real price jump.
    """
    series, stats = _compute_statistics(
        ticks, window, validate_window(window) + 1, score="point_sharpe"
    )
    return (
        stats.withColumns(
            {
                "next_ret": lead("ret").over(series.window),
                "reported": series.owns_next_row,
            }
        )
        .filter(col("reported") & (F.abs("score") > threshold))
        .select("seq", "symbol", "ts", "price", "ret", "score", "next_ret")
    )


def daily_sharpe_leaders(
    ticks: DataFrame | TickStore, top: int = 10, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return each day's `top` symbols, ranked by the rolling Sharpe ratio at their last tick of the day.

    Ratios are compared to six decimals and ties are broken by symbol, so floating-point noise cannot reorder them.
    """
    series, stats = _compute_statistics(
        ticks, window, validate_window(window), sharpe="rolling_sharpe"
    )
    rank_window = Window.partitionBy("trade_date").orderBy(
        F.round("sharpe", 6).desc(), "symbol"
    )
    return (
        stats.select("*", trade_date())
        .withColumn("closes", is_end_of_day(series))
        .filter(f"closes AND NOT {CONTEXT}")
        .groupBy("symbol", "trade_date")
        .agg(max_by("sharpe", SLICE).alias("sharpe"))
        .filter("sharpe IS NOT NULL")
        .select(
            "trade_date",
            row_number().over(rank_window).alias("place"),
            "symbol",
            "sharpe",
        )
        .filter(col("place") <= top)
    )
