"""Backtests of trading strategies over each symbol's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    lit,
    log,
    max_by,
    try_divide,
    var_pop,
)

from tickfolio.functions.numbers import finite_or_null
from tickfolio.operators.rolling import DEFAULT_WINDOW
from tickfolio.operators.ticks import positive_ticks
from tickfolio.plans.moments import validate_window, mean, with_moments
from tickfolio.plans.series import CONTEXT, SLICE, Series


def moving_average_backtest(
    ticks: DataFrame, window: int = DEFAULT_WINDOW, margin: float = 1e-6
) -> DataFrame:
    """Backtest a strategy that is long only after ticks that exceed the moving average by more than `margin`.

    Returns one row per symbol with a positive price: tick and entry counts, strategy and buy-and-hold log returns,
    the Sharpe ratio of per-tick returns, and the maximum drawdown. Transaction costs are ignored. Each slice of
    a long series is aggregated independently, and the results are then combined in time order.
    """
    slice_window = Window.partitionBy("symbol").orderBy(SLICE)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    symbol_window = Window.partitionBy("symbol")
    return (
        _summarize_slices(ticks, validate_window(window), margin)
        .withColumn("start", coalesce(F.sum("gain").over(preceding_window), lit(0.0)))
        .withColumn(
            "earlier_high", F.max(col("start") + col("high")).over(preceding_window)
        )
        .withColumn(
            "average",
            try_divide(
                F.sum("gain").over(symbol_window), F.sum("earnings").over(symbol_window)
            ),
        )
        .withColumn(
            "squares",
            expr(
                "earnings * (variance + pow(try_divide(gain, earnings) - average, 2))"
            ),
        )
        .groupBy("symbol")
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.sum("entries").alias("entry_count"),
            expr("coalesce(sum(gain), 0d) AS log_return"),
            _log_ratio(max_by("last_price", SLICE), F.max("first_price")).alias(
                "hold_log_return"
            ),
            expr("if(min(worst) < max(best), max(average), NULL) AS average"),
            expr("try_divide(sum(squares), sum(earnings) - 1) AS variance"),
            expr(
                "expm1(least(0d, min(fall), min(start + low - earlier_high))) AS max_drawdown"
            ),
        )
        .selectExpr(
            *("symbol", "tick_count", "entry_count", "log_return", "hold_log_return"),
            "try_divide(average, sqrt(variance)) AS sharpe",
            "max_drawdown",
        )
    )


def _summarize_slices(ticks: DataFrame, window: int, margin: float) -> DataFrame:
    """Compute each slice's return statistics and the high, low and maximum drawdown of its log equity, rebased to 0."""
    series = Series(
        positive_ticks(ticks.select("symbol", "ts", "seq", "price")), lookback=window
    )
    is_long = coalesce(col("price") - mean("price", window) > margin, lit(False))
    log_return = _log_ratio(col("price"), lag("price").over(series.window))
    return (
        with_moments(series.rows(), series, ["price"], [window])
        .withColumn("held", is_long)
        .withColumns(
            {
                "was_held": lag("held").over(series.window),
                "move": log_return,
                "ends_slice": lead("price").over(series.window).isNull(),
            }
        )
        .filter(f"NOT {CONTEXT}")
        .withColumn(
            "earned", expr("CASE was_held WHEN true THEN move WHEN false THEN 0d END")
        )
        .withColumn("equity", F.sum("earned").over(series.so_far))
        .withColumn("peak", greatest(F.max("equity").over(series.so_far), lit(0.0)))
        .groupBy("symbol", SLICE)
        .agg(
            count("*").alias("ticks"),
            expr("count_if(held AND was_held IS NOT TRUE) AS entries"),
            expr("max(price) FILTER (WHERE was_held IS NULL) AS first_price"),
            expr("max(price) FILTER (WHERE ends_slice) AS last_price"),
            count("earned").alias("earnings"),
            F.sum("earned").alias("gain"),
            var_pop("earned").alias("variance"),
            F.min("earned").alias("worst"),
            F.max("earned").alias("best"),
            F.max("peak").alias("high"),
            F.min("equity").alias("low"),
            expr("min(equity - peak) AS fall"),
        )
    )


def _log_ratio(price: Column, base: Column) -> Column:
    """Return ln(price / base), even when the ratio overflows or underflows a double."""
    return coalesce(finite_or_null(log(price / base)), log(price) - log(base))
