"""Drawdowns from each symbol's running peak price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, struct, when

from tickfolio.functions.returns import relative_change
from tickfolio.plans.series import TICK_ORDER, Series, prefix_max
from tickfolio.sources.tick_store import TickStore, as_series, price_slices


def rows_with_drawdown(series: Series, prior_peak_col: str | None = None) -> DataFrame:
    """Return the series rows with `peak` and `drawdown` columns added.

    If the series continues from history that is not in the table, `prior_peak_col` supplies that history's peak.
    """
    peaks = [
        F.max("price").over(series.so_far),
        "_peak",
        *([prior_peak_col] if prior_peak_col else []),
    ]
    df = (
        series.rows(_peak=prefix_max("price"))
        .withColumn("peak", greatest(*peaks))
        .drop("_peak")
    )
    return df.withColumn("drawdown", relative_change("price", "peak"))


def drawdown_series(
    ticks: DataFrame | TickStore, order: Sequence[str] = TICK_ORDER
) -> DataFrame:
    """Add `peak` (the running maximum price) and `drawdown` (`price / peak - 1`) to every tick of a series."""
    series = as_series(ticks, order)
    return series.own_rows(rows_with_drawdown(series))


def drawdown_episodes(ticks: DataFrame | TickStore) -> DataFrame:
    """Return one row per run of consecutive positive prices below a prior peak, with its trough and recovery.

    Each tick is tagged with the most recent preceding tick that set or matched the peak. Grouping by that tag
    collects one episode and its recovery tick, so episodes of any length benefit from partial aggregation.
    """
    series = price_slices(ticks)
    tick = struct("price", "ts", "seq")
    is_positive = col("price") > 0
    preceding_window = series.window.rowsBetween(Window.unboundedPreceding, -1)
    positive_rows = series.rows(_top=prefix_max(when(is_positive, tick))).filter(
        is_positive
    )
    ticks_with_peak = positive_rows.withColumn(
        "top", greatest(F.max(tick).over(preceding_window), "_top")
    )
    return (
        series.own_rows(ticks_with_peak)
        .selectExpr(
            "symbol",
            "ts",
            "price",
            "top.seq AS peak_seq",
            "top.ts AS peak_ts",
            "top.price AS peak_price",
        )
        .groupBy("symbol", "peak_seq", "peak_ts", "peak_price")
        .agg(
            expr("min(struct(price, ts)).ts AS trough_ts"),
            expr("min(price) / peak_price - 1 AS depth"),
            expr("count_if(price < peak_price) AS tick_count"),
            expr("max(ts) FILTER (WHERE price >= peak_price) AS recovered_ts"),
        )
        .filter("tick_count > 0")
    )
