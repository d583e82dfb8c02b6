"""Append-only metrics that are emitted once per tick on arrival and never restated.

The stream must arrive in `seq` order. A tick is *late*, and excluded from calculations, if its symbol already has
a later timestamp. State is stored in a table and each load runs the sliced batch window functions, so unlike a
per-key state function this does not send all of a skewed symbol's ticks to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from tickfolio.operators.drawdown import rows_with_drawdown
from tickfolio.operators.feeds import concat_tables
from tickfolio.operators.profile import mark_late
from tickfolio.operators.rolling import (
    DEFAULT_WINDOW,
    PRICE_METRICS,
    with_return,
    with_statistics,
)
from tickfolio.operators.ticks import positive_ticks, series_ticks
from tickfolio.plans.moments import validate_window
from tickfolio.plans.scratch import materialize
from tickfolio.plans.series import Series
from tickfolio.streaming.tables import AppendTable, KeyedTable
from tickfolio.streaming.updater import Updater

_TICK_SCHEMA = "seq long, symbol string, ts timestamp_ntz"


def _union_with_state(df: DataFrame, state: KeyedTable, load_id: int) -> DataFrame:
    """Union a load's ticks, flagged `fresh`, with the stored state for the same symbols and add a `late` flag."""
    new_ticks = series_ticks(df).selectExpr(
        "seq", "symbol", "ts", "price", "true AS fresh"
    )
    stored_ticks = state.current(load_id).join(
        new_ticks.select("symbol").distinct(), "symbol", "left_semi"
    )
    return materialize(
        mark_late(
            concat_tables(new_ticks, stored_ticks.selectExpr("*", "false AS fresh"))
        )
    )


class LiveRollingMetrics(Updater):
    """Compute `rolling_metrics` for each tick on arrival. The state holds each symbol's last `window` ticks."""

    def __init__(self, spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW):
        metrics_schema = f"{_TICK_SCHEMA}, late boolean, ret double, ma double, std double, sharpe double"
        self.window = validate_window(window)
        self.metrics = AppendTable(spark, f"{folder}/metrics", metrics_schema)
        self.tails = KeyedTable(
            spark, f"{folder}/tails", f"{_TICK_SCHEMA}, price double", ["symbol"]
        )
        super().__init__(folder, self.tails)

    def update(self, df: DataFrame, load_id: int) -> None:
        ticks = _union_with_state(df, self.tails, load_id)
        series = Series(ticks.filter("NOT late"), order=("seq",), lookback=self.window)
        returns_df = with_return(series.rows(), series).withColumn(
            "in_tail", series.among_last(self.window)
        )
        metrics_df = materialize(
            with_statistics(returns_df, series, self.window, PRICE_METRICS)
        )
        self.metrics.append(
            concat_tables(series.own_rows(metrics_df), ticks.filter("late")).filter(
                "fresh"
            ),
            load_id,
        )
        self.tails.upsert(metrics_df.filter("in_tail"), load_id)

    def result(self) -> DataFrame:
        return self.metrics.read(before=self.next_load()).drop("load")


class DrawdownAlerts(Updater):
    """Emit an alert when a symbol falls more than `depth` below its peak, at most once per peak.

    The state holds one row per symbol: its last tick's timestamp, its peak, and whether that peak triggered an alert.
    """

    def __init__(self, spark: SparkSession, folder: str, depth: float = 0.1):
        self.depth = depth
        self.alerts = AppendTable(
            spark,
            f"{folder}/alerts",
            f"{_TICK_SCHEMA}, price double, peak double, drawdown double",
        )
        self.peaks = KeyedTable(
            spark,
            f"{folder}/peaks",
            f"{_TICK_SCHEMA}, price double, alerted boolean",
            ["symbol"],
        )
        super().__init__(folder, self.peaks)

    def update(self, df: DataFrame, load_id: int) -> None:
        # The state row summarizes all history as one synthetic tick with the latest timestamp and the peak price.
        ticks = _union_with_state(positive_ticks(df), self.peaks, load_id)
        series = Series(ticks.filter("NOT late"), order=("seq",))
        is_breach = col("alerted") | (col("drawdown") < -self.depth)
        peaks = materialize(
            series.own_rows(rows_with_drawdown(series))
            .groupBy("symbol", "peak")
            .agg(
                F.min(
                    when(is_breach, struct("seq", "ts", "price", "drawdown", "fresh"))
                ).alias("first_breach"),
                F.max("seq").alias("seq"),
                F.max("ts").alias("ts"),
            )
        )
        self.alerts.append(
            peaks.select("symbol", "peak", "first_breach.*").filter("fresh"), load_id
        )
        peak_state = expr(
            "max(struct(peak AS price, seq, ts, first_breach IS NOT NULL AS alerted)) AS state"
        )
        self.peaks.upsert(
            peaks.groupBy("symbol").agg(peak_state).select("symbol", "state.*"), load_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read(before=self.next_load()).drop("load")
