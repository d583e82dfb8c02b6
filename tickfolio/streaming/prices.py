"""Latest prices, bars and trading sessions from the tick stream.

All three merge partial aggregates, so arrival order does not matter and late ticks are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, when, window

from tickfolio.operators.bars import finalize_bars, merge_bars, build_partial_bars
from tickfolio.operators.ticks import in_series, series_ticks
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize
from tickfolio.streaming.tables import KeyedTable, footprint, within
from tickfolio.streaming.updater import Updater

TICK_TYPE = "struct<ts timestamp_ntz, seq long, price double>"


class LatestPrices(Updater):
    """Maintain each symbol's latest tick and tick count. Spark's state store holds one row per symbol."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "symbol string, seq long, ts timestamp_ntz, price double, tick_count long"
        )
        self.prices = KeyedTable(spark, f"{folder}/prices", schema, ["symbol"])
        super().__init__(folder, self.prices)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            series_ticks(stream)
            .groupBy("symbol")
            .agg(
                expr("max(struct(ts, seq, price)) AS latest"),
                count("*").alias("tick_count"),
            )
            .select("symbol", "latest.*", "tick_count")
        )

    def update(self, df: DataFrame, load_id: int) -> None:
        self.prices.upsert(df, load_id)

    def result(self) -> DataFrame:
        return self.prices.current()


class PriceBars(Updater):
    """Maintain OHLC bars, updating them for arbitrarily late ticks.

    Unbounded lateness rules out a watermark, so the stored table serves as the state. Each load reads back only
    the bars it affects.
    """

    def __init__(self, spark: SparkSession, folder: str, minutes: int = 5):
        schema = f"""symbol string, bar_start timestamp_ntz, first_tick {TICK_TYPE}, high double, low double,
                     last_tick {TICK_TYPE}, tick_count long"""
        self.minutes = minutes
        self.bars = KeyedTable(
            spark,
            f"{folder}/bars",
            schema,
            ["symbol", "bar_start"],
            dated_by="bar_start",
        )
        super().__init__(folder, self.bars)

    def update(self, df: DataFrame, load_id: int) -> None:
        bar_start = window("ts", f"{self.minutes} minutes")["start"].alias("bar_start")
        new_bars = Lookup(
            build_partial_bars(df, bar_start),
            *self.bars.keys,
            cells=footprint("bar_start"),
        )
        pruning_filter = within(new_bars.figures["cells"])
        stored_bars = self.bars.current(
            load_id,
            lambda bars: new_bars.join(bars.filter(pruning_filter), "left_semi"),
        )
        self.bars.upsert(
            merge_bars(new_bars.table.unionByName(stored_bars), "bar_start"), load_id
        )

    def result(self) -> DataFrame:
        return finalize_bars(self.bars.current(), "bar_start")


class ActivitySessions(Updater):
    """Sessionize each symbol's ticks, starting a new session after a gap of more than `gap_minutes`.

    Ticks in a tumbling window of that length always share a session, so each load is pre-aggregated to one interval
    per window. These are merged with the stored sessions within the gap, which may combine two existing sessions.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        schema = "symbol string, first_ts timestamp_ntz, last_ts timestamp_ntz, tick_count long"
        self.gap = f"{gap_minutes} minutes"
        self.sessions = KeyedTable(
            spark,
            f"{folder}/sessions",
            schema,
            ["symbol", "first_ts"],
            dated_by="last_ts",
        )
        super().__init__(folder, self.sessions)

    def update(self, df: DataFrame, load_id: int) -> None:
        new_intervals = materialize(
            df.filter(in_series())
            .groupBy("symbol", window("ts", self.gap))
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                count("*").alias("tick_count"),
            )
            .selectExpr("symbol", "first_ts", "last_ts", "tick_count", "true AS fresh")
        )
        cutoffs = new_intervals.groupBy("symbol").agg(
            expr(f"min(first_ts) - INTERVAL {self.gap} AS reach")
        )
        cutoff_lookup = Lookup(cutoffs, "symbol", cells=footprint("reach"))

        def filter_merge_candidates(sessions: DataFrame) -> DataFrame:
            recent_sessions = sessions.filter(
                within(cutoff_lookup.figures["cells"], and_later=True)
            )
            return (
                cutoff_lookup.join(recent_sessions, "inner")
                .filter("last_ts >= reach")
                .drop("reach")
            )

        stored_sessions = self.sessions.current(load_id, filter_merge_candidates)
        window_spec = Window.partitionBy("symbol").orderBy(
            "first_ts", "last_ts", "fresh"
        )
        previous_end = F.max("last_ts").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_session = col("first_ts") <= previous_end + expr(f"INTERVAL {self.gap}")
        intervals = materialize(
            new_intervals.unionByName(stored_sessions.selectExpr("*", "false AS fresh"))
            .withColumn("start", when(is_same_session, None).otherwise(col("first_ts")))
            .withColumn("start", F.max("start").over(window_spec))
        )
        merged_sessions = intervals.groupBy(
            "symbol", col("start").alias("first_ts")
        ).agg(
            F.max("last_ts").alias("last_ts"),
            F.sum("tick_count").alias("tick_count"),
            bool_or("fresh").alias("fresh"),
        )
        superseded_sessions = intervals.filter("NOT fresh AND first_ts != start").drop(
            "start"
        )
        self.sessions.upsert(
            merged_sessions.filter("fresh"), load_id, delete=superseded_sessions
        )

    def result(self) -> DataFrame:
        return self.sessions.current()
