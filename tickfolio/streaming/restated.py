"""Metrics that are restated when late ticks arrive.

After each load, the results match a full batch run over all ticks received so far. For each symbol, a load
reprocesses history only as far back as its earliest tick requires.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
)

from tickfolio.functions.numbers import finite_or_null
from tickfolio.functions.returns import zero_filled_change
from tickfolio.functions.times import trade_date
from tickfolio.operators.drawdown import rows_with_drawdown
from tickfolio.operators.feeds import concat_tables
from tickfolio.operators.risk import is_end_of_day, full_window_volatility
from tickfolio.operators.rolling import (
    DEFAULT_WINDOW,
    PRICE_METRICS,
    with_return,
    with_statistics,
)
from tickfolio.operators.ticks import series_ticks
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.moments import validate_window
from tickfolio.plans.scratch import materialize
from tickfolio.plans.series import CONTEXT, SLICE, Series, is_small
from tickfolio.streaming.tables import AppendTable, KeyedTable, footprint, within
from tickfolio.streaming.updater import Updater

_STATE_COLUMNS = ["trade_date", "last_ts", "tick_count", "peak", "drawdown", "tail"]


class ReplayRange(NamedTuple):
    """The range of history that a load must reprocess."""

    #: Each symbol's latest daily state that the load does not invalidate, if any.
    states: DataFrame
    #: The existing and `fresh` ticks after that state, each with the state's peak as `earlier_peak`.
    ticks: Series
    #: Filters any DataFrame with `symbol` and `ts` columns to the same range.
    narrow: Callable[[DataFrame], DataFrame]


class TickHistory:
    """Store all ticks received so far and an end-of-day state snapshot for each day a symbol traded.

    A state holds the cumulative tick count, peak and maximum drawdown, and the last `window + 1` prices as
    `tail`. Processing can resume from any snapshot. Each day also stores its opening state as `opened`, and each
    symbol's most recent state is stored separately in `latest`, so a load never reads days before its earliest tick.
    """

    def __init__(self, spark: SparkSession, folder: str, window: int):
        state_schema = """trade_date date, last_ts timestamp_ntz, tick_count long, peak double, drawdown double,
                   tail array<double>"""
        days_schema = f"symbol string, {state_schema}, opened struct<{state_schema}>"
        ticks_schema = "seq long, symbol string, ts timestamp_ntz, price double"
        self.tail_length = validate_window(window) + 1
        self.ticks = AppendTable(spark, f"{folder}/ticks", ticks_schema, dated_by="ts")
        self.days = KeyedTable(
            spark,
            f"{folder}/days",
            days_schema,
            ["symbol", "trade_date"],
            dated_by="last_ts",
        )
        self.latest = KeyedTable(spark, f"{folder}/latest", days_schema, ["symbol"])

    def add(self, ticks: DataFrame, load_id: int) -> ReplayRange:
        """Append a load's ticks and recompute the affected daily states."""
        self.ticks.append(series_ticks(ticks), load_id)
        replay = (
            self._rewind(load_id)
            if self.ticks.loads(before=load_id)
            else self._from_start(load_id)
        )
        states = materialize(self._day_states(replay))
        self.days.upsert(states, load_id)
        self.latest.upsert(states.filter("is_latest"), load_id)
        return replay

    def _from_start(self, load_id: int) -> ReplayRange:
        """Build the initial load's replay range. With no state to resume from, it needs no lookup or filtering."""
        ticks = self.ticks.read_loads(load_id).selectExpr(
            "seq",
            "symbol",
            "ts",
            "price",
            "true AS fresh",
            "double(NULL) AS earlier_peak",
        )
        empty_states = self.latest.versions(load_id).select(
            "symbol", *_STATE_COLUMNS, "opened"
        )
        return ReplayRange(
            empty_states, Series(ticks, lookback=self.tail_length - 1), lambda df: df
        )

    def _rewind(self, load_id: int) -> ReplayRange:
        min_ts_df = (
            self.ticks.read_loads(load_id)
            .groupBy("symbol")
            .agg(F.min("ts").alias("since"))
        )
        affected_symbols = Lookup(min_ts_df, "symbol", cells=footprint("since"))
        pruning_filter = within(affected_symbols.figures["cells"], and_later=True)
        state = struct(*_STATE_COLUMNS, "opened")
        # Resume from the most recent state before the load's earliest tick. This is the symbol's latest state,
        # or else the closing or opening state of its first trading day on or after that tick's date.
        affected_days = affected_symbols.join(
            self.days.versions(load_id).filter(pruning_filter), "inner"
        ).filter("trade_date >= date(since)")
        state_versions = concat_tables(
            affected_days.withColumn("first", struct("trade_date", -col("load"))),
            affected_symbols.join(self.latest.versions(load_id), "inner").withColumn(
                "newest", col("load")
            ),
            affected_symbols.table,
        )
        candidates = state_versions.groupBy("symbol", "since").agg(
            max_by(state, "newest").alias("latest"),
            min_by(state, "first").alias("first"),
        )
        opening_state = when(
            expr("first.opened IS NOT NULL"),
            col("first.opened").withField("opened", lit(None)),
        )
        valid_states = (
            when(col(name)["last_ts"] < col("since"), col(name))
            for name in ("latest", "first")
        )
        start_states = Lookup(
            candidates.select(
                "symbol", coalesce(*valid_states, opening_state).alias("state")
            ),
            "symbol",
        )

        def filter_to_range(df: DataFrame) -> DataFrame:
            return start_states.join(df.filter(pruning_filter), "inner").filter(
                "state IS NULL OR ts > state.last_ts"
            )

        stored_ticks = self.ticks.read(before=load_id + 1)
        ticks = filter_to_range(stored_ticks).selectExpr(
            "seq",
            "symbol",
            "ts",
            "price",
            f"load = {load_id} AS fresh",
            "state.peak AS earlier_peak",
        )
        # The range filter only drops rows, but Spark's join size estimate does not account for that.
        series = Series(
            stored_ticks if is_small(stored_ticks) else ticks,
            lookback=self.tail_length - 1,
        ).of(ticks)
        return ReplayRange(
            start_states.table.filter("state IS NOT NULL").select("symbol", "state.*"),
            series,
            filter_to_range,
        )

    def _day_states(self, replay: ReplayRange) -> DataFrame:
        def build_tail_sql(array_col: str, count: int | str = self.tail_length) -> str:
            return f"slice({array_col}, greatest(size({array_col}) - {count} + 1, 1), {self.tail_length})"

        # Add the date first so that peaks, lagged prices and end-of-day flags are computed in one pass.
        series = replay.ticks.of(replay.ticks.table.select("*", trade_date()))
        lag_cols = {
            f"back_{n}": lag("price", n).over(series.window)
            for n in range(self.tail_length - 1, 0, -1)
        }
        ticks = rows_with_drawdown(series, "earlier_peak").withColumns(
            {**lag_cols, "closes": is_end_of_day(series)}
        )
        # Numeric columns allow hash aggregation, whereas aggregating an array would sort all ticks a second time.
        closing_exprs = (
            f"max_by({price}, {SLICE}) FILTER (WHERE closes)"
            for price in (*lag_cols, "price")
        )
        daily_df = (
            ticks.filter(f"NOT {CONTEXT}")
            .groupBy("symbol", "trade_date")
            .agg(
                F.max("ts").alias("last_ts"),
                F.count("*").alias("tick_count"),
                F.max("peak").alias("peak"),
                F.min("drawdown").alias("drawdown"),
                expr(f"array({', '.join(closing_exprs)}) AS tail"),
            )
            .withColumn("restated", lit(True))
        )
        window_spec = Window.partitionBy("symbol").orderBy("last_ts")
        cumulative_cols = {
            "tick_count": F.sum("tick_count").over(window_spec),
            "drawdown": F.min("drawdown").over(window_spec),
            "replayed": F.sum(expr("if(restated, tick_count, 0)")).over(window_spec),
            "resumed": first(expr("if(restated, array(), tail)")).over(window_spec),
        }
        # If too few ticks have been replayed to fill `tail`, take the remaining prices from the starting state.
        replayed_tail = build_tail_sql(
            "tail", f"int(least(replayed, {self.tail_length}))"
        )
        states = (
            concat_tables(daily_df, replay.states)
            .withColumns(cumulative_cols)
            .withColumn("tail", expr(f"resumed || {replayed_tail}"))
            .withColumn("tail", expr(build_tail_sql("tail")))
        )
        # If ticks were only appended to an existing day, preserve its opening state.
        is_same_day = lag("trade_date").over(window_spec) == col("trade_date")
        opening_state = when(is_same_day, lag("opened").over(window_spec)).otherwise(
            lag(struct(*_STATE_COLUMNS)).over(window_spec)
        )
        snapshots = states.withColumns(
            {
                "opened": opening_state,
                "is_latest": lead("last_ts").over(window_spec).isNull(),
            }
        )
        return snapshots.filter("restated").select(
            "symbol", *_STATE_COLUMNS, "opened", "is_latest"
        )


class SymbolRisk(Updater):
    """Maintain `symbol_risk` incrementally."""

    def __init__(self, spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW):
        schema = "symbol string, tick_count long, last_price double, volatility double, drawdown double"
        self.window = window
        self.history = TickHistory(spark, folder, window)
        self.risk = KeyedTable(spark, f"{folder}/symbol_risk", schema, ["symbol"])
        super().__init__(folder, self.risk)

    def update(self, df: DataFrame, load_id: int) -> None:
        self.history.add(df, load_id)
        risk = (
            self.history.latest.changes(load_id)
            .select("*", posexplode("tail").alias("place", "price"))
            .filter(f"place >= size(tail) - {self.window}")
            .withColumn(
                "ret", zero_filled_change("price", expr("get(tail, place - 1)"))
            )
            .groupBy(
                "symbol", "tick_count", finite_or_null("drawdown").alias("drawdown")
            )
            .agg(
                max_by("price", "place").alias("last_price"),
                full_window_volatility(self.window),
            )
        )
        self.risk.upsert(risk, load_id)

    def result(self) -> DataFrame:
        return self.risk.current()


class RestatedRollingMetrics(Updater):
    """Maintain `rolling_metrics` incrementally. A load upserts its new ticks and the `window` rows after each.

    `first_ma` preserves the moving average computed when the tick was first loaded.
    """

    def __init__(self, spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW):
        schema = """seq long, symbol string, ts timestamp_ntz, ret double, ma double, std double, sharpe double,
                    first_ma double"""
        self.window = window
        self.history = TickHistory(spark, folder, window)
        self.metrics = KeyedTable(
            spark, f"{folder}/metrics", schema, ["seq"], dated_by="ts"
        )
        super().__init__(folder, self.metrics)

    def update(self, df: DataFrame, load_id: int) -> None:
        replay = self.history.add(df, load_id)
        lookback_df = replay.states.selectExpr(
            "symbol", "last_ts AS ts", "posexplode(tail) AS (seq, price)"
        )
        series = replay.ticks.of(
            concat_tables(replay.ticks.table.drop("earlier_peak"), lookback_df)
        )
        numbered_df = with_return(series.rows(), series).withColumn(
            "place", row_number().over(series.window)
        )
        rows_since_new = col("place") - F.max(when(col("fresh"), col("place"))).over(
            series.so_far
        )
        metrics_df = with_statistics(
            numbered_df.withColumn("since_fresh", rows_since_new),
            series,
            self.window,
            PRICE_METRICS,
        )

        stored_df = self.metrics.current(load_id, replay.narrow).select(
            "seq", "first_ma"
        )
        updates_df = (
            series.own_rows(metrics_df)
            .filter(f"since_fresh <= {self.window}")
            .join(stored_df, "seq", "left")
        )
        self.metrics.upsert(
            updates_df.withColumn("first_ma", expr("if(fresh, ma, first_ma)")), load_id
        )

    def result(self) -> DataFrame:
        return self.metrics.current()
