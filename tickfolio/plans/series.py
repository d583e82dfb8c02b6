"""Window functions over series of any length.

`Window.partitionBy("symbol")` shuffles a symbol's entire history to one task, and adaptive query execution cannot
split it. `Series` avoids this skew by splitting long series into slices and giving each slice the state it needs
from the preceding rows:

* **context rows**: copies of the rows just before the slice, for `lag` and trailing windows;
* **prefix aggregates**: aggregates of all earlier rows, for running maximums, forward fills and row numbers.

Split points (`cuts`) are drawn from a random sample, so slices are balanced even when timestamps are bursty. A
slice's context starts `lookback` *sampled* rows before its split point, which guarantees at least that many input
rows without a second pass. The same sample identifies the long series. Sampling only affects where series are
split, never the results.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    lag,
    sort_array,
    struct,
)

from tickfolio.functions.columns import quoted_columns, quoted
from tickfolio.plans import sizes
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize_with_metrics

#: Sort order of a symbol's ticks: the timestamp column, then the tiebreaker.
TICK_ORDER = ("ts", "seq")

#: Zero-based index of the slice within its series.
SLICE = "_slice"
#: True for rows copied into a slice only as lookback context.
CONTEXT = "_context"
#: True for all rows in the last slice of a series.
FINAL = "_final"

# Bounds the size of the broadcast split point and prefix aggregate tables, regardless of input size.
MAX_SLICES = 200_000
MIN_ROWS_PER_SLICE = 50_000
# Between these thresholds, a series is split if it exceeds the average number of rows per core.
MIN_SPLIT_THRESHOLD_ROWS = 200_000
MAX_SPLIT_THRESHOLD_ROWS = 1_000_000
# Up to this size, processing the input directly is faster than sampling and splitting it.
SMALL_INPUT_BYTES = 8 << 20
# Target ratio of slice length to context length.
_SLICE_TO_CONTEXT_RATIO = 16


class PrefixAggregate(NamedTuple):
    """An aggregate over preceding rows: `partial` aggregates one segment and `combine` merges the partial results."""

    partial: Column
    combine: Callable[[str], Column]


def prefix_max(value: Column | str) -> PrefixAggregate:
    """Return a prefix aggregate for the maximum of `value` over preceding rows."""
    return PrefixAggregate(F.max(value), F.max)


def prefix_count() -> PrefixAggregate:
    """Return a prefix aggregate that counts preceding rows."""
    return PrefixAggregate(F.count("*"), F.sum)


def is_small(df: DataFrame) -> bool:
    """Return whether `df` is small enough to skip sampling. Always False if the session configures a slice size."""
    configured_rows = sizes.get_int_setting(df.sparkSession, sizes.GROUP_ROWS_SETTING)
    return not configured_rows and sizes.estimated_bytes(df) <= SMALL_INPUT_BYTES


class Sample(NamedTuple):
    """A materialized random sample of a table. `rows` is None if the table is too small to be worth splitting.

    Series over the same table can share a sample, so that one scan provides all their split points.
    """

    rows: DataFrame | None
    fraction: float = 0
    #: Approximate upper bound on the row count of any one key in the full table.
    longest: float = 0
    #: Estimated row count of the full table.
    total: float = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        lookback: int = 0,
        keys: Sequence[str] = (),
        slice_rows: int | None = None,
    ) -> Sample:
        """Sample `df` densely enough for `lookback` and slices of `slice_rows` (default: the minimum slice size)."""
        if not slice_rows and is_small(df):
            return cls(None)
        min_slice_rows = slice_rows or sizes.get_int_setting(
            df.sparkSession, sizes.GROUP_ROWS_SETTING, MIN_ROWS_PER_SLICE
        )
        fraction = min(
            1.0, _samples_per_slice(lookback, min_slice_rows) / min_slice_rows
        )
        # The error of a frequent-items sketch with k counters is at most 3.5 / k of the row count.
        top_count_sql = f"get(approx_top_k(xxhash64({', '.join(['0', *map(quoted, keys)])}), 1, 350), 0).count"
        longest = expr(f"coalesce({top_count_sql}, 0) + count(*) / 100")
        sample_df, metrics = materialize_with_metrics(
            df.sample(fraction, seed=0), longest=longest, total=F.count("*")
        )
        return cls(
            sample_df,
            fraction,
            metrics["longest"] / fraction,
            metrics["total"] / fraction,
        )

    def through(self, transform: Callable[[DataFrame], DataFrame]) -> Sample:
        """Apply a row-wise `transform` to the sample, giving a sample of the transformed table."""
        return self if self.rows is None else self._replace(rows=transform(self.rows))


def _samples_per_slice(lookback: int, slice_rows: int) -> int:
    return max(
        lookback + 1, min(_SLICE_TO_CONTEXT_RATIO * max(lookback, 2), slice_rows // 2)
    )


def assign_slice_index(
    df: DataFrame,
    splits_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    most_cuts: int,
) -> DataFrame:
    """Add `_cut_count`, the number of split points for the row's key, and `_passed`, the number at or before the row.

    `splits_df` is broadcast and holds, per key, a sorted `_cuts` array of at most `most_cuts` structs of the `order`
    columns. The binary search over it is unrolled into projections, because a higher-order function would fall out
    of codegen and copy the array into every row.
    """
    columns = quoted_columns(df)
    sort_key_sql = f"struct({', '.join(map(quoted, order))})"
    search_df = df.join(broadcast(splits_df), list(keys), "left").selectExpr(
        *columns,
        "_cuts",
        f"if(_cuts IS NULL, NULL, {sort_key_sql}) AS _place",
        "0 AS _passed",
    )
    for power in reversed(range(most_cuts.bit_length())):
        step_sql = f"if(get(_cuts, _passed + {2**power - 1}) <= _place, {2**power}, 0)"
        search_df = search_df.selectExpr(
            *columns, "_cuts", "_place", f"_passed + {step_sql} AS _passed"
        )
    return search_df.selectExpr(
        *columns, "_passed", "coalesce(array_size(_cuts), 0) AS _cut_count"
    )


class Series:
    """A DataFrame viewed as one ordered series per key, with long series split into slices.

    Call `rows()`, apply window functions over `window` or `so_far`, then pass the result to `own_rows`. Window
    functions may read up to `lookback` preceding rows. To save a scan, pass an upper bound on the series length as
    `longest`, or an existing `sample` of the table. `slice_rows` overrides the session's slice size.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[str] = TICK_ORDER,
        lookback: int = 0,
        keys: Sequence[str] = ("symbol",),
        longest: float = math.inf,
        sample: Sample | None = None,
        slice_rows: int | None = None,
    ):
        self.table = df
        self.keys = list(keys)
        self.order = list(order)
        self._cuts, self._most_cuts = None, 0
        configured_rows = slice_rows or sizes.get_int_setting(
            df.sparkSession, sizes.GROUP_ROWS_SETTING
        )
        split_threshold = configured_rows or MIN_SPLIT_THRESHOLD_ROWS
        if longest > split_threshold:
            sample = sample or Sample.of(
                df.select(*self.keys, *self.order), lookback, self.keys, configured_rows
            )
            if sample.longest > split_threshold and (
                slice_rows := self._slice_rows(sample, lookback, configured_rows)
            ):
                self._cuts, self._most_cuts = self._choose_cuts(
                    sample, lookback, slice_rows
                )
        self.is_sliced = self._most_cuts > 0
        self.partition = [*self.keys, SLICE] if self.is_sliced else self.keys
        self.window = Window.partitionBy(*self.partition).orderBy(*self.order)

    def of(self, df: DataFrame) -> Series:
        """Apply the same slicing to `df`, which must have at least this table's keys and order values."""
        series = copy.copy(self)
        series.table = df
        return series

    def cuts(self) -> tuple[DataFrame, int]:
        """Return the split point table (one row per sliced series) and the maximum split point count per series."""
        empty_df = self.table.select(
            *self.keys, array(struct(*self.order)).alias("_cuts")
        ).limit(0)
        return (self._cuts if self.is_sliced else empty_df), self._most_cuts

    @property
    def so_far(self) -> WindowSpec:
        """The window frame from the start of the slice, including context rows, to the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def window_sql(self) -> str:
        """`window` as a SQL string."""
        partition_sql, order_sql = (
            ", ".join(map(quoted, names)) for names in (self.partition, self.order)
        )
        return f"PARTITION BY {partition_sql} ORDER BY {order_sql}"

    @property
    def owns_next_row(self) -> Column:
        """True for exactly one copy of each input row: the one in the slice where `lead` can read the next row.

        To look one row ahead, filter on this instead of calling `own_rows`. Requires one extra row of lookback.
        """
        return expr(f"coalesce(NOT lead({CONTEXT}) OVER ({self.window_sql}), {FINAL})")

    def among_last(self, count: int) -> Column:
        """Return a predicate for the last `count` rows of each series' final slice. Needs `count - 1` of lookback."""
        return expr(f"{FINAL} AND lead(true, {count}) OVER ({self.window_sql}) IS NULL")

    def rows(self, **prefix_aggs: PrefixAggregate) -> DataFrame:
        """Return the table with context rows, slice metadata columns and one column per prefix aggregate.

        A prefix aggregate covers exactly the rows before the `so_far` frame, and is NULL in a series' first slice.
        """
        if not self.is_sliced:
            null_exprs = (f"NULL AS {quoted(name)}" for name in prefix_aggs)
            return self.table.selectExpr(
                "*",
                f"0 AS {SLICE}",
                f"false AS {CONTEXT}",
                f"true AS {FINAL}",
                *null_exprs,
            )
        indexed_df = self._locate(self.table)
        # Split points alternate between context starts and slice starts, so a row with
        # an odd `_passed` is also a context row for the next slice.
        slice_index_sql = "shiftright(_passed, 1)"
        slices_sql = f"if(_passed % 2 = 0, array({slice_index_sql}), array({slice_index_sql}, {slice_index_sql} + 1))"
        sliced_df = (
            indexed_df.selectExpr("*", f"explode_outer({slices_sql}) AS {SLICE}")
            .selectExpr(
                "*",
                f"2 * {SLICE} > _passed AS {CONTEXT}",
                f"2 * {SLICE} = _cut_count AS {FINAL}",
            )
            .drop("_passed", "_cut_count")
        )
        return (
            self._with_carries(sliced_df, indexed_df, prefix_aggs)
            if prefix_aggs
            else sliced_df
        )

    def numbered_rows(self, **prefix_aggs: PrefixAggregate) -> DataFrame:
        """Return `rows()` with `row_no`, the one-based row number within the whole series."""
        row_number = expr(
            f"coalesce(_earlier_rows, 0L) + row_number() OVER ({self.window_sql})"
        )
        return (
            self.rows(_earlier_rows=prefix_count(), **prefix_aggs)
            .withColumn("row_no", row_number)
            .drop("_earlier_rows")
        )

    def extents(self) -> DataFrame:
        """Return each slice's row count (`_length`) and maximum sort key (`_last`), excluding context rows."""
        by_slice = self.rows().filter(f"NOT {CONTEXT}").groupBy(*self.keys, SLICE)
        return by_slice.agg(
            F.count("*").alias("_length"), F.max(struct(*self.order)).alias("_last")
        )

    @staticmethod
    def own_rows(df: DataFrame) -> DataFrame:
        """Drop the context rows and slice metadata columns, leaving each input row exactly once."""
        return df.filter(f"NOT {CONTEXT}").drop(SLICE, CONTEXT, FINAL)

    def _slice_rows(
        self, sample: Sample, lookback: int, configured_rows: int | None
    ) -> int | None:
        """Return the target number of rows per slice, or None if no series needs splitting."""
        spark = self.table.sparkSession
        sample_counts = (
            sample.rows.groupBy(*self.keys)
            .count()
            .select(F.sum("count"), F.max("count"))
            .collect()[0]
        )
        total_rows, longest = (
            round((count or 0) / sample.fraction) for count in sample_counts
        )
        rows_per_core = total_rows // spark.sparkContext.defaultParallelism
        if longest <= (
            configured_rows
            or min(
                max(rows_per_core, MIN_SPLIT_THRESHOLD_ROWS), MAX_SPLIT_THRESHOLD_ROWS
            )
        ):
            return None
        # At this size, the sample used to choose split points is no larger than one slice.
        balanced_rows = math.isqrt(
            _SLICE_TO_CONTEXT_RATIO * max(lookback, 2) * total_rows
        )
        return max(
            configured_rows or max(MIN_ROWS_PER_SLICE, balanced_rows),
            total_rows // MAX_SLICES,
        )

    def _choose_cuts(
        self,
        sample: Sample,
        lookback: int,
        slice_rows: int,
        existing_rows_sql: str = "0",
    ) -> tuple[DataFrame, int]:
        """Return a sorted array of split points for each long series, and the maximum array length.

        `existing_rows_sql` gives the number of rows in a series' first slice that precede the sampled data. They move
        the first split point earlier, but only as far as keeps the start of its context within the sample.
        """
        samples_per_slice = _samples_per_slice(lookback, slice_rows)
        initial_offset = expr(
            f"least(bigint({existing_rows_sql}) * {samples_per_slice} div {slice_rows}, {samples_per_slice - lookback})"
        )
        sample_window = Window.partitionBy(*self.keys).orderBy("_place")
        splits_df, metrics = materialize_with_metrics(
            sample.rows.sample(
                min(1.0, samples_per_slice / slice_rows / sample.fraction), seed=2**40
            )
            .select(
                *self.keys,
                struct(*self.order).alias("_place"),
                initial_offset.alias("_head_start"),
            )
            .repartition(*self.keys)
            .distinct()
            .select(
                *self.keys,
                array(lag("_place", lookback).over(sample_window), "_place").alias(
                    "_pair"
                ),
                (F.row_number().over(sample_window) - 1 + col("_head_start")).alias(
                    "_before"
                ),
            )
            .filter(f"_before > 0 AND _before % {samples_per_slice} = 0")
            .groupBy(*self.keys)
            .agg(flatten(sort_array(collect_list("_pair"))).alias("_cuts")),
            most=F.max(array_size("_cuts")),
        )
        return splits_df, metrics["most"] or 0

    def _locate(self, df: DataFrame) -> DataFrame:
        return assign_slice_index(
            df, self._cuts, self.keys, self.order, self._most_cuts
        )

    def _with_carries(
        self,
        sliced_df: DataFrame,
        indexed_df: DataFrame,
        prefix_aggs: dict[str, PrefixAggregate],
    ) -> DataFrame:
        """Join prefix aggregates to each slice after a series' first. Segments are aggregated before the shuffle."""
        prefix_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        prefix_df = (
            indexed_df.filter("_cut_count > 0")
            .groupBy(*self.keys, expr("shiftright(_passed + 1, 1) + 1").alias(SLICE))
            .agg(*(agg.partial.alias(name) for name, agg in prefix_aggs.items()))
            .withColumns(
                {
                    name: agg.combine(name).over(prefix_window)
                    for name, agg in prefix_aggs.items()
                }
            )
        )
        return sliced_df.join(broadcast(prefix_df), self.partition, "left").selectExpr(
            *quoted_columns(sliced_df), *prefix_aggs
        )


class _PresplitSeries(Series):
    """A series with precomputed split points."""

    def __init__(
        self,
        df: DataFrame,
        splits_df: DataFrame,
        most_cuts: int,
        order: Sequence[str] = TICK_ORDER,
    ):
        super().__init__(df, order, longest=0)
        self._cuts = splits_df
        self._most_cuts = most_cuts
        self.is_sliced = True
        self.partition = [*self.keys, SLICE]
        self.window = Window.partitionBy(*self.partition).orderBy(*self.order)


class StoredSeries(_PresplitSeries):
    """A series restored from the persisted `rows()` and `cuts()` of another series.

    Skips sampling and slice assignment. If each slice is stored in a single partition, it also avoids a shuffle.
    """

    def rows(self, **prefix_aggs: PrefixAggregate) -> DataFrame:
        """Return the stored rows with one column per prefix aggregate."""
        if not prefix_aggs:
            return self.table
        series_df = self.own_rows(self.table.filter(f"{SLICE} >= 0"))
        return self._with_carries(self.table, self._locate(series_df), prefix_aggs)

    def continued(
        self, incoming_df: DataFrame, extents: DataFrame, lookback: int, slice_rows: int
    ) -> Series:
        """Assign incoming rows to this series' slices using its `extents`, without reading or moving stored rows.

        A late-arriving row goes to the slice that covers it, and to the next slice's context if it is in that range.
        New split points are only added after the end of a stored series, and leave its stored `FINAL` flags stale.
        """
        series_ends = Lookup(
            extents.groupBy(*self.keys).agg(
                expr("max(struct(_last, _length)) AS _end")
            ),
            *self.keys,
        )
        appended_df = (
            series_ends.join(incoming_df.select(*self.keys, *self.order))
            .filter(col("_end").isNull() | (struct(*self.order) > col("_end._last")))
            .select(
                *self.keys, *self.order, expr("coalesce(_end._length, 0) AS _begun")
            )
        )
        sample = Sample.of(appended_df, lookback, self.keys, slice_rows)
        new_splits_df, _ = self._choose_cuts(sample, lookback, slice_rows, "_begun")
        splits_by_key = self._cuts.unionByName(new_splits_df).groupBy(*self.keys)
        splits_df, metrics = materialize_with_metrics(
            splits_by_key.agg(
                expr("flatten(sort_array(collect_list(_cuts))) AS _cuts")
            ),
            most=F.max(array_size("_cuts")),
        )
        return _PresplitSeries(incoming_df, splits_df, metrics["most"] or 0, self.order)
