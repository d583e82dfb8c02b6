"""Row numbers and running totals over groups of any size, without shuffling a whole group to one task.

Each group is split into *segments* of consecutive rows, such as range partitions or file blocks. Values are computed
within each segment, then adjusted by joining an offset table with one row per segment.

The `group_cols` are used as join keys, so wrap nullable columns in a struct. If there are none, the whole table is
treated as one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tickfolio.functions.columns import unique_column_name
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize

RANGE, COUNTER = "sort_range", "sort_key"


def range_partition_with_counter(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort the rows and add the partition ID (`RANGE`) and a `COUNTER` that is consecutive within each partition.

    Partition boundaries are nondeterministic, so materialize the result before reading it more than once.
    """
    return df.orderBy(*order).withColumns(
        {RANGE: spark_partition_id(), COUNTER: monotonically_increasing_id()}
    )


def renumber_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    segment_col: str,
    counter_col: str,
    first: int = 0,
) -> DataFrame:
    """Convert `counter_col`, which is consecutive per segment, to a row number per group starting at `first`."""
    segment_stats = df.groupBy(*group_cols, segment_col).agg(
        count("*").alias("_size"), F.min(counter_col).alias("_start")
    )
    return _add_segment_offsets(
        df, segment_stats, group_cols, segment_col, counter_col, first - col("_start")
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add the zero-based row number within each group as `output_col`. Rows that tie on `order` go to one task."""
    sorted_df = materialize(range_partition_with_counter(df, *group_cols, *order))
    return (
        renumber_within_groups(sorted_df, group_cols, RANGE, COUNTER)
        .withColumnRenamed(COUNTER, output_col)
        .drop(RANGE)
    )


def with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the running total of `amount` per group, sorted by `order` and excluding the current row."""
    sorted_df = materialize(range_partition_with_counter(df, *group_cols, *order))
    return with_offsets_by_segment(
        sorted_df, group_cols, RANGE, COUNTER, amount, output_col
    ).drop(RANGE, COUNTER)


def with_offsets_by_segment(
    df: DataFrame,
    group_cols: Sequence[str],
    segment_col: str,
    order: str,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Like `with_offsets`, for a DataFrame that already has a segment column."""
    segment_stats = df.groupBy(*group_cols, segment_col).agg(
        F.sum(amount).alias("_size")
    )
    running_window = (
        Window.partitionBy(*group_cols, segment_col)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals_df = df.withColumn(
        output_col, F.sum(amount).over(running_window) - amount
    )
    return _add_segment_offsets(
        local_totals_df, segment_stats, group_cols, segment_col, output_col, lit(0)
    )


def _add_segment_offsets(
    df: DataFrame,
    segment_stats: DataFrame,
    group_cols: Sequence[str],
    segment_col: str,
    value_col: str,
    adjustment: Column,
) -> DataFrame:
    """Increment `value_col` by the total `_size` of the preceding segments in its group, plus `adjustment`."""
    offset_col = unique_column_name("_shift", df)
    preceding_size = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy(segment_col)
    ) - col("_size")
    offsets = Lookup(
        segment_stats.select(
            *group_cols, segment_col, (preceding_size + adjustment).alias(offset_col)
        ),
        *group_cols,
        segment_col,
    )
    return (
        offsets.join(df)
        .withColumn(value_col, col(value_col) + col(offset_col))
        .drop(offset_col)
    )
