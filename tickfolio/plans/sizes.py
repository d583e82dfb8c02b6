"""Size estimates and partitioning helpers for adapting a query plan to the size of its input."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tickfolio.functions.columns import quoted, unique_column_name

#: Target number of rows per task for a single key. Derived from the input size by default.
GROUP_ROWS_SETTING = "spark.tickfolio.groupRows"
#: Broadcast threshold for lookup tables, in measured bytes.
BROADCAST_BYTES_SETTING = "spark.tickfolio.broadcastBytes"

_WORD_BYTES = 8
_FILE_SPLIT_BYTES = 128 << 20
_PARSED_PER_TASK_BYTES = 8 << 20
_MAX_PARTITIONS = 2**31 - 1


def get_int_setting(
    spark: SparkSession, key: str, default: int | None = None
) -> int | None:
    """Return a session config value as an integer, or `default` if it is unset."""
    value = spark.conf.get(key, None)
    return default if value is None else int(value)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, based on its input files. Does not trigger a job."""
    statistics = df._jdf.queryExecution().optimizedPlan().stats()
    try:
        return int(statistics.sizeInBytes())
    except ValueError:
        # Joins multiply estimates, which can eventually exceed Python's digit limit for int conversion.
        return sys.maxsize


def task_count(df: DataFrame) -> int:
    """Return the scan task count of a shuffle-free plan, or 0 if it has no files to read. Does not trigger a job."""
    return df._jdf.queryExecution().toRdd().getNumPartitions()


def row_bytes(schema: StructType) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    return F.expr(
        " + ".join(_bytes_sql(quoted(field.name), field.dataType) for field in schema)
    )


def _bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"({2 * _WORD_BYTES}L + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        field_sizes = (
            _bytes_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        return f"({2 * _WORD_BYTES}L + {' + '.join(field_sizes)})"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"({_WORD_BYTES}L * (3 + coalesce(array_size({expr}), 0)))"
    if isinstance(data_type, (ArrayType, MapType)):
        return f"({3 * _WORD_BYTES}L * (2 + greatest(size({expr}), 0)) + coalesce(octet_length(to_json({expr})), 0))"
    return f"{3 * _WORD_BYTES if isinstance(data_type, DecimalType) else _WORD_BYTES}L"


def repartition_small_input(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a small input across all cores ahead of expensive per-row work.

    Input that is large enough to have one file split per core is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if estimated_bytes(df) < parallelism * _FILE_SPLIT_BYTES
        else df
    )


def rebalance_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files, then hash-partition by `file` if there is too much for one task to parse.

    Spark reads files in order of size, so the first task would otherwise have to parse all the largest ones.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimated_bytes(df)
    read_partitions, parse_partitions = (
        min(max(parallelism, input_bytes // task_bytes), _MAX_PARTITIONS)
        for task_bytes in (_FILE_SPLIT_BYTES, _PARSED_PER_TASK_BYTES)
    )
    coalesced_df = df.coalesce(read_partitions)
    if input_bytes <= _PARSED_PER_TASK_BYTES:
        return coalesced_df
    # Without a projection in between, the optimizer removes a `coalesce` that precedes a `repartition`.
    hash_col = unique_column_name("_share", df)
    return (
        coalesced_df.withColumn(hash_col, xxhash64("file"))
        .repartition(parse_partitions, hash_col)
        .drop(hash_col)
    )


def range_partition_by_group(
    df: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Colocate each group's rows in balanced range partitions, so that only very large groups span partitions."""
    return df.repartitionByRange(
        _target_partition_count(df.sparkSession), group_col, member_col
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of a fan-out, with an explicit count so AQE does not coalesce the still-small partitions."""
    return df.repartition(_target_partition_count(df.sparkSession), *keys)


def _target_partition_count(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
