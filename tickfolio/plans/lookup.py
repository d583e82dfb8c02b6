"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tickfolio.functions.columns import quoted_columns, unique_column_name
from tickfolio.plans import sizes
from tickfolio.plans.scratch import materialize_with_metrics

BROADCAST_BYTES = 48 << 20
ROWS_PER_SALT = 500_000
# Only the most frequent keys are salted. Any key beyond this limit holds less than 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000
MAX_SALTS = 10_000
_SAMPLED_PER_SALT = 100
# Per-row overhead of a broadcast hash table, excluding the row's values.
_HASH_ENTRY_BYTES = 32


def fits_broadcast(spark: SparkSession, table_bytes: int) -> bool:
    """Return whether a table of at most `table_bytes` is within the broadcast threshold."""
    return table_bytes <= sizes.get_int_setting(
        spark, sizes.BROADCAST_BYTES_SETTING, BROADCAST_BYTES
    )


class Lookup:
    """A lookup table with one row per join key, such as risk metrics per symbol.

    The table is materialized once and its size measured. A small table is broadcast to avoid shuffling
    the other side. Otherwise both sides are shuffled, and hot keys on the other side, such as a widely
    held index fund, are salted to spread them across tasks.

    Extra whole-table `aggregates` are computed in the same pass and stored in `figures`.
    """

    def __init__(self, table: DataFrame, *keys: str, **aggregates: Column):
        self.keys = list(keys)
        total_bytes = F.sum(sizes.row_bytes(table.schema) + _HASH_ENTRY_BYTES)
        self.table, self.figures = materialize_with_metrics(
            table, bytes=total_bytes, **aggregates
        )
        self.is_small = fits_broadcast(table.sparkSession, self.figures["bytes"] or 0)

    def by(self, *keys: str) -> Lookup:
        """Return a copy that joins on different `keys`, which must also uniquely identify its rows."""
        lookup = copy.copy(self)
        lookup.keys = list(keys)
        return lookup

    def shuffled(self) -> Lookup:
        """Return a copy with broadcasting disabled, for joins where both sides have similar row counts."""
        lookup = copy.copy(self)
        lookup.is_small = False
        return lookup

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join `df` to the lookup table; `how` is "left", "inner", "left_semi" or "left_anti"."""
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        hot_keys = self._busy_keys(df)
        if hot_keys is None:
            # Force a sort-merge join so Spark does not broadcast the table based on an underestimated size.
            return df.join(self.table.hint("merge"), self.keys, how)

        hash_column, count_column, salt_column = (
            unique_column_name(name, df, self.table)
            for name in ("_key", "_salts", "_salt")
        )

        def with_salt(side_df: DataFrame, salt_expr: Column) -> DataFrame:
            with_salt_counts = side_df.join(
                broadcast(hot_keys.toDF(hash_column, count_column)),
                xxhash64(*self.keys) == col(hash_column),
                "left",
            )
            return with_salt_counts.withColumn(salt_column, salt_expr).drop(
                hash_column, count_column
            )

        num_salts = coalesce(count_column, lit(1))
        # Hash the row and its partition id so the salt is stable across task retries, while duplicate rows from
        # different partitions still spread across salts. Map columns cannot be hashed.
        hashable_columns = quoted_columns(
            df, *(name for name, dtype in df.dtypes if "map<" in dtype)
        )
        salted_df = with_salt(
            df, pmod(xxhash64(*hashable_columns, spark_partition_id()), num_salts)
        )
        replicated_df = with_salt(self.table, explode(sequence(lit(0), num_salts - 1)))
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, salt_column], how
        ).drop(salt_column)

    def _busy_keys(self, df: DataFrame) -> DataFrame | None:
        """Return the hash and salt count of each hot key, including NULL keys, or None if there are none.

        Hot keys are detected by sampling, which affects only partitioning and not the join result.
        """
        rows_per_salt = sizes.get_int_setting(
            df.sparkSession, sizes.GROUP_ROWS_SETTING, ROWS_PER_SALT
        )
        fraction = min(1.0, _SAMPLED_PER_SALT / rows_per_salt)
        hot_keys, metrics = materialize_with_metrics(
            df.sample(fraction, seed=0)
            .groupBy(xxhash64(*self.keys).alias("_key"))
            .agg(
                least(
                    ceil(count("*") / (fraction * rows_per_salt)), lit(MAX_SALTS)
                ).alias("_salts")
            )
            .filter("_salts > 1")
            .orderBy(desc("_salts"))
            .limit(MAX_SALTED_KEYS),
            keys=count("*"),
        )
        return hot_keys if metrics["keys"] else None
