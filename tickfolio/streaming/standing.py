"""Static tables sorted by hash bucket, so that each load reads only the buckets containing its keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod

from tickfolio.plans.lookup import Lookup
from tickfolio.sources import folders
from tickfolio.sources.tables import create_overwrite_writer

KEY_BUCKETS = 256
# Keep pages small, since Parquet can skip individual pages of sorted columns.
_PAGE_ROWS = 1_000


def collect_bucket_ids(key: str) -> Column:
    """Return an aggregate of the distinct bucket IDs of `key`. Pass it as `buckets` to the `Lookup` for `matching`."""
    return collect_set(_bucket_id(key))


class StaticTable:
    """A Parquet table at `path`, sorted by the hash bucket of `key`. Created from `rows()` if it does not exist."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, rows: Callable[[], DataFrame]
    ):
        if not folders.exists(spark, f"{path}/_SUCCESS"):
            bucketed_df = rows().select(_bucket_id(key).alias("bucket"), "*")
            # Sort by every column so that a skewed key can span multiple files.
            writer = create_overwrite_writer(
                bucketed_df.orderBy(*bucketed_df.columns), path
            )
            writer.option("parquet.page.row.count.limit", _PAGE_ROWS).save(
                format="parquet"
            )
        self._stored = spark.read.parquet(path)
        self.rows = self._stored.drop("bucket")

    def matching(self, keys: Lookup, how: str = "left_semi") -> DataFrame:
        """Join the table to `keys`, reading only the buckets that contain them. `how` is "left_semi" or "inner"."""
        buckets = set(keys.figures["buckets"])
        starts, ends = (
            sorted(bucket for bucket in buckets if bucket + offset not in buckets)
            for offset in (-1, 1)
        )
        bucket_filter = " OR ".join(
            f"bucket BETWEEN {start} AND {end}" for start, end in zip(starts, ends)
        )
        return keys.join(
            self._stored.filter(bucket_filter or "false").drop("bucket"), how
        )


def _bucket_id(key: str) -> Column:
    return pmod(F.hash(key), lit(KEY_BUCKETS))
