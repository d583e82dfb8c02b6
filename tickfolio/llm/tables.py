"""Helpers for the corpus tables. Each is stored as a Parquet file or directory named after the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from tickfolio.functions.columns import as_column
from tickfolio.plans import sizes

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
}
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`. Schemas for embeddings and benchmarks are inferred from the files."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small to have one file split per core. Larger tables are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if sizes.estimated_bytes(df) < cores * _MIN_SPLIT_BYTES
        else df
    )


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert NULL to an empty string and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-NULL `text`, so other input columns cannot collide with an operator's columns."""
    return repartition_if_small(
        documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    )


def row_join_key() -> Column:
    """Build a join key that is safe for NULL or duplicate ids: rows with the same key have the same id and text."""
    return struct(
        col("doc_id").cast("long").alias("id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )
