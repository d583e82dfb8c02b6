"""Table schemas and Parquet I/O. Each input table is one Parquet file or directory named after the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tickfolio.sources import folders

SCHEMAS = {
    "ticks": "seq long, ts timestamp_ntz, symbol string, price double, venue string, received_at timestamp_ntz",
    "backup_ticks": "symbol string, price double, ts timestamp_ntz, received_at timestamp_ntz, venue string",
    "tick_corrections": "correction_id long, seq long, cancelled boolean, price double, issued_at timestamp_ntz",
    "tick_files": "file_id long, file_name string, received_at timestamp_ntz, body string",
    "portfolio_files": "file_id long, file_name string, received_at timestamp_ntz, body string",
    "portfolio_nodes": "node_id long, parent_id long, name string, owner string",
    "positions": "position_id long, node_id long, symbol string, quantity double, price double",
}

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_overwrite_writer(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Return a writer that overwrites previous Spark output at `path`. Raise FileExistsError for any other content."""
    if folders.has_non_spark_files(rows.sparkSession, path, partition_by):
        raise FileExistsError(
            f"{path} holds something other than earlier output and will not be replaced"
        )
    writer = rows.write.mode("overwrite").options(
        path=path, partitionOverwriteMode="static", **{_SUCCESS_MARKER_OPTION: True}
    )
    return writer.partitionBy(partition_by) if partition_by else writer


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting previous output, and read it back."""
    create_overwrite_writer(rows, path).save(format="parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
