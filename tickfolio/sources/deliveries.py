"""Read directories of delivered files and unpack the archive tables (`file_id`, `body`) that store them."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, substring_index

from tickfolio.plans.sizes import repartition_small_input
from tickfolio.sources import folders
from tickfolio.sources.tables import create_overwrite_writer

#: Prefix of the optional numbered subdirectories that group deliveries from the same load.
LOAD_PREFIX = "load-"


def read_files(
    spark: SparkSession,
    input_dir: str,
    file_format: str,
    stream: bool = False,
    **options,
) -> DataFrame:
    """Recursively read `input_dir` with the given Spark `file_format`, as a batch or as a `stream`.

    Adds the metadata columns `file` (path relative to `input_dir`), `file_path` (full path), `file_size` and
    `block` (start offset of the row's file block).
    """
    reader = spark.readStream if stream else spark.read
    return reader.load(
        input_dir, file_format, recursiveFileLookup=True, **options
    ).select(
        _relative_path(spark, input_dir, "_metadata.file_path"),
        "_metadata.file_path",
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("block"),
        "*",
    )


def listed_files(
    files_df: DataFrame, input_dir: str
) -> tuple[Callable[[], DataFrame], int]:
    """Return a function that lists every input `file` of a `read_files` DataFrame, along with the file count.

    Reuses Spark's own file listing, which includes empty files, without copying it out of the JVM.
    """
    spark = files_df.sparkSession
    paths = files_df._jdf.inputFiles()

    def build_listing() -> DataFrame:
        string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
        path_seq = getattr(
            spark._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        listing = spark._jsparkSession.createDataset(path_seq, string_encoder)
        # Normalize local URIs: `_metadata.file_path` has one slash after the scheme, while the listing has three.
        return DataFrame(listing.toDF(), spark).select(
            _relative_path(spark, input_dir, "regexp_replace(value, ':///', ':/')")
        )

    return build_listing, len(paths)


def _relative_path(spark: SparkSession, base_path: str, full_path_sql: str) -> Column:
    """Return the path relative to `base_path`, or the full path if `base_path` is the file itself."""
    return substring_index(
        expr(full_path_sql), folders.get_uri(spark, base_path).path + "/", -1
    ).alias("file")


def with_file_id(df: DataFrame) -> DataFrame:
    """Add `file_id`, the delivery number at the start of the `file` path, or NULL if there is none."""
    file_id_pattern = rf"^(?:{LOAD_PREFIX}\d+/)?(?:file_id=)?(-?\d+)[._/]"
    # Failed casts are slow, so only cast when the path matches the pattern.
    file_id_sql = f"if(file RLIKE r'{file_id_pattern}', try_cast(regexp_extract(file, r'{file_id_pattern}', 1) AS long), NULL)"
    return df.selectExpr(f"{file_id_sql} AS file_id", "*")


def unpack_archive(
    archive_df: DataFrame, output_dir: str, extension: str, default_body: bytes = b""
) -> str:
    """Write each archived body to `output_dir` as a file named after its `file_id`, and return `output_dir`.

    A NULL or empty body is replaced with `default_body`. The directory is marked complete once all files are written.
    """
    spark = archive_df.sparkSession
    bodies_df = repartition_small_input(archive_df.select("file_id", "body"), "file_id")
    output_uri = folders.get_uri(spark, output_dir)
    if output_uri.scheme != "file":
        create_overwrite_writer(
            bodies_df.fillna(""), output_dir, partition_by="file_id"
        ).save(format="text")
        return output_dir

    # On a mounted file system, tasks write files directly, which is much faster than one partition directory per file.
    # Writes are atomic (temp file, then rename) and idempotent across task retries.
    local_dir = Path(unquote(output_uri.path))

    def write_partition(batches):
        written_count = 0
        for batch in batches:
            for file_id, body in zip(
                batch["file_id"].to_pylist(), batch["body"].cast("binary").to_pylist()
            ):
                temp_path = local_dir / f".{uuid.uuid4().hex}"
                temp_path.write_bytes(body or default_body)
                temp_path.rename(local_dir / f"{file_id}.{extension}")
            written_count += len(batch)
        yield pa.record_batch({"written": [written_count]})

    folders.ensure_dir(spark, output_dir)
    written_count = sum(
        row.written
        for row in bodies_df.mapInArrow(write_partition, "written long").collect()
    )
    visible_count = folders.count_matches(spark, f"{output_dir}/*.{extension}")
    if visible_count < written_count:
        raise OSError(
            f"only {visible_count} of {written_count} files reached {output_dir}; all executors must share that mount"
        )
    folders.mark_finished(spark, output_dir)
    return output_dir
