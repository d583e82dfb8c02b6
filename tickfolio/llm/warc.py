"""A deterministic, sharded WARC writer and its reader.

Pages are range-partitioned and sorted by full URL and id. Each range is a shard, which one task writes as gzip members
into files that roll over at a compressed size limit. The same rows produce the same bytes and file names, regardless
of input partitioning or task retries. Each file is renamed to its final name once complete. The archive is committed
by verifying that all files are present and then writing the manifest; readers open only the files it lists.

Tasks access the folder through `pyarrow.fs`, so it must be on HDFS, S3, GCS or a mount that all executors share.
"""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tickfolio.llm.warc_records import (
    Capture,
    CorruptArchiveError,
    Record,
    decode_records,
    encode_record,
)
from tickfolio.plans import sizes
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.numbering import with_offsets
from tickfolio.plans.scratch import materialize, materialize_with_metrics
from tickfolio.plans.series import assign_slice_index
from tickfolio.sources import folders

MANIFEST_NAME = "manifest"
MANIFEST_SCHEMA = (
    "file string, shard int, part int, records long, bytes long, sha256 string"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)
_SORT_COLUMNS = ("url", "page_id", "sha1")
_HEADER_BYTES = 512
_READ_BATCH_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    file_bytes: int = 128 << 20,
    shard_bytes: int = 512 << 20,
    min_shards: int = 12,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    gzip_level: int = 3,
) -> DataFrame:
    """Write a record for each row of `pages` (page_id, url, html) and return the manifest, one row per file.

    The payload is the UTF-8 encoded html, with NULL treated as empty. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the smallest id becomes the response record and the rest
    become revisit records. NULL ids sort last, ties go to the smaller URL, and a duplicate row is a revisit of its
    first copy. A NULL or empty URL is stored as about:blank and read back as NULL. Other columns are ignored, and
    empty input produces an empty manifest. A file exceeds `file_bytes` only if a single record does. `date` is the
    WARC-Date of all records. Raises `FileExistsError` if the folder already contains an archive.
    """
    spark = pages.sparkSession
    if MANIFEST_NAME in folders.list_committed_subdirs(spark, folder):
        raise FileExistsError(f"{folder} already holds an archive")
    folders.ensure_dir(spark, folder)
    location = _to_pyarrow_uri(spark, folder)

    rows = _with_digests(pages)
    page_metadata, metrics = materialize_with_metrics(
        rows.drop("payload"), bytes=F.sum(col("length") + _HEADER_BYTES)
    )
    total_bytes = metrics["bytes"] or 1
    shard_bytes = min(shard_bytes, math.ceil(total_bytes / min_shards))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in itertools.groupby(sorted_rows, itemgetter("shard")):
            members = (
                _gzip_member(record, gzip_level)
                for record in _encode_rows(shard_rows, date)
            )
            for part, part_members in itertools.groupby(
                _assign_file_numbers(members, file_bytes), itemgetter(0)
            ):
                entry = _commit_file(
                    location, shard, part, map(itemgetter(1), part_members)
                )
                yield pa.RecordBatch.from_pylist([entry], manifest_schema)

    manifest_schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))
    entries = materialize(
        _with_shards(
            _with_originals(rows, page_metadata, min_revisit_bytes),
            page_metadata,
            shard_bytes,
        )
        .repartitionById(math.ceil(total_bytes / shard_bytes), "shard")
        .sortWithinPartitions("shard", *_SORT_COLUMNS)
        .select("shard", "page_id", "url", "sha1", "length", "payload", "original")
        .mapInArrow(write_shards, MANIFEST_SCHEMA)
    )
    _check_files(entries, folder)
    writer = entries.repartition(1).sortWithinPartitions("file").write.mode("append")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).json(
        f"{folder}/{MANIFEST_NAME}"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files of a committed archive, with their record counts, sizes and SHA-256 checksums."""
    if MANIFEST_NAME not in folders.list_committed_subdirs(spark, folder):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return (
        spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST_NAME}").distinct()
    )


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read all records of an archive written by `write_warc` into a DataFrame with `RECORD_SCHEMA`.

    All digests and record counts are verified, and any corruption fails the read. `payload` is NULL for revisit
    records, and for all records if `payloads` is False.
    """
    location = _to_pyarrow_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for record in _read_file(location, entry["file"], entry["records"]):
                buffer.append(record if payloads else record._replace(payload=None))
                buffer_bytes += _HEADER_BYTES + record.payload_bytes
                if buffer_bytes >= _READ_BATCH_BYTES:
                    yield pa.record_batch(list(zip(*buffer)), schema=schema)
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)

    return sizes.repartition_for_fanout(read_manifest(spark, folder)).mapInArrow(
        read_files, RECORD_SCHEMA
    )


def _with_digests(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "CAST(page_id AS long) AS page_id",
        "make_valid_utf8(CAST(url AS string)) AS url",
        "coalesce(CAST(html AS binary), X'') AS payload",
    ).selectExpr(
        "*",
        "CAST(length(payload) AS long) AS length",
        "unhex(sha1(payload)) AS sha1",
        "unhex(sha2(payload, 256)) AS content",
    )


def _with_shards(
    rows: DataFrame, page_metadata: DataFrame, shard_bytes: int
) -> DataFrame:
    """Add a `shard` column that increments when the sorted pages' cumulative size crosses a multiple of `shard_bytes`.

    Spark's range partitioning uses random sampling. These boundaries are exact, so they are deterministic.
    """
    key_sizes = page_metadata.groupBy(struct(*_SORT_COLUMNS).alias("key")).agg(
        expr(f"sum(length + {_HEADER_BYTES}) AS bytes")
    )
    boundary_sql = f"int((start + bytes - 1) div {shard_bytes} > greatest(start - 1, 0) div {shard_bytes}) AS begins"
    keys = with_offsets(key_sizes, (), ["key"], col("bytes"), "start").selectExpr(
        "key", boundary_sql
    )
    boundaries = Lookup(keys.where("begins = 1"), "key", count=count("*"))
    if not boundaries.is_small:
        numbered_keys = with_offsets(keys, (), ["key"], col("begins"), "earlier")
        shard_lookup = Lookup(
            numbered_keys.selectExpr("key", "int(earlier + begins) AS shard"), "key"
        )
        return shard_lookup.join(rows.withColumn("key", struct(*_SORT_COLUMNS)))
    # Join every row to the single boundary array. The join key is a predicate only to keep this a hash join.
    boundary_array = boundaries.table.groupBy(expr("begins = 1 AS listed")).agg(
        expr("sort_array(collect_list(key)) AS _cuts")
    )
    sharded_rows = assign_slice_index(
        rows.selectExpr("*", "length >= 0 AS listed"),
        boundary_array,
        ["listed"],
        _SORT_COLUMNS,
        boundaries.figures["count"],
    )
    return sharded_rows.withColumnRenamed("_passed", "shard")


def _check_files(entries: DataFrame, folder: str) -> None:
    """Raise `OSError` unless Spark's listing of the folder contains every manifest file with the expected size."""
    files = entries.sparkSession.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz"
    )
    existing_files = files.selectExpr("_metadata.file_name AS file", "length AS bytes")
    if missing := entries.join(existing_files, ["file", "bytes"], "left_anti").first():
        raise OSError(
            f"{missing.file} did not reach {folder}; all executors must share that folder"
        )


def _with_originals(
    rows: DataFrame, page_metadata: DataFrame, min_bytes: int
) -> DataFrame:
    """Add an `original` reference for each duplicated payload, and null out the payload on the duplicates."""
    page_key = struct(col("page_id").isNull().alias("unnumbered"), "page_id", "url")
    duplicates = (
        page_metadata.where(col("length") >= min_bytes)
        .groupBy("content")
        .agg(F.min(page_key).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = Lookup(duplicates.drop("copies"), "content").join(rows)
    is_original = col("original").isNull() | col("original").eqNullSafe(page_key)
    return joined.withColumn("payload", when(is_original, col("payload"))).drop(
        "content"
    )


def _encode_rows(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    for (page_id, url, sha1), identical_rows in itertools.groupby(
        rows, itemgetter("page_id", "url", "sha1")
    ):
        digest = base64.b32encode(sha1).decode()
        for duplicate_idx, row in enumerate(identical_rows):
            original_key = (
                row["original"] if duplicate_idx or row["payload"] is None else None
            )
            original = original_key and Capture(
                original_key["page_id"], original_key["url"], digest
            )
            yield encode_record(
                Capture(page_id, url, digest, duplicate_idx),
                row["payload"],
                row["length"],
                original,
                date,
            )


def _gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as a gzip member, omitting the timestamp so that the output is deterministic."""
    compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
    return compressor.compress(record) + compressor.flush()


def _assign_file_numbers(
    members: Iterable[bytes], file_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield (file number, member) pairs, rolling over when a member would take a file past `file_bytes`."""
    part = size = 0
    for member in members:
        if size and size + len(member) > file_bytes:
            part, size = part + 1, 0
        size += len(member)
        yield part, member


def _commit_file(
    location: str, shard: int, part: int, members: Iterable[bytes]
) -> dict:
    """Write to a unique temporary path, then rename. Concurrent task attempts commit to the same final path."""
    filesystem, root = fs.FileSystem.from_uri(location)
    filesystem.create_dir(root)
    temp_path = f"{root}/.{uuid.uuid4().hex}.open"
    checksum = hashlib.sha256()
    record_count = 0
    size = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as output:
        for member in members:
            output.write(member)
            checksum.update(member)
            record_count, size = record_count + 1, size + len(member)
    sha256 = checksum.hexdigest()
    name = f"{shard:06d}-{part:05d}-{sha256[:12]}.warc.gz"
    filesystem.move(temp_path, f"{root}/{name}")
    return {
        "file": name,
        "shard": shard,
        "part": part,
        "records": record_count,
        "bytes": size,
        "sha256": sha256,
    }


def _read_file(location: str, name: str, expected_count: int) -> Iterator[Record]:
    filesystem, root = fs.FileSystem.from_uri(location)
    record_count = 0
    with filesystem.open_input_stream(f"{root}/{name}", compression="gzip") as stream:
        for record_count, record in enumerate(
            decode_records(io.BufferedReader(stream, 1 << 20)), 1
        ):
            yield record
    if record_count != expected_count:
        raise CorruptArchiveError(
            f"{name} holds {record_count} records, but the manifest lists {expected_count}"
        )


def _to_pyarrow_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a folder to a URI that `pyarrow.fs` accepts."""
    return re.sub(r"^s3[an]:", "s3:", folders.resolve_uri(spark, folder))
