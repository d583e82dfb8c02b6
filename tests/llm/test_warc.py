"""Test WARC archive round trips, on-disk layout and failure handling."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.llm.corpus import (
    sorted_rows,
    generate_text,
    read_arrow_table,
    with_extra_columns,
)
from tests.support import table
from tickfolio.llm import jobs, warc
from tickfolio.llm.tables import SCHEMAS
from tickfolio.llm.warc import read_warc, write_warc

# Synthetic pages: one third share a URL and another third share a payload.
PAGES = [
    (
        n,
        f"http://{f'site{n % 17:02}' if n % 3 else 'hot'}.example/",
        generate_text(1 if n % 3 == 1 else n + 99, 150),
    )
    for n in range(-30, 210)
]
SMALL_FILE_OPTIONS = {"file_bytes": 6000, "min_shards": 5}


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected_records(pages):
    first_id_by_html = {}
    for page_id, url, html in sorted(pages):
        payload = (html or "").encode()
        original_id = first_id_by_html.setdefault(html or "", page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, url, *type_and_ref, len(payload), digest(html), (
            payload if original_id == page_id else None
        )


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("warc") / "an archive")
    return (
        archive_dir,
        write_warc(
            table(spark, SCHEMAS["pages"], PAGES), archive_dir, **SMALL_FILE_OPTIONS
        ).collect(),
    )


def test_archived_pages_job_lists_every_page(spark, sample):
    pages = [
        tuple(row.values()) for row in read_arrow_table(sample, "pages").to_pylist()
    ]
    expected = [
        (i, size, sha1, record_type, refers_to)
        for i, _, record_type, refers_to, size, sha1, _ in expected_records(pages)
    ]
    assert sorted_rows(
        jobs.archived_pages(spark, sample.folder).collect()
    ) == sorted_rows(expected)


def test_round_trip_preserves_records(spark, archive):
    assert sorted_rows(read_warc(spark, archive[0]).collect()) == sorted_rows(
        expected_records(PAGES)
    )


def test_files_are_sorted_size_limited_balanced_and_match_manifest(archive):
    archive_dir, manifest = archive
    files = read_warc_files(archive_dir)
    assert {row.file: (row.bytes, row.sha256) for row in manifest} == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert max(map(len, files.values())) <= 6000 and not list(
        Path(archive_dir).glob(".*.open")
    )
    assert (
        max(
            sum(row.records for row in manifest if row.shard == shard)
            for shard in range(5)
        )
        < len(PAGES) / 3
    )

    text = gzip.decompress(b"".join(files.values())).decode()
    sort_keys = [
        (url, int(i))
        for url, i in re.findall(r"WARC-Target-URI: (\S+)\r\nWARC-Page-ID: (\S+)", text)
    ]
    assert sort_keys == sorted((url, page_id) for page_id, url, _ in PAGES)
    response_ids = re.findall(r"WARC-Type: response\r\nWARC-Record-ID: (\S+)", text)
    assert len(set(re.findall(r"WARC-Refers-To: (\S+)", text)) & set(response_ids)) == 1


def test_output_is_deterministic_across_partitioning_and_task_retries(
    spark_at_scale, archive, tmp_path, monkeypatch
):
    original_commit = warc._commit_file

    def commit_then_fail_once(location, shard, part, members):
        entry = original_commit(location, shard, part, members)
        if part == 1 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return entry

    monkeypatch.setattr(warc, "_commit_file", commit_then_fail_once)
    write_warc(
        table(spark_at_scale, SCHEMAS["pages"], PAGES[::-1]).repartition(7),
        str(tmp_path),
        **SMALL_FILE_OPTIONS,
    )
    assert read_warc_files(tmp_path) == read_warc_files(archive[0])


def test_range_partitions_by_full_url_into_target_size_shards(spark, tmp_path):
    pages = [
        (n, f"http://long.example/{'x' * 5000}{999 - n}", f"{n:488}") for n in range(60)
    ]
    manifest_df = write_warc(
        table(spark, SCHEMAS["pages"], pages),
        str(tmp_path),
        shard_bytes=3000,
        min_shards=1,
    )
    assert sorted((row.shard, row.records) for row in manifest_df.collect()) == [
        (shard, 3) for shard in range(20)
    ]
    text = gzip.decompress(b"".join(read_warc_files(tmp_path).values())).decode()
    assert re.findall(r"WARC-Page-ID: (\d+)", text) == [
        str(n) for n in reversed(range(60))
    ]


def test_missing_output_file_aborts_commit(spark, tmp_path, monkeypatch):
    original_commit = warc._commit_file
    executor_local_uri = (tmp_path / "executor").as_uri()
    monkeypatch.setattr(
        warc,
        "_commit_file",
        lambda location, shard, *args: original_commit(
            location if shard else executor_local_uri, shard, *args
        ),
    )
    with pytest.raises(OSError, match="000000-00000-.* did not reach"):
        write_warc(
            table(spark, SCHEMAS["pages"], PAGES), f"{tmp_path}/archive", min_shards=2
        )
    with pytest.raises(FileNotFoundError):
        read_warc(spark, f"{tmp_path}/archive")


def test_round_trip_on_viewfs_mount(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawl.link./archives", tmp_path.as_uri()
    )
    write_warc(
        table(spark, SCHEMAS["pages"], PAGES[:9]),
        "viewfs://crawl/archives/a",
        min_shards=2,
    )
    actual = read_warc(spark, "viewfs://crawl/archives/a").collect()
    assert sorted_rows(actual) == sorted_rows(expected_records(PAGES[:9]))


def test_handles_edge_case_pages(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    large_html = "x" * 9_000_000
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "a b\r\nX: y", warc_like_html),
        (4, "u", large_html),
        (None, "n", "t"),
    ]
    pages += [(5, "r", "t")] * 2
    write_warc(
        with_extra_columns(
            table(spark, SCHEMAS["pages"], pages), "key", "payload", "shard"
        ),
        str(tmp_path),
    )
    assert sorted_rows(
        read_warc(spark, str(tmp_path), payloads=False).drop("payload").collect()
    ) == sorted_rows(
        [
            (1, None, "response", None, 0, digest("")),
            (2, None, "revisit", 1, 0, digest("")),
            (
                3,
                "a%20b%0D%0AX:%20y",
                "response",
                None,
                len(warc_like_html) + 1,
                digest(warc_like_html),
            ),
            (4, "u", "response", None, len(large_html), digest(large_html)),
            (5, "r", "response", None, 1, digest("t")),
            (5, "r", "revisit", 5, 1, digest("t")),
            (None, "n", "revisit", 5, 1, digest("t")),
        ]
    )


def test_small_payloads_are_not_deduplicated_and_corruption_is_detected(
    spark, tmp_path
):
    pages_df = table(spark, SCHEMAS["pages"], [(1, "a", "tiny"), (2, "b", "tiny")])
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=5, min_shards=1)
    assert [row.record_type for row in read_warc(spark, str(tmp_path)).collect()] == [
        "response"
    ] * 2

    # Intentionally corrupt the archive.
    ((name, data),) = read_warc_files(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"tiny", b"tidy"))
    )
    with pytest.raises(PythonException, match="cut off or altered"):
        read_warc(spark, str(tmp_path)).collect()


def test_archive_requires_manifest_and_cannot_be_overwritten(spark, tmp_path):
    empty_df = table(spark, SCHEMAS["pages"], [])
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    assert (
        write_warc(empty_df, str(tmp_path)).isEmpty()
        and read_warc(spark, str(tmp_path)).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_warc(empty_df, str(tmp_path))
