"""Tests for tick CSV ingestion and flat CSV output."""

import datetime as dt
import gzip
import math
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests.awkward_data import write_tables
from tests.brute_force import parse_tick_file, parse_tick_rows
from tests.support import (
    START,
    DataSet,
    assert_same_table,
    compute,
    count_spark_jobs,
    table,
)
from tickfolio.jobs import files, series_sql
from tickfolio.operators.rolling import rolling_metrics
from tickfolio.sources.clean_csv import read_uniform_ticks
from tickfolio.sources.flat_csv import write_csv

# Synthetic input files, most of them intentionally malformed.
CSV_FILES = [
    (
        "plain.csv",
        "timestamp,symbol,price\n2024-01-01 09:30:00,AAA,170.5\n2024-01-01 09:31:00,BBB,310.2",
    ),
    (
        "a/b c.gz",
        '\N{BOM}price,note,timestamp,symbol\r\n\r\n1e2,"x, ""y""",2025-03-09T02:30:00.1234567Z, Ø \r\n,,,',
    ),
    (
        "quoted.csv",
        '\n\n"symbol","price","timestamp","venue"\n"","-.5","2025-01-01 00:00:00-05:00",""\n"A","NaN",,V\n',
    ),
    (
        "faults.csv",
        'timestamp,symbol,price\ntimestamp,symbol,price\n,A\n,A,1,2\n \n,A,"12,75"\n,A, 1\n,A,1d\n,A,1e999',
    ),
    (
        "dates.csv",
        "timestamp,symbol,price\n2025-02-30 10:00:00,A,halted\n2025-01-01,A,1\n,A,+7.\n,A,-inf\n,A,Infinity",
    ),
    ("no-price.csv", "timestamp,symbol,last\n2024-01-01 09:30:00,A,1\n"),
    ("twice.csv", "timestamp,symbol,price,price\n2024-01-01 09:30:00,A,1,1\n"),
    ("header-only.csv", "timestamp,symbol,price\n"),
    ("empty.csv", ""),
    ("null.csv", None),
    ("empty.csv", "timestamp,symbol,price\n,RESENT,1\n"),
    ("plain.csv", "timestamp,symbol,price\n,RESENT,2\n"),
]


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory, sample):
    """Return a dataset that combines CSV_FILES with the sample tick files."""
    rows = [
        (index - 3, name, START, body) for index, (name, body) in enumerate(CSV_FILES)
    ]
    folder = tmp_path_factory.mktemp("deliveries")
    return DataSet(
        write_tables(folder, tick_files=rows + sample.rows("SELECT * FROM tick_files"))
    )


@pytest.fixture(scope="module")
def bodies(deliveries):
    return deliveries.rows("SELECT file_id, body FROM tick_files")


def test_ingest_is_idempotent_for_valid_and_rejected_lines(
    either_spark, deliveries, bodies, tmp_path
):
    files.ingest_tick_csv(either_spark, deliveries.folder, str(tmp_path))
    assert_same_table(
        files.ingest_tick_csv(either_spark, deliveries.folder, str(tmp_path)),
        parse_tick_rows(bodies),
    )
    errors = [
        (file_id, reason)
        for file_id, body in bodies
        for reason in parse_tick_file(body)[2]
    ]
    assert_same_table(
        either_spark.read.parquet(f"{tmp_path}/rejected_lines").select(
            "file_id", "reason"
        ),
        errors,
    )


def test_directory_and_archive_reads_match(spark, deliveries, bodies):
    assert_same_table(
        files.read_ticks_csv(spark, deliveries.folder), parse_tick_rows(bodies)
    )
    assert_same_table(
        files.parse_timestamps(spark, deliveries.folder),
        [row[:3] for row in parse_tick_rows(bodies)],
    )


def test_validation_report_counts_lines_by_first_error(spark, deliveries, bodies):
    expected = []
    for file_id, body in bodies:
        header_ok, ticks, errors = parse_tick_file(body)
        counts = [
            Counter(errors)[reason]
            for reason in ("bad_shape", "bad_timestamp", "bad_price")
        ]
        times = sorted(tick[0] for tick in ticks if tick[0]) or [None]
        expected.append(
            (
                file_id,
                header_ok,
                len(ticks) + len(errors),
                *counts,
                len(ticks),
                times[0],
                times[-1],
            )
        )
    assert_same_table(files.validate_tick_csv(spark, deliveries.folder), expected)


def test_rolling_metrics_span_files(either_spark, deliveries, bodies):
    ticks = [(seq, *row[:5]) for seq, row in enumerate(sorted(parse_tick_rows(bodies)))]
    schema = "seq long, file_id long, row_no long, ts timestamp_ntz, symbol string, price double"
    sql = f"SELECT * EXCLUDE (seq) FROM ({series_sql.rolling_metrics('parsed')})"
    expected = deliveries.query(
        sql, parsed=table(either_spark, schema, ticks).toArrow()
    )
    assert_same_table(
        files.csv_rolling_metrics(either_spark, deliveries.folder), expected
    )


def test_ingest_runs_at_most_eight_spark_jobs(spark, sample):
    assert (
        count_spark_jobs(
            spark, lambda: compute(files.ingest_tick_csv(spark, sample.folder))
        )
        <= 8
    )


def test_clean_csv_resolves_columns_by_name_and_preserves_order_of_timestamp_ties(
    either_spark, tmp_path
):
    times = ["2024-01-01", "2024-01-01 07:29", *["2024-01-01 09:30:00+02:00"] * 198]
    lines = [
        "price,lot.size,symbol,timestamp",
        *(f"{n},{n}x,A,{time}" for n, time in enumerate(times, 1)),
    ]
    (tmp_path / "market.csv").write_text("\n".join(lines))
    metrics = rolling_metrics(
        read_uniform_ticks(either_spark, f"{tmp_path}/market.csv"), window=2
    )
    parsed = [
        dt.datetime(2024, 1, 1),
        dt.datetime(2024, 1, 1, 7, 29),
        *[dt.datetime(2024, 1, 1, 7, 30)] * 198,
    ]
    expected = [
        (f"{n}x", ts, n - 0.5 if n > 1 else None) for n, ts in enumerate(parsed, 1)
    ]
    assert_same_table(metrics.select("`lot.size`", "ts", "ma"), expected)


@pytest.mark.parametrize(
    ("line", "fault"),
    [("bad,A,1", "timestamp: bad"), ("2024-01-01,A,halted", "price: halted")],
)
def test_clean_csv_raises_on_malformed_value(spark, tmp_path, line, fault):
    (tmp_path / "market.csv").write_text(f"timestamp,symbol,price\n,,\n{line}\n")
    with pytest.raises(PySparkException, match=f"malformed {fault}"):
        read_uniform_ticks(spark, str(tmp_path)).collect()


def test_converts_short_utc_offsets_and_rejects_unknown_time_zones(
    either_spark, tmp_path
):
    times = [
        "2024-1-2 9:30:00-05",
        "2024-1-2 9:30-5",
        "2024-01-02T20:00+0530",
        "2024-01-02 14:30:00.0 UTC",
    ]
    (tmp_path / "market.csv").write_text(
        "timestamp,symbol,price\n" + "".join(f"{time},A,1\n" for time in times)
    )
    ticks = read_uniform_ticks(either_spark, str(tmp_path))
    assert_same_table(
        ticks.select("ts"), [(dt.datetime(2024, 1, 2, 14, 30),)] * len(times)
    )
    (tmp_path / "other.csv").write_text(
        "timestamp,symbol,price\n2024-1-2 9:3:0 EST,A,1\n"
    )
    with pytest.raises(
        PySparkException, match="malformed timestamp: 2024-1-2 9:3:0 EST"
    ):
        read_uniform_ticks(either_spark, str(tmp_path)).collect()


def test_clean_csv_supports_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "market.csv").write_text(
        'timestamp,symbol,price,note\n,A,1,"two\n""lines"""\n,B,2,one\n'
    )
    ticks = read_uniform_ticks(spark, str(tmp_path), multi_line=True)
    assert_same_table(
        ticks.select("symbol", "note"), [("A", 'two\n"lines"'), ("B", "one")]
    )


def test_extra_columns_are_cast_to_declared_types(spark, tmp_path):
    header = "size,seq,timestamp,symbol,price,booked,note"
    lines = [header, '3,-9,,"",-inf,2024-01-01T09:00:00.5+01:00, null', ",7,,A,NaN,,"]
    (tmp_path / "market.csv").write_text("\n".join(lines))
    ticks = read_uniform_ticks(
        spark,
        str(tmp_path),
        types={"seq": "long", "size": "int", "booked": "timestamp_ntz"},
    )
    booked = dt.datetime(2024, 1, 1, 8, 0, 0, 500_000)
    assert_same_table(
        ticks,
        [
            (-9, None, None, None, 3, booked, " null"),
            (7, None, "A", None, None, None, None),
        ],
    )
    with pytest.raises(PySparkException, match="malformed note:  null"):
        read_uniform_ticks(spark, str(tmp_path), types={"note": "double"}).collect()
    with pytest.raises(ValueError, match="the header must name"):
        read_uniform_ticks(spark, str(tmp_path), types={"absent": "long"})


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        "a,b",
        'say "x"',
        '"',
        '""',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        " a ",
        "\t",
        " ",
        "null",
    ]
    texts += [
        "#a",
        "\\N",
        "Ørn\U0001f4c8",
        "\N{BOM}a",
        "a\x00b",
        "\x00",
        '\x00,"\x00',
        "x" * 100_000,
        None,
    ]
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -2e23, math.inf, None]
    ts = dt.datetime(2025, 3, 9, 2, 30, 0, 1)
    rows = [
        (text, 2**63 - 1 - n, numbers[n % len(numbers)], ts, text)
        for n, text in enumerate(texts)
    ]
    input_df = table(
        spark,
        "first string, id long, number double, ts timestamp_ntz, last string",
        rows,
    )
    write_csv(input_df, f"{tmp_path}/out")
    assert_same_table(write_csv(input_df, f"{tmp_path}/out"), rows)


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    input_df = table(spark, "text string", [(None,), ("",), (" ",), ("a",)])
    assert_same_table(
        write_csv(input_df, f"{tmp_path}/out"), [(None,), (None,), (" ",), ("a",)]
    )


def test_write_csv_rejects_nested_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="nested"):
        write_csv(spark.range(1).selectExpr("array(id) AS ids"), f"{tmp_path}/out")


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"
