"""Tests for schema and timestamp format inference on clean tick CSV files."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_table, column, get_physical_plan
from tickfolio.sources.clean_csv import read_inferred_ticks

MARCH_4 = dt.datetime(2025, 3, 4)
APRIL_3 = dt.datetime(2025, 4, 3)
TIMESTAMP_CASES = {
    "iso": {
        "2025-03-09T02:30:11.250000": dt.datetime(2025, 3, 9, 2, 30, 11, 250_000),
        "0001-01-01": dt.datetime.min,
    },
    "offsets": {
        "2025-3-3 19:00:00-05": MARCH_4,
        "2025-03-04 05:30 +05:30": MARCH_4,
        "2025-03-04T00:00Z": MARCH_4,
    },
    "ambiguous slashes": {
        "03/04/2025 15:02": MARCH_4.replace(hour=15, minute=2),
        "4/3/2025": APRIL_3,
        "": None,
    },
    "one day first": {
        "04/03/2025 00:00:00": MARCH_4,
        "13/03/2025 00:00:01": dt.datetime(2025, 3, 13, 0, 0, 1),
    },
    "dots": {"04.03.2025": MARCH_4},
    "month names": {
        "04 Mar 2025": MARCH_4,
        "3 APR 2025 9:30": APRIL_3.replace(hour=9, minute=30),
    },
    "long month names": {
        '"March 4, 2025"': MARCH_4,
        "May 1 2025": dt.datetime(2025, 5, 1),
    },
    "digits only": {"20250304": MARCH_4},
    "twelve hours": {
        "3/4/2025 12:00 AM": MARCH_4,
        "3/4/2025 12:00:00 pm": MARCH_4.replace(hour=12),
        "3/3/2025 7:00PM-05": MARCH_4,
        "3/4/2025 12:00": MARCH_4.replace(hour=12),
    },
}


def write_timestamp_csv(folder, timestamps):
    lines = (f"{seq},{ts},A,1\n" for seq, ts in enumerate(timestamps))
    (folder / "a.csv").write_text("seq,timestamp,symbol,price\n" + "".join(lines))
    return str(folder)


@pytest.mark.parametrize("times", TIMESTAMP_CASES.values(), ids=TIMESTAMP_CASES)
def test_infers_timestamp_format_from_values(spark, tmp_path, times):
    assert column(
        read_inferred_ticks(spark, write_timestamp_csv(tmp_path, times)), "ts"
    ) == list(times.values())


def test_each_date_is_validated_and_parsed_only_once(spark, tmp_path):
    ticks = read_inferred_ticks(
        spark, write_timestamp_csv(tmp_path, ["13/03/2025 10:00-05"])
    )
    assert column(ticks, "ts") == [dt.datetime(2025, 3, 13, 15)]
    assert get_physical_plan(ticks).count("d/M/yyyy") == 2


def test_last_row_disambiguates_date_format_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    ticks = read_inferred_ticks(
        session, write_timestamp_csv(tmp_path, [*["04/03/2025"] * 5000, "31/03/2025"])
    )
    assert (
        ticks.rdd.getNumPartitions() > 1
        and column(ticks, "ts")[:-1] == [MARCH_4] * 5000
    )


@pytest.mark.parametrize(
    "misfit",
    [
        "03/13/2025",
        "2025-03-14",
        "30/02/2025",
        "halted",
        " ",
        "14/03/2025 25:00",
        "14/03/2025 10:00 CET",
    ],
)
def test_inconsistent_or_malformed_timestamp_fails_load(spark, tmp_path, misfit):
    with pytest.raises(
        (ValueError, PySparkException), match=f"malformed timestamp.*{misfit}"
    ):
        read_inferred_ticks(
            spark, write_timestamp_csv(tmp_path, ["13/03/2025", "14/03/2025", misfit])
        ).collect()


def test_infers_narrowest_lossless_type_for_extra_columns(either_spark, tmp_path):
    columns = {
        "whole": ("bigint", ["-9223372036854775808", '""', "7"], [-(2**63), None, 7]),
        "lot.size": ("double", ["1", "-.5", "2e3"], [1.0, -0.5, 2000.0]),
        "code": ("string", ["007", "12", "3"], None),
        "huge": ("string", ["9223372036854775808", "1", "2"], None),
        "padded": ("string", [" 1", "2", "3"], None),
        "java": ("string", ["1d", "2", "0x1p3"], None),
        "blank": ("string", ["", "", '""'], [None] * 3),
    }
    lines = zip(
        *([name, *texts] for name, (_, texts, _) in columns.items()),
        ["timestamp,symbol,price", *[",1,"] * 3],
    )
    (tmp_path / "a.csv").write_text("\n".join(map(",".join, lines)))
    ticks = read_inferred_ticks(either_spark, f"{tmp_path}/a.csv").drop(
        "seq", "ts", "price"
    )
    assert ticks.dtypes == [
        ("symbol", "string"),
        *((name, dtype) for name, (dtype, *_) in columns.items()),
    ]
    assert_same_table(
        ticks,
        list(zip("111", *(values or texts for _, texts, values in columns.values()))),
    )


def test_reads_files_with_different_schemas_and_multiline_fields(spark, tmp_path):
    (tmp_path / "later").mkdir()
    (tmp_path / "a.csv").write_bytes(
        b'timestamp,symbol,price,note\n,A,1,"x\n\ntimestamp,""y""\r"\n," B ",NaN,"\n"\n'
    )
    (tmp_path / "later/b c.csv").write_text(
        '\N{BOM}"price",size,timestamp,symbol\r\n2.5,3,2025-03-04,null\r\n'
    )
    (tmp_path / "header-only.csv").write_text("symbol,price,timestamp\n")
    (tmp_path / "empty.csv").touch()
    ticks = (
        read_inferred_ticks(spark, str(tmp_path))
        .orderBy("seq")
        .select("ts", "symbol", "price", "note", "size")
    )
    first_row = (None, "A", 1.0, 'x\n\ntimestamp,"y"\r', None)
    assert ticks.collect() == [
        first_row,
        (None, " B ", None, "\n", None),
        (MARCH_4, "null", 2.5, None, 3),
    ]


@pytest.mark.parametrize(
    "text", ["", "timestamp,symbol\n", "timestamp,symbol,price,Price\n"]
)
def test_rejects_invalid_header(spark, tmp_path, text):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(ValueError, match="header"):
        read_inferred_ticks(spark, str(tmp_path))
