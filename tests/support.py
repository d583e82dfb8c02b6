"""Helpers for building test data and comparing tables."""

from __future__ import annotations

import datetime as dt
import json
import re
import tempfile
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickfolio.session import build_session

START = dt.datetime(2025, 3, 3, 14, 30)


def start_session() -> SparkSession:
    """Start a local session that retries failed tasks once. Results must not depend on its non-UTC time zone."""
    spark = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Tests are too short to benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


class DataSet:
    """A directory of Parquet input tables, each registered as a DuckDB view."""

    def __init__(self, folder: str):
        self.folder = str(folder)
        self._duck = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            self._duck.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")

    def query(self, sql: str, **extra_tables: pa.Table) -> pa.Table:
        for name, rows in extra_tables.items():
            self._duck.register(name, rows)
        return self._duck.sql(sql).to_arrow_table()

    def rows(self, sql: str) -> list[tuple]:
        return self._duck.sql(sql).fetchall()


def minute(number: float) -> dt.datetime:
    """Return the timestamp `number` minutes after `START`."""
    return START + dt.timedelta(minutes=number)


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a two-partition DataFrame from a DDL schema and Python tuples."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    ).repartition(2)


def _arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_price_ticks(spark: SparkSession, **prices: list[float | None]) -> DataFrame:
    """Create ticks at one-minute intervals for each symbol, with the input rows in reverse order."""
    ticks = [
        (symbol, minute(n), price)
        for symbol, series in prices.items()
        for n, price in enumerate(series)
    ]
    rows = [(seq, *tick) for seq, tick in enumerate(ticks)]
    return table(
        spark, "seq long, symbol string, ts timestamp_ntz, price double", rows[::-1]
    )


def column(rows: DataFrame, name: str, order: str = "seq") -> list:
    """Collect the values of column `name`, sorted by column `order`."""
    return rows.toArrow().sort_by(order)[name].to_pylist()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a relative tolerance of 1e-9, and NULL is distinct from NaN.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, list):
        expected = _arrow_table(expected, actual.schema)
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected

    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows: "
            f"{actual.take(mismatches[:3]).to_pylist()} instead of {expected.take(mismatches[:3]).to_pylist()}"
        )


def compute(rows: DataFrame) -> None:
    """Force full evaluation of a DataFrame by writing it to the noop sink."""
    rows.write.format("noop").mode("append").save()


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_plan_operators(rows: DataFrame) -> Counter:
    return Counter(re.findall(r"[+:]- (?:\*\(\d+\) )?(\w+)", get_physical_plan(rows)))


def count_records_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of records read from files and checkpoints while `action` runs."""
    events = _capture_events(spark, action)
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle bytes written while `action` runs."""
    task_metrics = (
        event["Task Metrics"]
        for event in _capture_events(spark, action)
        if "Task Metrics" in event
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )


def measure_result_sizes(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Return the size in bytes of each task result sent to the driver while `action` runs."""
    return [
        event["Task Metrics"]["Result Size"]
        for event in _capture_events(spark, action)
        if "Task Metrics" in event
    ]


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs triggered by `action`."""
    return sum(
        event["Event"] == "SparkListenerJobStart"
        for event in _capture_events(spark, action)
    )


def _capture_events(spark: SparkSession, action: Callable[[], object]) -> list[dict]:
    """Run `action` and return only the Spark listener events emitted during the call."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty(60_000)
            sc.removeSparkListener(listener)
            listener.stop()
        return [
            json.loads(line) for line in Path(log_dir, "work").read_bytes().splitlines()
        ]
