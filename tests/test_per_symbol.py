"""Tests for custom per-symbol calculations."""

import datetime as dt
import operator

import pandas as pd
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_table, minute, make_price_ticks, table
from tickfolio.jobs import series, series_sql
from tickfolio.operators import per_symbol
from tickfolio.operators.per_symbol import RunningState, apply_per_symbol
from tickfolio.operators.rolling import rolling_statistics


def test_ema_matches_reference_implementation(either_spark, awkward):
    expected, states = [], {}
    sorted_rows = awkward.rows(
        f"SELECT seq, symbol, ts, price FROM {series_sql.SERIES} ORDER BY ts, seq"
    )
    for seq, symbol, ts, price in sorted_rows:
        count, ema = states.get(symbol, (0, None))
        if price is not None:
            ema = price if ema is None else (19 * ema + 2 * price) / 21
        states[symbol] = count + 1, ema
        expected.append((seq, symbol, ts, *states[symbol]))
    assert_same_table(
        series.exponential_moving_average(either_spark, awkward.folder), expected
    )


def test_ema_scales_task_count_and_preserves_long_precision(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(per_symbol, "TASK_ROWS", 100)
    columns = (
        "id AS seq",
        "'A' AS symbol",
        "TIMESTAMP_NTZ '2025-01-01' AS ts",
        "1d AS price",
    )
    ticks = spark_at_scale.range(2**60, 2**60 + 2000).selectExpr(*columns)
    actual = (
        per_symbol.exponential_moving_average(ticks)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert len(actual) == 2000 and (actual["seq"] - actual["row_no"] == 2**60 - 1).all()
    assert actual["task"].value_counts().max() <= 500


def test_lookback_mode_matches_builtin_moving_average(either_spark):
    ticks = make_price_ticks(
        either_spark, A=[100 + n * n % 17 for n in range(200)], B=[1, 2, 3]
    )
    actual = apply_per_symbol(
        ticks,
        lambda pdf: pdf[["seq"]].assign(ma=pdf["price"].rolling(4).mean()),
        "seq long, ma double",
        lookback=3,
    )
    assert_same_table(
        actual,
        rolling_statistics(ticks, {"ma": "moving_average"}, 4).select("seq", "ma"),
    )


def test_default_mode_passes_full_sorted_series_and_allows_aggregation(spark):
    def summarize(pdf):
        return pd.DataFrame(
            {"symbol": pdf["symbol"][:1], "path": str(pdf["price"].tolist())}
        )

    result = apply_per_symbol(
        make_price_ticks(spark, A=[3, 1, 2], B=[9]),
        summarize,
        "symbol string, path string",
    )
    assert_same_table(result, [("A", "[3.0, 1.0, 2.0]"), ("B", "[9.0]")])


def test_all_modes_handle_extreme_timestamps_and_small_arrow_batches(either_spark):
    timestamps = [
        dt.datetime(1, 1, 1),
        *map(minute, range(148)),
        dt.datetime(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    rows = [(n, "A", ts, 1.0) for n, ts in enumerate(timestamps)]
    ticks = table(
        either_spark, "seq long, symbol string, ts timestamp_ntz, price double", rows
    )

    def number_rows(pdf, offset=0):
        return pdf[["ts"]].assign(
            number=range(offset, offset + len(pdf)), held=len(pdf)
        )

    def number_from_previous_row(pdf):
        return number_rows(pdf).assign(number=pdf["seq"].shift(fill_value=-1) + 1)

    def number_across_batches(batches):
        offset = 0
        for pdf in batches:
            yield number_rows(pdf, offset)
            offset += len(pdf)

    modes = [
        (number_rows, {}, 150),
        (number_from_previous_row, {"lookback": 1}, 8),
        (number_rows, {"state": RunningState(0, len, operator.add)}, 7),
        (number_across_batches, {"in_batches": True}, 7),
    ]
    either_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        for func, options, max_batch_rows in modes:
            result = apply_per_symbol(
                ticks, func, "ts timestamp_ntz, number long, held int", **options
            ).toArrow()
            assert_same_table(
                result.drop_columns("held"),
                [(ts, n) for n, ts in enumerate(timestamps)],
            )
            assert max(result["held"].to_pylist()) == max_batch_rows
    finally:
        either_spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
