"""Tests that incremental TickStore loads match a full write and that append cost depends only on batch size."""

from functools import partial

import pytest
from pyspark.sql.functions import expr, lit

from tests.support import assert_same_table, count_plan_operators, count_records_read
from tickfolio.jobs import series as jobs
from tickfolio.jobs import series_sql
from tickfolio.operators.drawdown import drawdown_episodes, drawdown_series
from tickfolio.operators.risk import symbol_risk, symbol_risk_history
from tickfolio.operators.rolling import (
    price_vs_ma,
    return_risk_metrics,
    rolling_metrics,
)
from tickfolio.operators.signals import (
    daily_sharpe_leaders,
    ma_crossovers,
    return_outliers,
)
from tickfolio.plans.sizes import GROUP_ROWS_SETTING
from tickfolio.sources import folders, tick_store
from tickfolio.sources.tick_store import TickStore

SLICE_ROWS = 60
OPERATORS = {
    "rolling": partial(rolling_metrics, window=4),
    "forward fill": partial(return_risk_metrics, window=4, forward_fill=True),
    "drawdowns": drawdown_series,
    "episodes": drawdown_episodes,
    "symbol risk": partial(symbol_risk, window=4),
    "risk history": partial(symbol_risk_history, window=4),
    "crossovers": partial(ma_crossovers, window=4),
    "outliers": partial(return_outliers, window=3, threshold=0.5),
    "leaders": partial(daily_sharpe_leaders, window=4),
    "chart": partial(price_vs_ma, symbol="HOT", window=4),
}


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, SLICE_ROWS)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


def generate_feed(spark, start, end):
    """Generate skewed ticks with a newly listed symbol, tied timestamps, NaN prices, null keys and very late data."""
    hours_expr = "CASE WHEN id % 70 = 3 THEN NULL WHEN id % 11 = 0 THEN id * 7 % 200 ELSE id div 4 END"
    return spark.range(start, end, numPartitions=2).selectExpr(
        "id AS seq",
        "CASE WHEN id % 50 = 1 THEN NULL WHEN id % 3 > 0 THEN 'HOT' WHEN id < 900 THEN 'OLD' ELSE 'NEW' END AS symbol",
        f"TIMESTAMP_NTZ '2025-03-03' + make_dt_interval(0, int({hours_expr})) AS ts",
        "if(id % 13 = 0, double('nan'), 100 + 30 * sin(id / 90) + id * 17 % 5) AS price",
    )


def get_slice_lengths(store):
    return [row[0] for row in store.series().extents().select("_length").collect()]


@pytest.fixture(scope="module")
def appended(session, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store") / "trader's loads 100%")
    TickStore.write(generate_feed(session, 0, 802), store_dir, lookback=4, buckets=3)
    TickStore.append(generate_feed(session, 802, 1501), store_dir)
    return TickStore.append(
        generate_feed(session, 1501, 2400).select("price", "ts", "symbol", "seq"),
        store_dir,
    )


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_incremental_loads_match_full_table_results(spark, appended, operator):
    expected = operator(generate_feed(spark, 0, 2400)).toArrow()
    assert len(expected) > 0
    assert_same_table(operator(appended), expected)


def test_appended_ticks_are_sliced_for_shuffle_free_windows(appended):
    assert (
        len(appended.parts) == 3 and max(get_slice_lengths(appended)) < 2 * SLICE_ROWS
    )
    assert not {"Exchange", "BroadcastExchange"} & set(
        count_plan_operators(rolling_metrics(appended, window=4))
    )
    assert "Exchange" not in count_plan_operators(
        return_risk_metrics(appended, window=4)
    )


def test_append_job_matches_reference_sql(spark, sample, tmp_path):
    metrics = jobs.appended_rolling_metrics(spark, sample.folder, str(tmp_path))
    assert_same_table(metrics, sample.query(series_sql.ROLLING_METRICS))
    assert len(TickStore(spark, str(tmp_path)).parts) == 3


def test_append_is_idempotent_and_does_not_scan_history(spark, tmp_path, monkeypatch):
    store_dir = str(tmp_path)
    batch = generate_feed(spark, 50_010, 50_020)
    TickStore.write(generate_feed(spark, 0, 50_000), store_dir, lookback=4, buckets=2)
    previous_store = TickStore.append(
        generate_feed(spark, 50_000, 50_010), store_dir, load=1
    )

    def interrupt_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "mark_finished", interrupt_commit)
        TickStore.append(batch, store_dir, load=2)
    assert (
        count_records_read(spark, lambda: TickStore.append(batch, store_dir, load=2))
        < 1000
    )
    assert TickStore.append(batch, store_dir, load=2).ticks().count() == 50_020
    assert previous_store.ticks().count() == 50_010

    compacted = TickStore.compact(spark, store_dir)
    assert compacted.ticks().count() == 50_020 and "Sort" not in count_plan_operators(
        rolling_metrics(compacted, window=4)
    )
    assert TickStore.append(batch, store_dir, load=2).parts == compacted.parts


def test_append_compacts_store_when_layout_limits_are_exceeded(
    session, tmp_path, monkeypatch
):
    store_dir = str(tmp_path)
    TickStore.write(generate_feed(session, 0, 0), store_dir, lookback=4, buckets=2)
    assert len(TickStore.append(generate_feed(session, 0, 600), store_dir).parts) == 1

    backfill_ticks = generate_feed(session, 600, 1200).withColumn(
        "ts", expr("ts - INTERVAL 1 YEAR")
    )
    backfilled = TickStore.append(backfill_ticks, store_dir)
    assert (
        len(backfilled.parts) == 1
        and max(get_slice_lengths(backfilled)) < 2 * SLICE_ROWS
    )

    monkeypatch.setattr(tick_store, "MAX_PARTS", 1)
    compacted = TickStore.append(generate_feed(session, 1200, 1210), store_dir)
    assert len(compacted.parts) == 1 and compacted.ticks().count() == 1210

    assert (
        TickStore.append(generate_feed(session, 0, 0), store_dir).parts
        == compacted.parts
    )
    with pytest.raises(ValueError, match="the store has the columns"):
        TickStore.append(
            generate_feed(session, 0, 1).withColumn("venue", lit("X")), store_dir
        )


def test_stream_appends_to_store_with_foreach_batch(session, tmp_path):
    store_dir = f"{tmp_path}/store"
    landing_dir = f"{tmp_path}/landing"
    new_ticks = generate_feed(session, 300, 500)
    TickStore.write(generate_feed(session, 0, 300), store_dir, lookback=4, buckets=2)
    new_ticks.write.parquet(landing_dir)
    stream = session.readStream.schema(new_ticks.schema).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(
        lambda ticks, batch_id: TickStore.append(ticks, store_dir, batch_id)
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    compute_metrics = partial(rolling_metrics, window=4)
    assert_same_table(
        compute_metrics(TickStore(session, store_dir)),
        compute_metrics(generate_feed(session, 0, 500)),
    )
