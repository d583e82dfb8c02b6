"""Tests that TickStore gives the same results as a plain table without shuffling, sorting or sampling."""

from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_table,
    measure_shuffle_bytes,
    compute,
    count_spark_jobs,
    count_plan_operators,
    make_price_ticks,
)
from tickfolio.jobs import series as jobs
from tickfolio.jobs import series_sql
from tickfolio.operators.drawdown import drawdown_series
from tickfolio.operators.risk import symbol_risk
from tickfolio.operators.rolling import (
    multi_window_metrics,
    return_risk_metrics,
    rolling_metrics,
    rolling_volatility,
)
from tickfolio.operators.ticks import normalize_prices
from tickfolio.sources.tables import read_table
from tickfolio.sources.tick_store import TickStore

SHUFFLE_FREE_OPERATORS = {
    "rolling": partial(rolling_metrics, window=8),
    "return risk": partial(return_risk_metrics, window=3),
    "volatility": partial(rolling_volatility, window=8),
    "several windows": partial(multi_window_metrics, windows=[2, 8]),
}
OTHER_OPERATORS = {
    "forward fill": partial(rolling_metrics, window=8, forward_fill=True),
    "drawdowns": drawdown_series,
    "symbol risk": partial(symbol_risk, window=8),
    "risk beyond the lookback": partial(symbol_risk, window=30),
    "beyond the lookback": partial(rolling_metrics, window=30),
    "another order": partial(
        return_risk_metrics, window=3, order=("received_at", "seq")
    ),
}


@pytest.fixture(scope="module")
def store(spark, spark_at_scale, awkward, tmp_path_factory):
    """Write the edge-case ticks in very small slices, then open the store from a different Spark session."""
    store_dir = str(tmp_path_factory.mktemp("store") / "trader's ticks 100%")
    TickStore.write(
        read_table(spark_at_scale, awkward.folder, "ticks"),
        store_dir,
        lookback=8,
        buckets=5,
    )
    return TickStore(spark, store_dir)


@pytest.mark.parametrize(
    "operator",
    (SHUFFLE_FREE_OPERATORS | OTHER_OPERATORS).values(),
    ids=SHUFFLE_FREE_OPERATORS | OTHER_OPERATORS,
)
def test_store_results_match_source_table(spark, awkward, store, operator):
    assert_same_table(
        operator(store), operator(read_table(spark, awkward.folder, "ticks"))
    )


@pytest.mark.parametrize(
    "operator", SHUFFLE_FREE_OPERATORS.values(), ids=SHUFFLE_FREE_OPERATORS
)
def test_window_operators_run_in_one_job_without_shuffle_or_sort(
    spark, store, operator
):
    assert not {"Exchange", "BroadcastExchange", "Sort"} & set(
        count_plan_operators(operator(store))
    )
    assert count_spark_jobs(spark, lambda: compute(operator(store))) == 1


def test_store_returns_each_tick_once_and_leaves_catalog_empty(spark, awkward, store):
    assert_same_table(
        store.ticks(), normalize_prices(read_table(spark, awkward.folder, "ticks"))
    )
    assert not spark.catalog.listTables()


def test_store_jobs_match_reference_sql(spark, sample):
    assert_same_table(
        jobs.stored_rolling_metrics(spark, sample.folder),
        sample.query(series_sql.ROLLING_METRICS),
    )
    risk_metrics = jobs.stored_return_risk_metrics(spark, sample.folder)
    assert_same_table(risk_metrics, sample.query(series_sql.RETURN_RISK_METRICS))


def test_skewed_and_null_symbols_are_distributed_across_buckets(spark, tmp_path):
    symbol_expr = "if(id % 3 > 0, 'HOT', NULL) AS symbol"
    ticks = spark.range(200_000).selectExpr(
        "id AS seq", symbol_expr, "0 AS ts", "1 AS price"
    )
    metrics = rolling_metrics(
        TickStore.write(ticks, str(tmp_path), lookback=20, buckets=8)
    )
    sizes = [
        row["count"]
        for row in metrics.select(spark_partition_id().alias("n"))
        .groupBy("n")
        .count()
        .collect()
    ]
    assert sum(sizes) == 200_000 and max(sizes) < 200_000 / 4


def test_running_peaks_propagate_across_slices_without_shuffling_ticks(spark, tmp_path):
    ticks = spark.range(200_000).selectExpr(
        "id AS seq", "'HOT' AS symbol", "0 AS ts", "rand(1) AS price"
    )
    store = TickStore.write(ticks, str(tmp_path), lookback=20, buckets=8)
    for operator in (drawdown_series, symbol_risk):
        assert measure_shuffle_bytes(spark, partial(compute, operator(store))) < 20_000


def test_readers_open_latest_committed_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TickStore(spark, str(tmp_path))
    first_version = TickStore.write(make_price_ticks(spark, A=[1, 2]), str(tmp_path))
    (tmp_path / "version-000000007-stopped").mkdir()
    assert TickStore(spark, str(tmp_path)).ticks().count() == 2
    TickStore.write(make_price_ticks(spark), str(tmp_path), buckets=2)
    assert rolling_metrics(TickStore(spark, str(tmp_path)), forward_fill=True).isEmpty()
    assert_same_table(
        rolling_metrics(first_version, window=2, forward_fill=True).select("ma"),
        [(None,), (1.5,)],
    )
