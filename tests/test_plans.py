"""Tests for skew handling and physical plan structure."""

import re
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lag

from tests.awkward_data import write_tables
from tests.support import (
    START,
    assert_same_table,
    minute,
    count_plan_operators,
    get_physical_plan,
    count_records_read,
)
from tickfolio.jobs import feeds
from tickfolio.jobs import series as jobs
from tickfolio.plans import scratch
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import create_scratch_dir, get_checkpoint_dir
from tickfolio.plans.series import CONTEXT, MIN_ROWS_PER_SLICE, Series, prefix_max
from tickfolio.plans.sizes import GROUP_ROWS_SETTING
from tickfolio.plans.steps import run_concurrently


def test_skewed_series_is_sliced_evenly_with_identical_timestamps(spark):
    symbol_expr = "if(id % 2 = 0, 'HOT', string(id % 500)) AS symbol"
    ticks = spark.range(1_500_000).selectExpr(symbol_expr, "0 AS ts", "id AS seq")
    series = Series(ticks, lookback=20)
    sizes = (
        series.rows()
        .groupBy(*series.partition)
        .agg(count("*").alias("n"), count_if(CONTEXT).alias("copies"))
    )
    max_slice_rows, total_rows, context_rows = sizes.select(
        F.max("n"), F.sum("n"), F.sum("copies")
    ).first()
    assert max_slice_rows < 1.5 * MIN_ROWS_PER_SLICE
    assert total_rows - context_rows == 1_500_000
    assert context_rows < 0.05 * total_rows


@pytest.mark.parametrize("lookback", [0, 3, 70])
def test_slices_include_lookback_rows_and_prefix_aggregates(spark_at_scale, lookback):
    ticks = spark_at_scale.range(600).selectExpr(
        "'A' AS symbol", "nullif(id div 100, 0) AS ts", "id AS seq"
    )
    series = Series(ticks, lookback=lookback)
    assert series.is_sliced
    df = (
        series.numbered_rows(top=prefix_max(-col("seq")))
        .withColumn("back", lag("seq", lookback).over(series.window))
        .withColumn("top", greatest(-F.min("seq").over(series.so_far), "top"))
    )
    expected = [
        (seq, seq + 1, seq - lookback if seq >= lookback else None, 0)
        for seq in range(600)
    ]
    assert_same_table(
        series.own_rows(df).select("seq", "row_no", "back", "top"), expected
    )


@pytest.mark.parametrize(
    "job", [jobs.rolling_metrics, jobs.return_risk_metrics, jobs.multi_window_metrics]
)
def test_rolling_jobs_use_one_shuffle_one_sort_and_no_python_udfs(
    either_spark, sample, job
):
    operator_counts = count_plan_operators(job(either_spark, sample.folder))
    assert (operator_counts["Exchange"], operator_counts["Sort"]) == (1, 1)
    assert not [
        name
        for name in operator_counts
        if re.search("Python|Pandas|Arrow|NestedLoop|Cartesian", name)
    ]


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (jobs.rolling_metrics, 2),
        (jobs.drawdown_series, 3),
        (jobs.benchmark_relative_returns, 4),
        (feeds.symbol_coverage, 4),
        (feeds.reconcile_results, 4),
    ],
)
def test_sliced_plans_have_expected_scan_count(spark, busy_day, job, scans):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "10000")
    rows_read = count_records_read(
        session,
        lambda: job(session, busy_day).write.format("noop").mode("append").save(),
    )
    assert scans <= rows_read / 40_000 < scans + 0.2


@pytest.fixture(scope="module")
def busy_day(tmp_path_factory):
    ticks = [
        (n, minute(n / 100), "A" if n % 5 else "QXBRD", 1.0 + n % 7, None, START)
        for n in range(40_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        ticks=ticks,
        tick_corrections=[(1, 1, True, None, START)],
    )


def test_symbol_filter_is_pushed_down_to_scan(spark, sample):
    plan = get_physical_plan(jobs.price_vs_ma(spark, sample.folder))
    assert "EqualTo(symbol,QXBRD)" in plan
    assert "venue" not in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark_at_scale, how):
    fact_df = spark_at_scale.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark_at_scale.range(500).selectExpr("id AS key", "string(id) AS name")
    joined_df = Lookup(lookup_df, "key").join(fact_df, how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_table(joined_df, fact_df.join(lookup_df, "key", how))


def test_salted_lookup_preserves_columns_that_collide_with_internal_names(
    spark_at_scale,
):
    fact_df = spark_at_scale.range(300).selectExpr(
        "id % 2 AS key", "id AS _salt", "'x' AS _KEY", "-id AS __salt"
    )
    lookup_df = spark_at_scale.range(2).selectExpr("id AS key", "string(id) AS _salts")
    assert_same_table(
        Lookup(lookup_df, "key").join(fact_df), fact_df.join(lookup_df, "key", "left")
    )


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(spark):
    assert Lookup(spark.range(100).selectExpr("id", "'short' AS text"), "id").is_small
    assert not Lookup(
        spark.range(100).selectExpr("id", "repeat(string(id), 500000) AS text"), "id"
    ).is_small
    assert not Lookup(
        spark.range(100).selectExpr("id", "sequence(id, 100000) AS numbers"), "id"
    ).is_small


def test_metrics_are_recomputed_on_observation_timeout(spark, monkeypatch):
    assert scratch.materialize_with_metrics(spark.range(5), total=F.sum("id"))[1] == {
        "total": 10
    }
    monkeypatch.setattr(scratch, "_OBSERVATION_SECONDS", 0)
    assert scratch.materialize_with_metrics(spark.range(5), total=F.sum("id"))[1] == {
        "total": 10
    }


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_dir(spark, "test")
    second_dir = create_scratch_dir(spark, "test")
    assert first_dir != second_dir
    assert first_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(spark)
    )


def test_cluster_requires_explicit_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_steps_run_concurrently_and_inherit_caller_context(spark, monkeypatch):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)
    removed_paths = []
    monkeypatch.setattr(
        scratch.folders, "remove_own", lambda _, path: removed_paths.append(path)
    )

    def run_step(num_rows):
        barrier.wait()
        return scratch.materialize(spark.range(num_rows)).count(), sc.getLocalProperty(
            "desk"
        )

    sc.setLocalProperty("desk", "rates")
    with scratch.short_lived_pins(spark):
        results = run_concurrently(spark, lambda: run_step(3), lambda: run_step(5))
    sc.setLocalProperty("desk", None)
    assert results == [(3, "rates"), (5, "rates")] and len(removed_paths) == 2


def test_step_failure_is_raised_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(4).count())
        )
    assert counts == [4]
