"""Tests for corrections, backup merges, reconciliation, sorting and approximate profiling."""

import math

import pyarrow.parquet as pq

from tests.support import assert_same_table, table
from tickfolio.jobs import feeds as jobs
from tickfolio.jobs import series_sql
from tickfolio.operators.feeds import apply_corrections, merge_backup
from tickfolio.operators.reconcile import reconcile_tables
from tickfolio.operators.ticks import head_per_symbol
from tickfolio.sources.tables import read_table


def test_apply_corrections_is_idempotent(spark, awkward):
    corrections = read_table(spark, awkward.folder, "tick_corrections")
    corrected_df = apply_corrections(
        read_table(spark, awkward.folder, "ticks"), corrections
    ).ticks
    assert_same_table(apply_corrections(corrected_df, corrections).ticks, corrected_df)


def test_unmatched_corrections_are_quarantined(spark, awkward, tmp_path):
    jobs.apply_tick_corrections(spark, awkward.folder, str(tmp_path))
    expected = awkward.rows(
        "SELECT DISTINCT correction_id FROM tick_corrections ANTI JOIN ticks USING (seq)"
    )
    assert expected
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/unmatched_corrections").select("correction_id"),
        expected,
    )


def test_merge_backup_is_idempotent(spark, awkward):
    backup = read_table(spark, awkward.folder, "backup_ticks")
    merged_df = merge_backup(read_table(spark, awkward.folder, "ticks"), backup)
    assert_same_table(merge_backup(merged_df, backup), merged_df)


def test_head_per_symbol_is_idempotent(spark_at_scale, awkward):
    head_df = head_per_symbol(read_table(spark_at_scale, awkward.folder, "ticks"), 70)
    expected_sql = """SELECT seq, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS row_no
               FROM ticks WHERE symbol IS NOT NULL QUALIFY row_no <= 70"""
    assert_same_table(head_df.select("seq", "row_no"), awkward.query(expected_sql))
    assert_same_table(head_per_symbol(head_df, 70), head_df)


def test_sorted_ticks_are_stored_in_order(spark, awkward, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = (
        jobs.sort_ticks(session, awkward.folder, str(tmp_path))
        .toArrow()
        .sort_by("row_no")
    )
    files = sorted(tmp_path.glob("ticks/*.parquet"))
    sorted_rows = awkward.rows(
        "SELECT seq FROM ticks ORDER BY symbol NULLS FIRST, ts NULLS FIRST, seq"
    )
    expected = [seq for (seq,) in sorted_rows]
    assert len(files) > 1
    assert [
        seq for file in files for seq in pq.read_table(file)["seq"].to_pylist()
    ] == expected
    assert result["seq"].to_pylist() == expected
    assert result["row_no"].to_pylist() == list(range(1, len(expected) + 1))


def test_reconcile_tables_handles_strings_null_keys_and_tolerances(spark):
    schema = "book string, id int, amount double, label string"
    old = table(
        spark,
        schema,
        [
            (None, 1, 10.0, "a"),
            ("x", 2, 10.0, "a"),
            ("x", 3, None, None),
            ("x", 4, 1.0, "a"),
        ],
    )
    new = table(
        spark,
        schema,
        [
            (None, 1, 10.4, "a"),
            ("x", 2, 12.0, "A"),
            ("x", 3, None, None),
            ("x", 5, 2.0, "a"),
        ],
    )
    assert_same_table(
        reconcile_tables(old, new, ["book", "id"], rtol=0.01, atol=0.3),
        [
            ("x", 2, "amount", "changed", "10.0", "12.0"),
            ("x", 2, "label", "changed", "a", "A"),
            ("x", 4, "amount", "removed", "1.0", None),
            ("x", 5, "amount", "added", None, "2.0"),
        ],
    )


def test_approx_symbol_counts_are_within_tolerance(spark, larger_sample, awkward):
    exact_sql = """SELECT period, count(*), count(DISTINCT symbol)
               FROM (SELECT symbol, unnest([strftime(ts, '%Y-%m-%d'), strftime(ts, '%Y-%m'), 'all']) AS period
                     FROM ticks WHERE ts IS NOT NULL) GROUP BY period ORDER BY period"""
    for dataset in (larger_sample, awkward):
        estimates = sorted(jobs.approx_feed_profile(spark, dataset.folder).collect())
        for estimate, (period, row_count, symbol_count) in zip(
            estimates, dataset.rows(exact_sql), strict=True
        ):
            assert estimate[:2] == (period, row_count)
            assert abs(estimate.symbol_count - symbol_count) <= 0.05 * symbol_count


def test_approx_quantiles_are_within_rank_tolerance(spark, larger_sample):
    exact_sql = f"SELECT symbol, list(ret ORDER BY ret) FROM {series_sql.RETURNS} WHERE ret IS NOT NULL GROUP BY symbol"
    returns = dict(larger_sample.rows(exact_sql))
    estimates = jobs.approx_return_quantiles(spark, larger_sample.folder).collect()
    assert {row.symbol: row.return_count for row in estimates} == {
        symbol: len(r) for symbol, r in returns.items()
    }
    for symbol, count, *quantiles in estimates:
        for probability, value in zip((0.01, 0.5, 0.99), quantiles):
            ranks = [
                rank for rank, ret in enumerate(returns[symbol], 1) if ret == value
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )


def test_reports_busiest_symbols_per_month(spark, larger_sample):
    sql = f"""SELECT date_trunc('month', ts)::DATE AS month, symbol, count(*), sum(count(*)) OVER (PARTITION BY month)
                FROM {series_sql.SERIES} GROUP BY month, symbol"""
    reported = {
        row[:2]: row
        for row in jobs.approx_busiest_symbols(spark, larger_sample.folder).collect()
    }
    for month, symbol, count, total in larger_sample.rows(sql):
        row = reported.pop((month, symbol), None)
        assert count >= 0.005 * total if row else count < 0.01 * total
        assert not row or (
            row.month_ticks == total
            and abs(row.tick_estimate - count) <= math.ceil(0.0025 * total)
        )
    assert not reported
