"""Tests for stored tables and their incremental update jobs: replays, interruptions, restarts and late ticks."""

import itertools
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from tests.awkward_data import write_tables
from tests.support import (
    assert_same_table,
    minute,
    make_price_ticks,
    count_records_read,
    table,
)
from tickfolio.operators.risk import symbol_risk
from tickfolio.operators.rolling import rolling_metrics
from tickfolio.streaming import portfolios, prices, restated

TICK_SCHEMA = "seq long, symbol string, ts timestamp_ntz, price double"


@pytest.fixture
def resent(tmp_path_factory):
    """Write synthetic file deliveries in three batches. The second contains a file and its redelivery."""
    file_names = {0: "first", 4: "a", 5: "a", 9: "last"}
    portfolio_template = '{"positions": [{"symbol": "A", "quantity": %d}]}'
    return write_tables(
        tmp_path_factory.mktemp("resent"),
        tick_files=[
            (n, name, minute(n), f"timestamp,symbol,price\n,A,{n}\n")
            for n, name in file_names.items()
        ],
        portfolio_files=[
            (n, name, minute(n), portfolio_template % n)
            for n, name in file_names.items()
        ],
    )


@pytest.mark.parametrize(
    "job", [restated.RestatedRollingMetrics, prices.PriceBars, prices.ActivitySessions]
)
def test_single_tick_batch_has_bounded_reads_and_leaves_no_checkpoint(
    spark, tmp_path, job
):
    def make_ticks(start, end, hours_late=0):
        """Generate ticks for 50 symbols at four-hour intervals."""
        ts_expr = f"TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, 4 * int(id div 50) - {hours_late}) AS ts"
        columns = (
            "id AS seq",
            "string(id % 50) AS symbol",
            ts_expr,
            "10d + id % 13 AS price",
            "'V' AS venue",
        )
        return spark.range(start, end, numPartitions=1).selectExpr(*columns)

    def list_checkpoints():
        return set(Path(urlsplit(spark.sparkContext.getCheckpointDir()).path).iterdir())

    updater = job(spark, str(tmp_path))
    updater.apply(make_ticks(0, 108_000), 0)
    initial_checkpoints = list_checkpoints()
    initial_reads = count_records_read(
        spark, lambda: updater.apply(make_ticks(108_000, 108_001, hours_late=5), 1)
    )
    updater.apply(make_ticks(108_001, 216_000), 2)
    later_reads = count_records_read(
        spark, lambda: updater.apply(make_ticks(216_000, 216_001, hours_late=5), 3)
    )
    assert (
        max(initial_reads, later_reads) < 0.05 * 108_000
        and later_reads < initial_reads + 1500
    )
    assert list_checkpoints() <= initial_checkpoints


@pytest.mark.parametrize(
    "job", [portfolios.PortfolioValues, portfolios.PortfolioRollup]
)
def test_single_tick_batch_avoids_full_scan_of_positions(spark, tmp_path, job):
    nodes = spark.range(200).selectExpr("id AS node_id", "bigint(NULL) AS parent_id")
    position_exprs = (
        "id AS position_id",
        "id % 200 AS node_id",
        "string(id % 200) AS symbol",
        "1d AS quantity",
    )
    updater = job(
        spark, str(tmp_path), nodes, spark.range(400_000).selectExpr(*position_exprs)
    )
    updater.apply(
        table(spark, TICK_SCHEMA, [(n, str(n), minute(0), 1.0) for n in range(200)]), 0
    )
    assert (
        count_records_read(
            spark,
            lambda: updater.apply(
                table(spark, TICK_SCHEMA, [(200, "7", minute(1), 3.0)]), 1
            ),
        )
        < 20_000
    )
    expected = [(node, 6000 if node == 7 else 2000) for node in range(200)]
    assert_same_table(updater.result().select("node_id", "total_value"), expected)


def test_initial_batch_reads_stored_ticks_only_once(spark, tmp_path):
    ts_expr = "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, id) AS ts"
    ticks = spark.range(50_000).selectExpr(
        "id AS seq", "string(id % 5) AS symbol", ts_expr, "10d + id % 13 AS price"
    )
    updater = restated.SymbolRisk(spark, str(tmp_path))
    assert count_records_read(spark, lambda: updater.apply(ticks, 3)) < 2.5 * 50_000
    assert_same_table(updater.result(), symbol_risk(ticks).drop("last_ts"))


def test_late_tick_merges_two_sessions(spark, tmp_path):
    updater = prices.ActivitySessions(spark, str(tmp_path))
    for batch_id, minutes in enumerate([[0, 60, 200], [30], [-30, 230.001]]):
        updater.apply(
            table(
                spark,
                TICK_SCHEMA,
                [(0, "A", minute(offset), None) for offset in minutes],
            ),
            batch_id,
        )
    expected = [(-30, 60, 4), (200, 200, 1), (230.001, 230.001, 1)]
    assert_same_table(
        updater.result(),
        [("A", minute(start), minute(end), n) for start, end, n in expected],
    )


def test_late_tick_restates_only_affected_rows(spark, tmp_path):
    ticks = make_price_ticks(
        spark, A=[100 + n * n % 13 for n in range(40)], B=[1, 2, 3]
    )
    updater = restated.RestatedRollingMetrics(spark, str(tmp_path), window=3)
    updater.apply(ticks.filter("seq != 10"), 0)
    assert updater.apply(ticks.filter("seq = 10"), 1)
    assert not updater.apply(ticks.filter("seq = 10"), 1)
    assert_same_table(
        updater.metrics.changes(1).select("seq"), [(10,), (11,), (12,), (13,)]
    )
    assert_same_table(
        updater.result().drop("first_ma"), rolling_metrics(ticks, 3).drop("price")
    )


def test_in_order_batch_does_not_replay_stored_ticks(spark, tmp_path):
    ticks = make_price_ticks(spark, A=[5, 9, None, 4, 6, 3, 7, 8])
    updater = restated.SymbolRisk(spark, str(tmp_path), window=5)
    updater.apply(ticks.filter("seq < 6"), 0)
    assert_same_table(
        updater.history.add(ticks.filter("seq >= 6"), 1).ticks.table.select("seq"),
        [(6,), (7,)],
    )
    updater.apply(ticks.filter("seq >= 6"), 1)
    updater.apply(ticks.limit(0), 2)
    assert_same_table(updater.result(), symbol_risk(ticks, 5).drop("last_ts"))


def test_rejects_out_of_order_batch_id(spark, tmp_path):
    ticks = make_price_ticks(spark, A=[1, 2])
    updater = prices.PriceBars(spark, str(tmp_path))
    updater.apply(ticks, 5)
    with pytest.raises(ValueError, match="out of order"):
        updater.apply(ticks, 4)
