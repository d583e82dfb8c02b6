"""Job tests on a small market dataset with hand-calculated expected values."""

import datetime as dt
import math

import pytest

from tests.awkward_data import write_tables
from tests.support import START, assert_same_table
from tickfolio.jobs import feeds, portfolios, series

MON, TUE, WED = (dt.date(2025, 3, day) for day in (3, 4, 5))


def at(day, hour):
    return dt.datetime.combine(day, dt.time(hour))


# A closes at 10, 20 and 15. B trades on Monday only, and C's last tick has a NaN price.
QUOTES = [
    ("A", at(MON, 15), 8.0),
    ("A", at(MON, 16), 16.0),
    ("A", at(MON, 16), 10.0),
    ("A", at(WED, 15), 15.0),
]
QUOTES += [
    ("A", at(TUE, 15), 20.0),
    ("B", at(MON, 15), 5.0),
    ("C", at(TUE, 15), 2.0),
    ("C", at(WED, 15), math.nan),
]
QUOTES.append((None, at(MON, 15), 1.0))
# Node 2 is a child of root 1. Root 3 holds C, root 4 has no positions, and node 9 does not exist.
HOLDINGS = [
    (1, "A", 3),
    (1, "B", 2),
    (2, "A", -1),
    (3, "C", 1),
    (9, "Z", 1),
    (9, None, 1),
]
BACKUP_TICKS = [
    ("A", 8.0, at(MON, 15)),
    ("A", 10.0, at(MON, 16)),
    ("A", None, at(TUE, 15)),
    ("A", 7.0, at(TUE, 16)),
]


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("market"),
        ticks=[
            (seq, ts, symbol, price, None, START)
            for seq, (symbol, ts, price) in enumerate(QUOTES)
        ],
        backup_ticks=[(*tick, START, None) for tick in BACKUP_TICKS],
        portfolio_nodes=[
            (node, parent, None, None)
            for node, parent in {1: None, 2: 1, 3: None, 4: None}.items()
        ],
        positions=[
            (position_id, *holding, None)
            for position_id, holding in enumerate(HOLDINGS)
        ],
    )


def test_daily_bars(spark, market):
    single_ticks = [("A", TUE, 20), ("A", WED, 15), ("B", MON, 5), ("C", TUE, 2)]
    expected = [
        ("A", MON, 8, 16, 8, 10, 3),
        *((symbol, day, *[price] * 4, 1) for symbol, day, price in single_ticks),
    ]
    assert_same_table(series.daily_bars(spark, market), expected)


def test_daily_rolling_metrics(spark, market):
    # The returns 1 and -0.25 have a mean of 0.375 and a sample standard deviation of 1.25 / sqrt(2).
    expected = [
        ("A", MON, 10, None, None, None, None),
        ("A", TUE, 20, 1, 15, 10 / math.sqrt(2), None),
        ("A", WED, 15, -0.25, 17.5, 5 / math.sqrt(2), 0.3 * math.sqrt(2)),
    ]
    assert_same_table(
        series.daily_rolling_metrics(spark, market, window=2).filter("symbol = 'A'"),
        expected,
    )


def test_symbol_risk_history(spark, market):
    # A's returns are 0, 1, -0.375, 1 and -0.25. The population stddev of two values is half their absolute difference.
    expected = [
        ("A", MON, 10, 0.6875, -0.375),
        ("A", TUE, 20, 0.6875, -0.375),
        ("A", WED, 15, 0.625, -0.375),
    ]
    expected += [("B", MON, 5, None, 0), ("C", TUE, 2, None, 0), ("C", WED, None, 0, 0)]
    assert_same_table(series.symbol_risk_history(spark, market, window=2), expected)


def test_exposure_by_tree_and_by_symbol(spark, market):
    by_tree = [(1, "A", 2, 30, 60, 6 / 7, 1), (1, "B", 1, 10, 10, 1 / 7, 2)]
    assert_same_table(portfolios.lookthrough_exposure(spark, market), by_tree)
    by_symbol = [
        ("A", 2, 45, -15, 30, at(WED, 15), 0),
        ("B", 1, 10, 0, 10, at(MON, 15), 2),
    ]
    assert_same_table(portfolios.symbol_exposure(spark, market), by_symbol)


def test_portfolio_value_history_and_risk(spark, market):
    history = [
        (1, MON, 30, 30, 0),
        (1, TUE, 50, 50, 0),
        (1, WED, 40, 40, 0),
        (3, MON, None, 0, 1),
    ]
    history += [
        (3, TUE, 2, 2, 0),
        (3, WED, 2, 2, 0),
        *((4, day, 0, 0, 0) for day in (MON, TUE, WED)),
    ]
    assert_same_table(portfolios.portfolio_value_history(spark, market), history)
    # Tree 1 has returns of 2/3 and -1/5, with a difference of 13/15 and a mean of 7/30.
    stddev = 13 / 15 / math.sqrt(2)
    risk = [(1, 3, stddev, 7 / 30 / stddev, -0.2), (3, 2, None, None, 0)]
    assert_same_table(portfolios.portfolio_series_risk(spark, market), risk)


def test_direct_metrics_and_unpriced_positions(spark, market):
    # No symbol has enough ticks to compute volatility, so it is null for any node with a positive value.
    direct_metrics = [
        (1, 2, 55, None, -0.375),
        (2, 1, -15, 0, -0.375),
        (3, 1, None, 0, 0),
        (4, 0, 0, 0, 0),
    ]
    assert_same_table(portfolios.node_own_metrics(spark, market), direct_metrics)
    unpriced = [
        (3, 3, "C", "no_last_price"),
        (4, 9, "Z", "no_ticks"),
        (5, 9, None, "no_symbol"),
    ]
    assert_same_table(portfolios.unpriced_positions(spark, market), unpriced)


def test_feed_reconciliation_and_table_profile(spark, market):
    differences = [
        ("A", at(MON, 16), "differs", 16, 10),
        ("A", at(TUE, 15), "one_null", 20, None),
    ]
    differences += [
        ("A", at(TUE, 16), "backup_only", None, 7),
        ("A", at(WED, 15), "main_only", 15, None),
    ]
    assert_same_table(feeds.reconcile_feeds(spark, market), differences)
    profiles = [("ticks", 9, 3, 1), ("backup_ticks", 4, 1, 0), ("positions", 6, 4, 1)]
    assert_same_table(feeds.table_profile(spark, market), profiles)
