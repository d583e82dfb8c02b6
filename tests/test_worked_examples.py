"""Small hand-calculated test cases, each with a tie and a missing or boundary value."""

import datetime as dt
import math

import pytest

from tests.support import START, assert_same_table, minute, make_price_ticks, table
from tickfolio.operators import (
    backtest,
    benchmark,
    drawdown,
    exposure,
    hierarchy,
    history,
    rollup,
    signals,
)
from tickfolio.operators.profit import daily_profit
from tickfolio.operators.risk import latest_prices

TICK_SCHEMA = "seq long, symbol string, ts timestamp_ntz, price double"
HOLDING_SCHEMA = "position_id long, node_id long, symbol string, quantity double"
NODE_SCHEMA = "node_id long, parent_id long"


def day(offset):
    return START + dt.timedelta(days=offset)


def make_daily_ticks(spark, **closes):
    """Build a tick DataFrame with one row per symbol per day."""
    rows = [
        (symbol, day(n), price)
        for symbol, prices in closes.items()
        for n, price in enumerate(prices)
    ]
    return table(spark, TICK_SCHEMA, [(seq, *row) for seq, row in enumerate(rows)])


def test_drawdown_episodes_end_on_recovery_to_peak_and_use_first_trough(spark):
    episodes = drawdown.drawdown_episodes(
        make_price_ticks(spark, A=[10, 8, None, 9, 8, 10, 0, 5], UP=[1, 1, 2])
    )
    recovered = "A", 0, minute(0), 10, minute(1), -0.2, 3, minute(5)
    expected = [recovered, ("A", 5, minute(5), 10, minute(7), -0.5, 1, None)]
    assert_same_table(episodes, expected)


def test_crossovers_skip_ticks_neither_above_nor_below_moving_average(spark):
    crossovers = signals.ma_crossovers(
        make_price_ticks(spark, A=[10, 12, 12, 11, None, 9, 8, 9]), window=2
    )
    assert_same_table(
        crossovers.drop("symbol", "ts"), [(3, 11, 11.5, "down"), (7, 9, 8.5, "up")]
    )


def test_outliers_must_exceed_the_threshold(spark):
    # The last three returns are 0, 0, 1 for SPIKE and END, and 0, 1, 2 for EDGE, whose score is exactly 2.
    ticks = make_price_ticks(
        spark,
        SPIKE=[4, 4, 4, 8, 4],
        END=[4, 4, 4, 8],
        EDGE=[1, 1, 2, 6],
        EVEN=[1, 2, 4, 8],
    )
    actual = signals.return_outliers(ticks, window=3, threshold=1.5).select(
        "symbol", "ret", "score", "next_ret"
    )
    assert_same_table(
        actual,
        [("SPIKE", 1, 3**0.5, -0.5), ("END", 1, 3**0.5, None), ("EDGE", 2, 2, None)],
    )
    assert signals.return_outliers(ticks, window=3, threshold=2).isEmpty()


def test_sharpe_leaders_break_ties_by_symbol_and_require_ratio_on_last_tick(spark):
    ticks = make_price_ticks(
        spark, b=[1, 2, 8], B=[2, 4, 16], C=[1, 1, 2], D=[2, 1, 1], GAP=[1, 5, 30, None]
    )
    leaders = signals.daily_sharpe_leaders(ticks, top=3, window=2).drop("trade_date")
    assert_same_table(leaders, [(1, "B", 2**0.5), (2, "b", 2**0.5), (3, "C", 0.5**0.5)])


def test_benchmark_price_is_latest_as_of_each_tick(spark):
    benchmark_rows = [
        (7, "M", minute(1), 90),
        (8, "M", minute(1), 100),
        (9, "M", minute(5), 120),
        (10, "M", day(4), 1),
    ]
    symbol_rows = [
        (0, "A", minute(0), 10),
        (1, "A", minute(1), 11),
        (2, "A", minute(2), None),
        (3, "A", day(3), 22),
    ]
    actual = benchmark.benchmark_relative_returns(
        table(spark, TICK_SCHEMA, benchmark_rows + symbol_rows), "M"
    ).drop("symbol", "ts")
    assert_same_table(
        actual, [(0, None, None, None), (1, 0.1, 100, None), (3, 1, 120, 0.2)]
    )


def test_beta_pairs_only_returns_over_the_same_days(spark):
    # The benchmark returns 0.1, -0.1 and 0.1; LEVERED returns twice that plus 0.05.
    ticks = make_daily_ticks(
        spark,
        M=[100, 110, 99, 108.9],
        LEVERED=[16, 20, 17, 21.25],
        FLAT=[5] * 4,
        GAP=[1, 2, None, 3],
    )
    assert_same_table(
        benchmark.benchmark_beta(ticks, "M", 2),
        [("LEVERED", 3, 2, 0.05, 1), ("FLAT", 3, 0, 0, None)],
    )


def test_month_end_rollups_exclude_later_ticks(spark):
    april = dt.datetime(2025, 4, 1)
    march_end_ts = april - dt.timedelta(microseconds=1)
    ticks = table(
        spark,
        TICK_SCHEMA,
        [(0, "A", march_end_ts, 10), (1, "A", march_end_ts, 8), (2, "B", april, 4)],
    )
    nodes = hierarchy.truncated_paths(table(spark, NODE_SCHEMA, [(1, None), (2, 1)]))
    actual = history.rollup_at_month_ends(
        nodes, table(spark, HOLDING_SCHEMA, [(1, 2, "A", 2), (2, 1, "B", 1)]), ticks, 2
    )
    march = dt.date(2025, 3, 31)
    april = dt.date(2025, 4, 30)
    parent_rows = [(1, march, None, 0, -0.2), (1, april, 20, None, -0.2)]
    assert_same_table(
        actual, [*parent_rows, (2, march, 16, 0.1, -0.2), (2, april, 16, 0.1, -0.2)]
    )


def test_value_at_risk_counts_tied_days_separately(spark):
    # A returns -0.5, 1, -0.5, 3 and -0.75. The 50% tail of five days rounds up to three.
    roots = hierarchy.node_roots(
        table(spark, NODE_SCHEMA, [(1, None), (2, 1), (3, None), (4, None)])
    )
    positions = table(
        spark,
        HOLDING_SCHEMA,
        [(1, 1, "A", 10), (2, 2, "A", 20), (3, 3, "A", 1), (4, 3, "UNKNOWN", 1)],
    )
    actual = history.historical_value_at_risk(
        roots,
        positions,
        make_daily_ticks(spark, A=[8, 4, 8, 4, 16, 4]),
        tail_percent=50,
    )
    assert_same_table(actual, [(1, 120, 60, 70)])


def test_risk_contributions_exclude_subportfolio_with_zero_net_value(spark):
    nodes = table(
        spark, "node_id long, path array<long>", [(1, [1]), (2, [2, 1]), (3, [3, 1])]
    )
    position_rows = [
        (1, 1, 100, 0.2),
        (2, 2, 50, 0.9),
        (3, 2, -50, 0.1),
        (4, 3, 300, 0.4),
        (5, 3, 0, None),
    ]
    positions = table(
        spark,
        "position_id long, node_id long, value double, volatility double",
        position_rows,
    )
    actual = rollup.risk_contributions(
        nodes, positions.selectExpr("*", "0d AS drawdown")
    ).drop("root_id")
    assert_same_table(
        actual,
        [
            (1, True, 0.05),
            (2, False, 0),
            (3, False, 0),
            (4, True, 0.3),
            (5, True, None),
        ],
    )


def test_owner_gains_compare_only_positions_with_value_and_cost(spark):
    node_rows = [
        (1, None, "desk"),
        (2, 1, "ignored"),
        (3, None, "desk"),
        (4, None, None),
        (5, None, "vast"),
    ]
    position_rows = [
        (1, 2, "A", 1, 0.125),
        (2, 3, "A", -1, 2.675),
        (3, 1, "A", 9, None),
        (4, 1, "B", 1, 1),
    ]
    position_rows.append((5, 5, "A", 1e34, 1))
    roots = hierarchy.node_roots(
        table(spark, f"{NODE_SCHEMA}, owner string", node_rows)
    )
    prices = latest_prices(make_price_ticks(spark, A=[4]))
    actual = exposure.owner_gains(
        roots, table(spark, f"{HOLDING_SCHEMA}, price double", position_rows), prices
    )
    large_value_row = "vast", 1, 1, 0, 4e34, 1e34, 3e34
    assert_same_table(
        actual,
        [("desk", 2, 2, 2, 0, -2.55, 2.55), (None, 1, 0, 0, 0, 0, 0), large_value_row],
    )


def test_backtest_accrues_returns_only_while_position_is_open(spark):
    # A is held after prices 2 and 4 and on its last tick. The strategy's log returns are 0, ln 2, ln 1/4, 0 and 0.
    actual = backtest.moving_average_backtest(
        make_price_ticks(spark, A=[1, 2, 4, None, 1, 1, 3], ONE=[7], FLAT=[5] * 3), 2
    )
    sharpe = -0.2 / math.sqrt(1.2)
    no_trade_rows = [("ONE", 1, 0, 0, 0, None, 0), ("FLAT", 3, 0, 0, 0, None, 0)]
    expected = [("A", 6, 2, -math.log(2), math.log(3), sharpe, -0.75), *no_trade_rows]
    assert_same_table(actual, expected)


@pytest.mark.parametrize("size", [1, 2.0**120])
def test_daily_profit_uses_previous_day_portfolio_version(spark, size):
    # Nothing trades on day 2, and B starts on day 1. Uploads 2 and 3 arrive together, and 4 arrives too late to apply.
    ticks = make_daily_ticks(
        spark, A=[10, 11, None, 13, 12, 20], B=[None, 5, None, 4, None, 4]
    )
    upload_rows = [
        *((n, "book", day(offset)) for n, offset in enumerate([-9, 2, 2, 5], 1)),
        (5, "empty", day(4)),
    ]
    position_rows = [
        (1, 0, 0, "A", 2 * size),
        (1, 0, 1, "B", -size),
        (2, 0, 0, "A", 99),
        (3, 0, 0, "A", size),
    ]
    position_rows.append((4, 0, 0, "A", 9))
    profits = daily_profit(
        table(
            spark,
            "file_id long, file_name string, received_at timestamp_ntz",
            upload_rows,
        ),
        table(
            spark,
            "file_id long, node_id long, pos_idx int, symbol string, quantity double",
            position_rows,
        ),
        ticks,
    )
    book_rows = [
        (1, 1, 1, 20, 2, 2),
        (3, 1, 0, 27, 5, 7),
        (4, 3, 0, 13, -1, 6),
        (5, 3, 0, 12, 8, 14),
    ]
    expected = [
        (
            "book",
            day(n).date(),
            version,
            skipped,
            gross * size,
            profit * size,
            profit / gross,
            cum_profit * size,
        )
        for n, version, skipped, gross, profit, cum_profit in book_rows
    ]
    assert_same_table(
        profits, [*expected, ("empty", day(5).date(), 5, 0, 0, 0, None, 0)]
    )
