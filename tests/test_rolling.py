"""Tests for rolling statistics, drawdowns and risk metrics against hand-computed values."""

import datetime as dt
import math
import random
import statistics

import pytest

from tests.support import assert_same_table, column, minute, make_price_ticks, table
from tickfolio.operators import rolling
from tickfolio.operators.drawdown import drawdown_series
from tickfolio.operators.risk import latest_prices, symbol_risk

PRICES = [100, 110, 99, 99, 120, 90]


def approx(values):
    return pytest.approx(values, abs=1e-6)


def test_rolling_statistics_have_expected_values_and_warm_up_periods(spark):
    df = rolling.rolling_statistics(
        make_price_ticks(spark, A=PRICES),
        {name: name for name in rolling.STATISTICS},
        3,
    )
    actual = df.toArrow().sort_by("seq").to_pydict()
    assert actual["ret"] == approx([None, 0.1, -0.1, 0, 0.212121, -0.25])
    assert actual["moving_average"] == approx([None, None, 103, 102.666667, 106, 103])
    assert actual["price_std"] == approx(
        [None, None, 6.082763, 6.350853, 12.124356, 15.394804]
    )
    assert actual["return_mean"] == approx([None, None, None, 0, 0.037374, -0.012626])
    assert actual["return_std"] == approx([None, None, None, 0.1, 0.159382, 0.231319])
    assert actual["rolling_sharpe"] == approx(
        [None, None, None, 0, 0.234492, -0.054584]
    )
    assert actual["point_sharpe"] == approx([None, None, None, 0, 1.330901, -1.080758])


def test_volatility_drawdown_and_risk_summary_match_expected_values(spark):
    ticks = make_price_ticks(spark, A=PRICES)
    volatility = column(rolling.rolling_volatility(ticks, 3), "volatility")
    assert volatility == approx([None, None, 0.081650, 0.081650, 0.130135, 0.188871])
    assert column(drawdown_series(ticks), "drawdown") == approx(
        [0, 0, -0.1, -0.1, 0, -0.25]
    )
    assert list(symbol_risk(ticks, 3).drop("symbol", "last_ts").first()) == approx(
        [6, 90, 0.188871, -0.25]
    )


@pytest.mark.parametrize("time_type", ["date", "timestamp", "timestamp_ntz"])
def test_supports_all_time_types_and_integer_prices_without_tiebreaker(
    either_spark, time_type
):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in range(25)]
    start_prices = {"A": 100, "B": 200}
    rows = [
        (day, symbol, start + n, "kept")
        for symbol, start in start_prices.items()
        for n, day in enumerate(days)
    ]
    ticks = table(
        either_spark, "day date, symbol string, price int, extra string", rows
    )
    ticks = ticks.selectExpr(
        f"cast(day AS {time_type}) AS `trade time`", "symbol", "price", "extra"
    )

    def get_last_day_metrics(operator):
        return list(operator(ticks, 5, ["trade time"]).where("price = 124").first()[3:])

    assert get_last_day_metrics(rolling.rolling_metrics) == approx(
        ["kept", 0.008130, 122, 1.581139, 76.516142]
    )
    assert get_last_day_metrics(rolling.return_risk_metrics) == approx(
        ["kept", 0.008130, 122, 0.000108, 75.261694]
    )


def test_multi_window_metrics_are_numerically_stable_with_extreme_outlier(either_spark):
    rng = random.Random(3)
    prices = [1e6 + rng.random() for _ in range(300)]
    prices[40], prices[150] = 1e15, None
    window_lengths = [1, 2, 7, 19, 26, 131]

    def get_expected(seq, length):
        window = prices[max(0, seq + 1 - length) : seq + 1]
        if len(window) < length or None in window:
            return math.nan, math.nan
        return statistics.fmean(window), (
            statistics.stdev(window) if length > 1 else math.nan
        )

    metrics = rolling.multi_window_metrics(
        make_price_ticks(either_spark, A=prices), window_lengths
    ).toPandas()
    assert len(metrics) == len(prices) * len(window_lengths)
    for row in metrics.itertuples():
        assert (row.ma, row.price_std) == pytest.approx(
            get_expected(row.seq, row.window_len), rel=1e-8, nan_ok=True
        )


def test_constant_price_has_zero_stddev_and_null_sharpe_ratio(spark):
    last_row = (
        rolling.rolling_metrics(make_price_ticks(spark, A=[0.1] * 30), 23)
        .where("seq = 29")
        .first()
    )
    assert (last_row.ma, last_row.std, last_row.sharpe) == (0.1, 0.0, None)


def test_stddev_overflow_returns_null_without_affecting_later_windows(spark):
    metrics = rolling.rolling_metrics(make_price_ticks(spark, A=[1, 1e160, 1, 3]), 2)
    assert column(metrics, "std") == approx([None, None, None, 2**0.5])
    assert column(metrics, "sharpe")[:3] == [None] * 3


def test_returns_handle_zero_prices(spark):
    ticks = make_price_ticks(spark, A=[10, 0, 0, 5])
    assert column(rolling.rolling_metrics(ticks), "ret") == [None, -1, None, None]
    assert column(rolling.rolling_volatility(ticks), "ret") == [0, -1, 0, None]


def test_missing_prices_are_forward_filled_only_when_enabled(spark):
    ticks = make_price_ticks(spark, A=[10, math.nan, 12])
    assert column(rolling.rolling_metrics(ticks), "ret") == [None, None, None]
    assert column(rolling.rolling_metrics(ticks, forward_fill=True), "ret") == approx(
        [None, 0, 0.2]
    )


def test_latest_prices_does_not_skip_nulls(spark):
    assert (
        latest_prices(make_price_ticks(spark, A=[10, 11, None])).first().last_price
        is None
    )


def test_volatility_requires_one_full_window(spark):
    risk = symbol_risk(make_price_ticks(spark, SHORT=[5, 5], FULL=[5, 5, 5]), 3)
    assert_same_table(
        risk.select("symbol", "volatility"), [("SHORT", None), ("FULL", 0.0)]
    )


@pytest.mark.parametrize("time_type", ["timestamp", "timestamp_ntz"])
def test_day_pruning_does_not_change_symbol_risk(spark, spark_at_scale, time_type):
    rng, rows = random.Random(9), []
    for symbol in range(600):
        price = rng.choice([-3, 0, 2, 5, 40])
        for hour in sorted(rng.choices(range(240), k=rng.randrange(1, 40))):
            price += rng.choice([-2, -1, 0, 0, 1, 2])
            rows.append(
                (
                    len(rows),
                    str(symbol),
                    minute(60 * hour),
                    price if rng.random() > 0.15 else None,
                )
            )

    def compute_risk(session):
        ticks = table(
            session, "seq long, symbol string, ts timestamp_ntz, price double", rows
        )
        return symbol_risk(
            ticks.withColumn("ts", ticks["ts"].cast(time_type)), window=4
        )

    assert_same_table(compute_risk(spark_at_scale), compute_risk(spark))


def test_volatility_and_drawdown_are_scale_invariant(spark):
    risk = symbol_risk(
        make_price_ticks(spark, A=PRICES, B=[price * 1e-7 for price in PRICES]), 3
    )
    unscaled, scaled = risk.select("volatility", "drawdown").collect()
    assert unscaled == pytest.approx(scaled)


def test_metrics_can_be_recomputed_on_their_own_output(spark):
    ticks = make_price_ticks(spark, A=PRICES)
    assert_same_table(
        rolling.rolling_metrics(rolling.rolling_metrics(ticks, 2), 3),
        rolling.rolling_metrics(ticks, 3),
    )


def test_unknown_symbol_returns_no_rows(spark):
    assert rolling.price_vs_ma(make_price_ticks(spark, A=PRICES), "a").isEmpty()


@pytest.mark.parametrize("window", [0, -1, 2.5, True])
@pytest.mark.parametrize(
    "operator", [rolling.rolling_metrics, rolling.return_risk_metrics, symbol_risk]
)
def test_window_must_be_positive_integer(spark, operator, window):
    with pytest.raises(ValueError, match="at least 1"):
        operator(make_price_ticks(spark, A=PRICES), window)
