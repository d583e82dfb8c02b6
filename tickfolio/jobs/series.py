"""Per-symbol time series jobs: returns, rolling statistics, drawdowns, bars and signals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickfolio.operators import (
    backtest,
    bars,
    benchmark,
    drawdown,
    per_symbol,
    risk,
    rolling,
    signals,
    ticks,
)
from tickfolio.operators.rolling import DEFAULT_WINDOW
from tickfolio.plans.scratch import create_scratch_dir
from tickfolio.sources.tables import read_table
from tickfolio.sources.tick_store import DEFAULT_LOOKBACK, TickStore
from tickfolio.streaming.replay import DEFAULT_LOADS, load_ranges

#: Index fund symbol used as the default for benchmarks and single-symbol reports.
INDEX_FUND = "QXBRD"


def _read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticks").select("seq", "symbol", "ts", "price")


def _build_store(
    spark: SparkSession, data_dir: str, folder: str | None, window: int
) -> TickStore:
    source_ticks = read_table(spark, data_dir, "ticks").drop("received_at")
    return TickStore.write(
        source_ticks,
        folder or create_scratch_dir(spark, "tick-store"),
        max(window, DEFAULT_LOOKBACK),
    )


def _build_store_incrementally(
    spark: SparkSession, data_dir: str, folder: str | None, window: int, loads: int
) -> TickStore:
    source_ticks = read_table(spark, data_dir, "ticks")
    folder = folder or create_scratch_dir(spark, "tick-store")
    initial_load, *incremental_loads = (
        source_ticks.filter(predicate).drop("received_at")
        for predicate in load_ranges(source_ticks, "seq", loads)
    )
    store = TickStore.write(initial_load, folder, max(window, DEFAULT_LOOKBACK), load=0)
    for load_id, load in enumerate(incremental_loads, 1):
        store = TickStore.append(load, folder, load_id)
    return store


def _compute_statistics(
    spark: SparkSession, data_dir: str, window: int, **statistics: str
) -> DataFrame:
    metrics = rolling.rolling_statistics(
        _read_ticks(spark, data_dir), statistics, window
    )
    return metrics.select("seq", "symbol", "ts", *statistics)


def rolling_metrics(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the return, moving average, price standard deviation and rolling Sharpe ratio at each tick."""
    return rolling.rolling_metrics(
        read_table(spark, data_dir, "ticks").drop("received_at"), window
    )


def return_risk_metrics(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the return, moving average, return standard deviation and point Sharpe ratio at each tick."""
    return rolling.return_risk_metrics(
        read_table(spark, data_dir, "ticks").drop("received_at"), window
    )


def stored_rolling_metrics(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Write ticks to a bucketed, sorted store and compute rolling metrics from it without a shuffle."""
    return rolling.rolling_metrics(_build_store(spark, data_dir, store, window), window)


def stored_return_risk_metrics(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Write ticks to a bucketed, sorted store and compute return risk metrics from it without a shuffle."""
    return rolling.return_risk_metrics(
        _build_store(spark, data_dir, store, window), window
    )


def appended_rolling_metrics(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    window: int = DEFAULT_WINDOW,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Load a tick store incrementally, including late arrivals, and compute rolling metrics without a shuffle."""
    return rolling.rolling_metrics(
        _build_store_incrementally(spark, data_dir, store, window, loads), window
    )


def rolling_volatility(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the rolling volatility used in valuation as of each tick."""
    return rolling.rolling_volatility(_read_ticks(spark, data_dir), window).drop(
        "price"
    )


def forward_filled_metrics(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute rolling return statistics after forward-filling missing prices."""
    statistics = {
        "ret_mean": "return_mean",
        "ret_std": "return_std",
        "sharpe": "rolling_sharpe",
    }
    metrics = rolling.rolling_statistics(
        _read_ticks(spark, data_dir), statistics, window, forward_fill=True
    )
    return metrics.drop("ts", "price")


def multi_window_metrics(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (5, 50, 200)
) -> DataFrame:
    """Compute price and return statistics over multiple window sizes at each tick."""
    metrics = rolling.multi_window_metrics(_read_ticks(spark, data_dir), windows)
    return metrics.select(
        "seq", "window_len", "symbol", "ma", "price_std", "ret_mean", "ret_std"
    )


def simple_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's simple return relative to its symbol's previous price."""
    return rolling.rolling_statistics(_read_ticks(spark, data_dir), {}, window=1).drop(
        "price"
    )


def zero_filled_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's return, using 0 where a missing price makes it undefined."""
    return rolling_volatility(spark, data_dir, window=1).drop("volatility")


def moving_average(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the simple moving average of prices at each tick."""
    return _compute_statistics(spark, data_dir, window, ma="moving_average")


def rolling_price_std(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the rolling sample standard deviation of prices at each tick."""
    return _compute_statistics(spark, data_dir, window, price_std="price_std")


def rolling_return_mean(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the rolling mean of returns at each tick."""
    return _compute_statistics(spark, data_dir, window, ret_mean="return_mean")


def rolling_return_std(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the rolling sample standard deviation of returns at each tick."""
    return _compute_statistics(spark, data_dir, window, ret_std="return_std")


def rolling_sharpe(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the rolling Sharpe ratio (mean return divided by standard deviation) at each tick."""
    return _compute_statistics(spark, data_dir, window, sharpe="rolling_sharpe")


def point_sharpe(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Divide each tick's return by the rolling standard deviation of returns."""
    return _compute_statistics(spark, data_dir, window, sharpe="point_sharpe")


def exponential_moving_average(
    spark: SparkSession, data_dir: str, span: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the exponential moving average at each tick using a custom per-symbol function."""
    return per_symbol.exponential_moving_average(_read_ticks(spark, data_dir), span)


def price_series(
    spark: SparkSession, data_dir: str, symbol: str = INDEX_FUND
) -> DataFrame:
    """Return one symbol's prices with row numbers in timestamp order."""
    return ticks.price_series(_read_ticks(spark, data_dir), symbol)


def price_vs_ma(
    spark: SparkSession,
    data_dir: str,
    symbol: str = INDEX_FUND,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Return one symbol's prices and moving average for plotting."""
    return rolling.price_vs_ma(_read_ticks(spark, data_dir), symbol, window).select(
        "row_no", "seq", "ts", "price", "ma"
    )


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running peak price and drawdown at each tick."""
    return drawdown.drawdown_series(_read_ticks(spark, data_dir))


def running_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running peak price at each tick."""
    return drawdown_series(spark, data_dir).drop("price", "drawdown")


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drawdown episode with its depth, trough and recovery."""
    return drawdown.drawdown_episodes(_read_ticks(spark, data_dir))


def symbol_risk(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return each symbol's latest price, latest volatility and maximum drawdown."""
    return risk.symbol_risk(_read_ticks(spark, data_dir), window)


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and price of each symbol's latest tick."""
    return risk.latest_prices(_read_ticks(spark, data_dir))


def latest_volatility(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return each symbol's volatility over its most recent window of returns."""
    return symbol_risk(spark, data_dir, window).select("symbol", "volatility")


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum drawdown over each symbol's full history."""
    return symbol_risk(spark, data_dir, window=1).select("symbol", "drawdown")


def symbol_risk_history(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute each symbol's risk metrics as of the end of each day."""
    return risk.symbol_risk_history(_read_ticks(spark, data_dir), window)


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into one OHLC bar per symbol and day."""
    return bars.daily_bars(_read_ticks(spark, data_dir))


def daily_rolling_metrics(
    spark: SparkSession, data_dir: str, window: int = 5
) -> DataFrame:
    """Compute rolling metrics on daily closing prices."""
    return bars.daily_rolling_metrics(_read_ticks(spark, data_dir), window)


def ma_crossovers(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return ticks where the price crosses its moving average."""
    return signals.ma_crossovers(_read_ticks(spark, data_dir), window)


def ma_strategy_backtest(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Backtest holding each symbol only while it is above its moving average, compared with buy-and-hold."""
    return backtest.moving_average_backtest(_read_ticks(spark, data_dir), window)


def return_outliers(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Find ticks whose return exceeds three rolling standard deviations, along with the next return."""
    return signals.return_outliers(_read_ticks(spark, data_dir), window)


def daily_sharpe_leaders(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top symbols by rolling Sharpe ratio at the end of each day."""
    return signals.daily_sharpe_leaders(_read_ticks(spark, data_dir), top)


def benchmark_relative_returns(
    spark: SparkSession, data_dir: str, symbol: str = INDEX_FUND
) -> DataFrame:
    """Compare each tick's return with the benchmark return over the same interval."""
    return benchmark.benchmark_relative_returns(_read_ticks(spark, data_dir), symbol)


def benchmark_beta(
    spark: SparkSession, data_dir: str, symbol: str = INDEX_FUND
) -> DataFrame:
    """Regress each symbol's daily returns on the benchmark's to separate market and idiosyncratic risk."""
    return benchmark.benchmark_beta(_read_ticks(spark, data_dir), symbol)
