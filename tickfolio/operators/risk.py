"""Per-symbol valuation inputs: last price, volatility and maximum drawdown."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lag,
    max_by,
    struct,
    unix_date,
    unix_seconds,
    when,
)
from pyspark.sql.types import TimestampType

from tickfolio.functions.columns import quoted_columns
from tickfolio.functions.numbers import finite_or_null
from tickfolio.functions.returns import zero_filled_change
from tickfolio.functions.times import trade_date
from tickfolio.operators.drawdown import rows_with_drawdown
from tickfolio.operators.rolling import DEFAULT_WINDOW, with_volatility
from tickfolio.operators.ticks import series_ticks
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.moments import validate_window
from tickfolio.plans.series import CONTEXT, SLICE, TICK_ORDER, Series, is_small
from tickfolio.sources.tick_store import (
    TickStore,
    as_table,
    has_compatible_layout,
    price_slices,
)

# If the lookup of relevant days is too large to broadcast, keep at most this many of the most active symbols.
_MAX_PRUNED_SYMBOLS = 50_000


def is_end_of_day(series: Series, count: int = 1) -> Column:
    """Return a predicate matching the last `count` rows of each `trade_date` within a slice."""
    return expr(
        f"NOT (lead(trade_date, {count}) OVER ({series.window_sql}) <=> trade_date)"
    )


def full_window_volatility(window: int) -> Column:
    """Aggregate `ret` to its population standard deviation, or NULL unless exactly `window` returns are non-null."""
    return finite_or_null(
        expr(f"if(count(ret) = {window}, stddev_pop(ret), NULL)")
    ).alias("volatility")


def latest_prices(ticks: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Return `last_ts` and `last_price` from each symbol's latest tick, even if its price is NULL.

    Partial aggregation reduces each input partition to one row per symbol, so raw ticks are not shuffled.
    """
    latest_tick = F.max(struct(*order, "price"))
    return (
        series_ticks(ticks, order)
        .groupBy("symbol")
        .agg(
            latest_tick[order[0]].alias("last_ts"),
            latest_tick["price"].alias("last_price"),
        )
    )


def symbol_risk(
    ticks: DataFrame | TickStore,
    window: int = DEFAULT_WINDOW,
    order: Sequence[str] = TICK_ORDER,
) -> DataFrame:
    """Return one row per symbol with `tick_count`, `last_ts`, `last_price`, `volatility` and `drawdown`.

    `volatility` is the population standard deviation of the last `window` zero-filled returns; only that window
    is computed. `drawdown` is the maximum drawdown over the full history. For a `TickStore`, only a few
    aggregates per slice are shuffled.
    """
    if has_compatible_layout(ticks, order, validate_window(window)):
        series = ticks.series()
        series = series.of(_with_unpruned_defaults(series.table))
    else:
        history = series_ticks(as_table(ticks).select("symbol", *order, "price"), order)
        series = _prune_ticks(history, window, order)
    tick_return = zero_filled_change("price", lag("price").over(series.window))
    rows = rows_with_drawdown(series, "earlier_peak").withColumns(
        {
            "last_price": when(series.among_last(1), col("price")),
            "ret": when(series.among_last(window), tick_return),
        }
    )
    return rows.groupBy("symbol").agg(
        expr(f"count_if(NOT {CONTEXT}) + coalesce(max(skipped), 0) AS tick_count"),
        F.max(order[0]).alias("last_ts"),
        F.max("last_price").alias("last_price"),
        full_window_volatility(window),
        finite_or_null(F.min("drawdown")).alias("drawdown"),
    )


def _with_unpruned_defaults(history: DataFrame) -> DataFrame:
    return history.withColumns(
        {"earlier_peak": expr("double(NULL)"), "skipped": expr("0L")}
    )


def _prune_ticks(history: DataFrame, window: int, order: Sequence[str]) -> Series:
    """Prune days that cannot affect `symbol_risk`, so that most ticks are never shuffled.

    Adds `earlier_peak`, the highest price before the tick's day, and `skipped`, the symbol's pruned tick count.
    """
    if is_small(history):
        return Series(_with_unpruned_defaults(history), order, longest=0)
    is_tz_aware = isinstance(history.schema[order[0]].dataType, TimestampType)
    epoch_day = (
        floor(unix_seconds(order[0]) / 86_400)
        if is_tz_aware
        else unix_date(trade_date(order[0]))
    )
    ticks_with_day = history.withColumn("_day", epoch_day)

    relevant_days = Lookup(
        _find_relevant_days(ticks_with_day, window),
        "symbol",
        total=expr("sum(kept + skipped)"),
        longest=F.max("kept"),
    )
    max_series_rows = relevant_days.figures["longest"] or 0
    if not relevant_days.is_small:
        min_skipped = math.ceil(relevant_days.figures["total"] / _MAX_PRUNED_SYMBOLS)
        relevant_days = Lookup(
            relevant_days.table.filter(f"skipped >= {min_skipped}"), "symbol"
        )
        max_series_rows = max_series_rows + min_skipped
    ticks = (
        relevant_days.join(ticks_with_day)
        .filter("days IS NULL OR array_contains(days, _day)")
        .selectExpr(
            *quoted_columns(history),
            "get(peaks, int(array_position(days, _day)) - 1) AS earlier_peak",
            "skipped",
        )
    )
    return Series(ticks, order, lookback=window, longest=max_series_rows)


def _find_relevant_days(ticks_with_day: DataFrame, window: int) -> DataFrame:
    """Find each symbol's `days` that overlap its last window or may contain its maximum drawdown, with prior `peaks`.

    The running peak at a day's low lies between the running peaks at the start and end of that day.
    This bounds the day's minimum price-to-peak ratio regardless of tick order. A day can be pruned
    if its lower bound is at least another day's upper bound.
    """
    symbol_window = Window.partitionBy("symbol")
    ordered_window = symbol_window.orderBy("_day")
    ratios_sql = "try_divide(low, start), try_divide(low, greatest(peak, high))"
    return (
        ticks_with_day.groupBy("symbol", "_day")
        .agg(
            F.count("*").alias("n"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
        )
        .withColumn(
            "peak",
            F.max("high").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "later", F.sum("n").over(symbol_window) - F.sum("n").over(ordered_window)
        )
        .selectExpr("*", "coalesce(peak, low) AS start")
        # A day's ratios cannot be bounded until the running peak is positive.
        .selectExpr(
            "*",
            f"if(start > 0, least({ratios_sql}), double('-inf')) AS bottom",
            f"coalesce(if(start > 0, greatest({ratios_sql}), NULL), double('inf')) AS top",
        )
        .withColumn("best", F.min(struct("top", "_day")).over(symbol_window))
        .selectExpr(
            "*",
            f"later <= {window} OR bottom < best.top OR _day = best._day AS decides",
        )
        .groupBy("symbol")
        .agg(
            expr("collect_list(struct(_day, peak)) FILTER (WHERE decides) AS chosen"),
            expr("sum(if(decides, n, 0)) AS kept"),
            expr("sum(if(decides, 0, n)) AS skipped"),
        )
        .selectExpr(
            "symbol", "chosen._day AS days", "chosen.peak AS peaks", "kept", "skipped"
        )
    )


def symbol_risk_history(
    ticks: DataFrame | TickStore, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return end-of-day `last_price`, `volatility` and `drawdown` for each day on which a symbol traded."""
    series = price_slices(ticks, validate_window(window))
    rows = with_volatility(
        rows_with_drawdown(series).select("*", trade_date()), series, window
    )
    with_close_flag = rows.withColumns(
        {
            "drawdown": F.min("drawdown").over(series.so_far),
            "closes": is_end_of_day(series),
        }
    )
    # A day with many ticks spans several slices, each with its own end-of-day row.
    daily_risk = (
        with_close_flag.filter(f"closes AND NOT {CONTEXT}")
        .groupBy("symbol", "trade_date")
        .agg(
            max_by("price", SLICE).alias("last_price"),
            finite_or_null(max_by("volatility", SLICE)).alias("volatility"),
            F.min("drawdown").alias("drawdown"),
        )
    )
    max_drawdown = F.min("drawdown").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    return daily_risk.withColumn("drawdown", max_drawdown).withColumn(
        "drawdown", finite_or_null("drawdown")
    )
