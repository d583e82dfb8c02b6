"""Returns and rolling statistics for every tick.

Windows are row-based, not time-based, and end at the current row. A statistic is NULL until its window contains
`window` non-null inputs. Sharpe ratios have no risk-free rate and are not annualised.

The operators use three different standard deviations, which are not interchangeable:

======================  =======================  ==========  ========================================
Operator                Standard deviation of    Divisor     Sharpe ratio
======================  =======================  ==========  ========================================
`rolling_metrics`       prices                   window - 1  mean return / stddev of returns
`return_risk_metrics`   returns                  window - 1  current return / stddev of returns
`rolling_volatility`    zero-filled returns      window      none
======================  =======================  ==========  ========================================

Each accepts either a DataFrame of ticks, which requires one shuffle, or a `TickStore`, which requires none.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from tickfolio.functions.columns import quoted_columns
from tickfolio.functions.numbers import finite_sql
from tickfolio.functions.returns import relative_change, zero_filled_change
from tickfolio.operators.ticks import (
    filter_symbol,
    in_series_sql,
    row_hash_sql,
    series_ticks,
)
from tickfolio.plans.moments import (
    validate_window,
    mean,
    population_std,
    sample_std,
    with_moments,
)
from tickfolio.plans.series import TICK_ORDER, Sample, Series, prefix_max, is_small
from tickfolio.sources.tick_store import (
    TickStore,
    as_series,
    as_table,
    has_compatible_layout,
)

DEFAULT_WINDOW = 20

#: Statistics supported by `rolling_statistics`, each as a function of the window length.
STATISTICS: dict[str, Callable[[int], Column]] = {
    "moving_average": lambda n: mean("price", n),
    "price_std": lambda n: sample_std("price", n),
    "return_mean": lambda n: mean("ret", n),
    "return_std": lambda n: sample_std("ret", n),
    "rolling_sharpe": lambda n: try_divide(mean("ret", n), sample_std("ret", n)),
    "point_sharpe": lambda n: try_divide("ret", sample_std("ret", n)),
}

PRICE_METRICS = {"ma": "moving_average", "std": "price_std", "sharpe": "rolling_sharpe"}
RETURN_RISK_METRICS = {
    "ma": "moving_average",
    "std": "return_std",
    "sharpe": "point_sharpe",
}


def with_return(rows: DataFrame, series: Series, price_col: str = "price") -> DataFrame:
    """Add `ret`, the relative price change from the previous row, to the rows of a series."""
    return rows.withColumn(
        "ret", relative_change(price_col, lag(price_col).over(series.window))
    )


def with_statistics(
    rows: DataFrame, series: Series, window: int, statistics: Mapping[str, str]
) -> DataFrame:
    """Add the selected `STATISTICS`, named by the keys of `statistics`, to series rows that have `ret`."""
    unknown = set(statistics.values()) - set(STATISTICS)
    if unknown:
        raise ValueError(
            f"unknown statistics {sorted(unknown)}; choose from {sorted(STATISTICS)}"
        )
    return with_moments(rows, series, ["price", "ret"], [window]).select(
        *quoted_columns(rows, *statistics),
        *(
            STATISTICS[statistic](window).alias(name)
            for name, statistic in statistics.items()
        ),
    )


def rolling_statistics(
    ticks: DataFrame | TickStore,
    statistics: Mapping[str, str],
    window: int = DEFAULT_WINDOW,
    order: Sequence[str] = TICK_ORDER,
    forward_fill: bool = False,
    sample: Sample | None = None,
) -> DataFrame:
    """Add `ret` and the selected `STATISTICS` to every tick of a series. Other columns pass through.

    `statistics` maps output names to statistics, as in `{"ma": "moving_average"}`. With `forward_fill`,
    returns are computed from `filled_price`, the last non-null price as of each row.
    """
    return _compute_statistics(
        as_series(ticks, order, validate_window(window), sample),
        statistics,
        window,
        forward_fill,
    )


def _compute_statistics(
    series: Series, statistics: Mapping[str, str], window: int, forward_fill: bool
) -> DataFrame:
    if forward_fill:
        priced_tick = when(col("price").isNotNull(), struct(*series.order, "price"))
        last_priced_tick = greatest(F.max(priced_tick).over(series.so_far), "_known")
        rows = (
            series.rows(_known=prefix_max(priced_tick))
            .withColumn("filled_price", last_priced_tick["price"])
            .drop("_known")
        )
        rows = with_return(rows, series, "filled_price")
    else:
        rows = with_return(series.rows(), series)
    return series.own_rows(with_statistics(rows, series, window, statistics))


def rolling_metrics(
    ticks: DataFrame | TickStore,
    window: int = DEFAULT_WINDOW,
    order: Sequence[str] = TICK_ORDER,
    forward_fill: bool = False,
) -> DataFrame:
    """Add `ret`, `ma`, `std` (of prices) and `sharpe` (of the mean return) to every tick.

    Ticks without a symbol or timestamp are kept with NULL metrics. They are processed in the same pass as
    separate small series, with their prices temporarily masked.
    """
    is_valid_sql = in_series_sql(order)
    price_sql = finite_sql("price")
    masking_columns = {
        "_kept": F.expr(f"if({is_valid_sql}, NULL, {price_sql})"),
        "price": F.expr(f"if({is_valid_sql}, {price_sql}, NULL)"),
    }
    if has_compatible_layout(ticks, order, validate_window(window)):
        series = ticks.series(with_strays=True)
        series = series.of(series.table.withColumns(masking_columns))
    else:
        table = as_table(ticks)
        salted_ticks = table.withColumns(
            {
                "_apart": F.expr(f"if({is_valid_sql}, 0, {row_hash_sql(table)} | 1)"),
                **masking_columns,
            }
        )
        series = Series(
            salted_ticks,
            order,
            window,
            ("symbol", "_apart"),
            0 if is_small(table) else math.inf,
        )
    metrics = _compute_statistics(series, PRICE_METRICS, window, forward_fill)
    return metrics.withColumn("price", coalesce("price", "_kept")).drop(
        "_apart", "_kept"
    )


def return_risk_metrics(
    ticks: DataFrame | TickStore,
    window: int = DEFAULT_WINDOW,
    order: Sequence[str] = TICK_ORDER,
    forward_fill: bool = False,
) -> DataFrame:
    """Add `ret`, `ma`, `std` (of returns) and `sharpe` (of the current return) to every tick of a series."""
    return rolling_statistics(ticks, RETURN_RISK_METRICS, window, order, forward_fill)


def with_volatility(rows: DataFrame, series: Series, window: int) -> DataFrame:
    """Add the zero-filled `ret` and its rolling population standard deviation, `volatility`, to series rows."""
    rows = rows.withColumn(
        "ret", zero_filled_change("price", lag("price").over(series.window))
    )
    return with_moments(rows, series, ["ret"], [window]).select(
        *quoted_columns(rows, "volatility"),
        population_std("ret", window).alias("volatility"),
    )


def rolling_volatility(
    ticks: DataFrame | TickStore,
    window: int = DEFAULT_WINDOW,
    order: Sequence[str] = TICK_ORDER,
) -> DataFrame:
    """Add `ret` and `volatility`, as defined for portfolio valuation, to every tick of a series."""
    series = as_series(ticks, order, validate_window(window))
    return series.own_rows(with_volatility(series.rows(), series, window))


def multi_window_metrics(
    ticks: DataFrame | TickStore,
    windows: Sequence[int],
    order: Sequence[str] = TICK_ORDER,
) -> DataFrame:
    """Return one row per series tick and `window_len`, with `ma`, `price_std`, `ret_mean` and `ret_std`.

    All window lengths share one shuffle and sort, and longer windows are built from the shorter ones.
    """
    lengths = sorted({validate_window(window) for window in windows})
    if not lengths:
        raise ValueError("give at least one window length")
    series = as_series(ticks, order, lengths[-1])
    rows = with_moments(
        with_return(series.rows(), series), series, ["price", "ret"], lengths
    )
    statistics = {
        "ma": "moving_average",
        "price_std": "price_std",
        "ret_mean": "return_mean",
        "ret_std": "return_std",
    }
    stack_exprs = [
        expr
        for n in lengths
        for expr in (lit(n), *(STATISTICS[name](n) for name in statistics.values()))
    ]
    return series.own_rows(rows).select(
        *quoted_columns(as_table(ticks), *statistics),
        stack(lit(len(lengths)), *stack_exprs).alias("window_len", *statistics),
    )


def price_vs_ma(
    ticks: DataFrame | TickStore,
    symbol: str,
    window: int = DEFAULT_WINDOW,
    order: Sequence[str] = TICK_ORDER,
) -> DataFrame:
    """Return one symbol's prices and moving average, numbered by `row_no`, for charting."""
    if has_compatible_layout(ticks, order, validate_window(window)):
        series = ticks.series()
        series = series.of(filter_symbol(series.table, symbol))
    else:
        series = as_series(filter_symbol(as_table(ticks), symbol), order, window)
    rows = with_moments(series.numbered_rows(), series, ["price"], [window])
    return series.own_rows(rows).select(
        "row_no", *order, "price", mean("price", window).alias("ma")
    )
