"""Rolling means and standard deviations, with a per-row cost logarithmic in the window length.

Spark recomputes a sliding frame for every row, so a 200-row window costs 200 updates. Subtracting running
sums is cheaper, but one very large price causes precision loss in every later window. This module instead
merges a few adjacent sub-windows, each fetched with `lag`: 20 rows are four windows of 5, and 200 rows
are four of 50 (pairwise merging after Chan, Golub and LeVeque, 1983). All steps share one sort.

This gives three guarantees: rows outside a window never affect it, constant values have a standard deviation
of exactly 0, and a NULL input or an incomplete window produces NULL. The result is also NULL if values
within a window differ by more than about 1e153, because the squared difference overflows a double.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tickfolio.functions.columns import quoted_columns, quoted
from tickfolio.functions.numbers import finite_sql
from tickfolio.plans.series import Series

_MERGE_FAN_IN = 5


def validate_window(length: int) -> int:
    """Validate that the window length is a positive integer and return it."""
    if isinstance(length, bool) or not isinstance(length, Integral) or length < 1:
        raise ValueError(
            f"a window needs a whole number of rows, at least 1, not {length!r}"
        )
    return int(length)


def with_moments(
    df: DataFrame, series: Series, columns: Sequence[str], lengths: Iterable[int]
) -> DataFrame:
    """Add the intermediate columns required by `mean`, `sample_std` and `population_std`.

    `df` must be derived from `series.rows()`, and `columns` names the double columns to aggregate.
    """
    computed_lengths = [1]
    for length in sorted(set(lengths)):
        while computed_lengths[-1] < length:
            subwindow_lengths = _decompose_window(
                min(length, computed_lengths[-1] * _MERGE_FAN_IN), computed_lengths
            )
            df = _merge_moments(df, series.window_sql, columns, subwindow_lengths)
            computed_lengths.append(sum(subwindow_lengths))
    return df


def mean(column: str, length: int) -> Column:
    """Return the rolling mean over the last `length` rows."""
    return expr(finite_sql(_mean_sql(column, length)))


def sample_std(column: str, length: int) -> Column:
    """Return the rolling sample standard deviation over the last `length` rows, or NULL if `length` is 1."""
    return expr(
        finite_sql(
            f"sqrt(try_divide({_squared_deviations_sql(column, length)}, {length - 1}d))"
        )
    )


def population_std(column: str, length: int) -> Column:
    """Return the rolling population standard deviation over the last `length` rows."""
    return expr(
        finite_sql(f"sqrt({_squared_deviations_sql(column, length)} / {length}d)")
    )


def _mean_sql(column: str, length: int) -> str:
    return quoted(column if length == 1 else f"_{column}_mean_{length}")


def _squared_deviations_sql(column: str, length: int) -> str:
    """Return SQL for the sum of squared deviations from the mean."""
    return (
        f"({quoted(column)} - {quoted(column)})"
        if length == 1
        else quoted(f"_{column}_squares_{length}")
    )


def _decompose_window(length: int, computed_lengths: list[int]) -> list[int]:
    """Decompose `length` into a sum of already computed window lengths, longest first."""
    subwindow_lengths = []
    for size in reversed(computed_lengths):
        count, length = divmod(length, size)
        subwindow_lengths += [size] * count
    return subwindow_lengths


def _merge_moments(
    df: DataFrame, window: str, columns: Sequence[str], subwindow_lengths: list[int]
) -> DataFrame:
    """Add the combined moments of adjacent sub-windows, the first of which ends at the current row."""
    length = sum(subwindow_lengths)
    lag_exprs, merged_exprs = [], []
    for column in columns:
        # Center the means on the first sub-window's mean to keep the subtraction below well conditioned.
        base_mean = _mean_sql(column, subwindow_lengths[0])
        square_terms = []
        shift_terms = []
        if subwindow_lengths[0] > 1:
            square_terms.append(_squared_deviations_sql(column, subwindow_lengths[0]))
        for size, offset in zip(subwindow_lengths[1:], accumulate(subwindow_lengths)):
            mean_delta = quoted(f"_{column}_gap_{offset}")
            lagged_squares = quoted(f"_{column}_inner_{offset}")
            lag_exprs.append(
                f"lag({_mean_sql(column, size)}, {offset}) OVER ({window}) - {base_mean} AS {mean_delta}"
            )
            shift_terms.append(mean_delta if size == 1 else f"{size}d * {mean_delta}")
            square_terms.append(f"{shift_terms[-1]} * {mean_delta}")
            if size > 1:
                lag_exprs.append(
                    f"lag({_squared_deviations_sql(column, size)}, {offset}) OVER ({window}) AS {lagged_squares}"
                )
                square_terms.append(lagged_squares)
        total_shift = f"({' + '.join(shift_terms)})"
        merged_exprs.append(
            f"{base_mean} + {total_shift} / {length}d AS {_mean_sql(column, length)}"
        )
        merged_exprs.append(
            f"{' + '.join(square_terms)} - {total_shift} * {total_shift} / {length}d AS {_squared_deviations_sql(column, length)}"
        )
    return df.selectExpr("*", *lag_exprs).selectExpr(*quoted_columns(df), *merged_exprs)
