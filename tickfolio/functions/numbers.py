"""Floating-point helpers. Throughout the library a missing number is NULL, never NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from tickfolio.functions.columns import as_column

# Default tolerances for comparing two prices or metrics.
RELATIVE_TOLERANCE = 1e-7
ABSOLUTE_TOLERANCE = 1e-10


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, replacing NaN and positive or negative infinity with NULL."""
    number = as_column(value).cast("double")
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return when(F.abs(number) < math.inf, number)


def finite_sql(expr: str) -> str:
    """Return `finite_or_null` as a SQL string, which avoids many JVM calls when building large plans."""
    return f"if(abs(double({expr})) < double('inf'), double({expr}), NULL)"


def differs(
    actual: Column | str,
    expected: Column | str,
    rtol: float = RELATIVE_TOLERANCE,
    atol: float = ABSOLUTE_TOLERANCE,
) -> Column:
    """Return true if exactly one value is NULL or the values differ by more than `atol + rtol * |expected|`.

    NULL, NaN and the infinities each match only themselves.
    """
    actual = as_column(actual)
    expected = as_column(expected)
    finite_expected = finite_or_null(expected)
    is_close = F.abs(actual - finite_expected) <= F.abs(finite_expected) * rtol + atol
    return ~(actual.eqNullSafe(expected) | is_close.eqNullSafe(True))


def strict_sum(value: Column | str) -> Column:
    """Sum a column, returning NULL if any value is NULL. Spark's built-in `sum` ignores NULLs."""
    return when(count(value) == count("*"), F.sum(value))
