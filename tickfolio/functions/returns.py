"""Returns and drawdowns, as fractions. Division by zero yields NULL rather than an error or infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from tickfolio.functions.columns import as_column


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Compute `value / base - 1`: a return when `base` is the previous price, a drawdown when it is the peak."""
    return try_divide(value, base) - 1.0


def zero_filled_change(price: Column | str, prev_price: Column | str) -> Column:
    """Compute the return used for valuation, defaulting to 0 if either price is NULL or both are 0.

    The return from a zero price to a nonzero price is undefined and stays NULL.
    """
    price = as_column(price)
    prev_price = as_column(prev_price)
    is_undefined = (prev_price == 0.0) & (price != 0.0)
    return when(is_undefined, None).otherwise(
        coalesce(relative_change(price, prev_price), lit(0.0))
    )
