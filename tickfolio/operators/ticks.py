"""Filter, sort and limit tick tables.

A tick table has `symbol`, `price` and the sort columns in `order`: a time column (a date, or a timestamp
with or without time zone) followed by any tie-breakers. A *series* is one symbol's ticks in that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, row_number

from tickfolio.functions.columns import quoted_columns, quoted
from tickfolio.functions.numbers import finite_sql
from tickfolio.plans.numbering import (
    COUNTER,
    RANGE,
    range_partition_with_counter,
    renumber_within_groups,
)
from tickfolio.plans.series import TICK_ORDER, Series, prefix_count
from tickfolio.sources.tables import write_table


def normalize_prices(ticks: DataFrame) -> DataFrame:
    """Cast prices to double, replacing NaN and infinite values with NULL."""
    return ticks.withColumn("price", expr(finite_sql("price")))


def in_series(order: Sequence[str] = TICK_ORDER) -> Column:
    """Return a predicate for ticks that belong to a series: those with a non-NULL symbol and time."""
    return expr(in_series_sql(order))


def in_series_sql(order: Sequence[str] = TICK_ORDER) -> str:
    """Return the `in_series` predicate as a SQL string."""
    return f"symbol IS NOT NULL AND {quoted(order[0])} IS NOT NULL"


def row_hash_sql(ticks: DataFrame) -> str:
    """Return SQL that hashes all hashable columns, used to partition ticks that belong to no series."""
    hashable_columns = quoted_columns(
        ticks,
        *(
            name
            for name, dtype in ticks.dtypes
            if "map<" in dtype or "variant" in dtype
        ),
    )
    return f"xxhash64({', '.join(hashable_columns)})"


def series_ticks(ticks: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Return the ticks that belong to a series, with normalized prices."""
    return normalize_prices(ticks.filter(in_series(order)))


def priced_ticks(ticks: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Return the series ticks that have a finite price."""
    return series_ticks(ticks, order).filter("price IS NOT NULL")


def positive_ticks(ticks: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Return the series ticks that have a finite, positive price."""
    return priced_ticks(ticks.filter("price > 0"), order)


def filter_symbol(ticks: DataFrame, symbol: str) -> DataFrame:
    """Return the rows that match `symbol` exactly. An unknown symbol returns no rows."""
    return ticks.filter(col("symbol") == symbol)


def distinct_symbols(ticks: DataFrame) -> DataFrame:
    """Return the distinct non-NULL symbols."""
    return ticks.select("symbol").filter("symbol IS NOT NULL").distinct()


def price_series(
    ticks: DataFrame, symbol: str, order: Sequence[str] = TICK_ORDER
) -> DataFrame:
    """Return one symbol's prices, numbered chronologically by `row_no`."""
    series = Series(series_ticks(filter_symbol(ticks, symbol), order), order)
    return series.own_rows(series.numbered_rows()).select("row_no", *order, "price")


def head_per_symbol(
    ticks: DataFrame, limit: int, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the first `limit` ticks per symbol, numbered by `row_no`. Uses arrival order by default."""
    if limit < 0:
        raise ValueError(f"the number of ticks per symbol cannot be negative: {limit}")
    series = Series(normalize_prices(ticks.filter("symbol IS NOT NULL")), order)
    slice_offset = expr("coalesce(_earlier, 0L)")
    # Prune slices that start beyond the limit before the shuffle.
    candidates = series.rows(_earlier=prefix_count()).filter(slice_offset < limit)
    numbered = candidates.withColumn(
        "row_no", slice_offset + row_number().over(series.window)
    )
    return series.own_rows(numbered).filter(col("row_no") <= limit).drop("_earlier")


def store_sorted(
    ticks: DataFrame, path: str, order: Sequence[str] = TICK_ORDER
) -> DataFrame:
    """Write the ticks to `path` sorted by symbol and time, and return them with a global `row_no`.

    Rows are numbered within each range partition, then joined to per-partition offsets to get global row numbers.
    """
    stored = write_table(
        range_partition_with_counter(normalize_prices(ticks), "symbol", *order), path
    )
    return renumber_within_groups(stored, (), RANGE, COUNTER, first=1).select(
        col(COUNTER).alias("row_no"), *quoted_columns(ticks)
    )
