"""Align daily or monthly series as arrays with one element per date.

Array size is bounded by the number of dates regardless of tick volume, and a single join gives each
position its symbol's full history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, row_number

from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize


class Calendar:
    """A materialized table (`rows`) and a lookup (`dates`) from its distinct dates to a zero-based index, `place`.

    The windows are unpartitioned because they process only one row per date.
    """

    def __init__(self, df: DataFrame, date_column: str = "trade_date"):
        self.column = date_column
        self.rows = materialize(df)
        date_index = row_number().over(Window.orderBy(date_column)) - 1
        self.dates = Lookup(
            self.rows.select(date_column).distinct().withColumn("place", date_index),
            date_column,
            size=count("*"),
        )

    def __len__(self) -> int:
        return self.dates.figures["size"]

    def places(self) -> Column:
        """Return a generator expression that explodes each row into one row per date index (`place`)."""
        return expr(
            f"explode(slice(sequence(0, {len(self)}), 1, {len(self)})) AS place"
        )

    def dated(self, df: DataFrame) -> DataFrame:
        """Add the date for each row's `place` index."""
        return self.dates.by("place").join(df, "inner")

    def on_or_after(self, df: DataFrame, time_column: str) -> DataFrame:
        """Add the `place` of the first date on or after the date of `time_column`, or `len(self)` if there is none."""
        requested_dates = df.selectExpr(
            f"cast({time_column} AS date) AS _day", "int(NULL) AS place"
        )
        all_dates = (
            requested_dates.union(self.dates.table)
            .groupBy("_day")
            .agg(F.max("place").alias("place"))
        )
        next_index = coalesce(
            F.min("place").over(Window.orderBy(desc("_day"))), lit(len(self))
        )
        index_lookup = Lookup(all_dates.withColumn("place", next_index), "_day")
        return index_lookup.join(
            df.withColumn("_day", col(time_column).cast("date"))
        ).drop("_day")

    def vectors(self, value_column: str, gap: float | None = None) -> DataFrame:
        """Return one row per symbol, with `value_column` collected into an array with one element per date.

        Dates with no row for the symbol are filled with `gap`. If `gap` is None, they are forward-filled,
        and dates before the symbol's first row are NULL.
        """
        run_length_sql = (
            f"coalesce(get(entries, i + 1).place, {len(self)}) - entry.place"
        )
        if gap is None:
            padding_sql = "NULL"
            segment_sql = f"array_repeat(entry.{value_column}, {run_length_sql})"
        else:
            padding_sql = f"{gap}d"
            segment_sql = f"array(entry.{value_column}) || array_repeat({gap}d, {run_length_sql} - 1)"
        vector_sql = f"array_repeat({padding_sql}, entries[0].place) || flatten(transform(entries, (entry, i) -> {segment_sql}))"
        return (
            self.dates.join(self.rows, "inner")
            .groupBy("symbol")
            .agg(
                expr(
                    f"sort_array(collect_list(struct(place, {value_column}))) AS entries"
                )
            )
            .selectExpr("symbol", f"{vector_sql} AS {value_column}")
        )
