"""Detect changes between consecutive uploads of a portfolio document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lag, lead, struct

from tickfolio.functions.money import ExactSumAggregator, max_abs_amount
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.series import Series

#: Sort columns that order uploads with the same `file_name` from oldest to newest version.
VERSION_ORDER = ("received_at", "file_id")


def version_changes(uploads: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the holdings that each upload 'opened', 'closed' or 'resized' relative to the previous version.

    `uploads` contains the valid uploads, and `positions` their positions by `file_id`. A holding is a symbol's
    total quantity across the tree, to six decimals, so moving positions between nodes does not count as a change.
    """
    change_type_sql = "CASE WHEN old_quantity IS NULL THEN 'opened' WHEN new_quantity IS NULL THEN 'closed' ELSE 'resized' END"
    changes = holding_changes(uploads, positions).filter("previous_file_id IS NOT NULL")
    return changes.drop("received_at").withColumn("change", expr(change_type_sql))


def holding_changes(uploads: DataFrame, positions: DataFrame) -> DataFrame:
    """Return `old_quantity` and `new_quantity` for each changed holding in each version, including first versions."""
    series = Series(
        uploads.select("file_name", *VERSION_ORDER),
        VERSION_ORDER,
        lookback=2,
        keys=("file_name",),
    )
    adjacent_versions = series.rows().withColumns(
        {
            "previous_id": lag("file_id").over(series.window),
            "next": lead(struct(*VERSION_ORDER)).over(series.window),
            "reported": series.owns_next_row,
        }
    )
    version_lookup = Lookup(
        adjacent_versions.filter("reported").select(
            *series.table.columns, "previous_id", "next"
        ),
        "file_id",
    )
    finite_sum = ExactSumAggregator(max_abs_amount(positions, "quantity")).steady_sum(
        "quantity", 6
    )
    quantity = coalesce(
        expr("sum(quantity) FILTER (WHERE abs(quantity) = double('inf'))"), finite_sum
    )
    holdings = positions.groupBy("file_id", "symbol").agg(quantity.alias("quantity"))
    # Emit each holding twice: as the new quantity for its own version and the old quantity for the next version.
    stack_sql = """stack(2, received_at, file_id, previous_id, NULL, quantity,
                        next.received_at, next.file_id, file_id, quantity, NULL)
               AS (received_at, file_id, previous_file_id, old_quantity, new_quantity)"""
    return (
        version_lookup.join(holdings, "inner")
        .selectExpr("file_name", "symbol", stack_sql)
        .filter("file_id IS NOT NULL")
        .groupBy("file_name", *VERSION_ORDER, "previous_file_id", "symbol")
        .agg(
            F.max("old_quantity").alias("old_quantity"),
            F.max("new_quantity").alias("new_quantity"),
        )
        .filter("NOT (old_quantity <=> new_quantity)")
    )
