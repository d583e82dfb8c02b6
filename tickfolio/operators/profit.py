"""Daily profit of uploaded portfolios, based on point-in-time holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, least, lit, struct, try_divide

from tickfolio.functions.money import ExactSumAggregator, max_abs_amount
from tickfolio.functions.numbers import finite_or_null
from tickfolio.operators.bars import daily_closes
from tickfolio.operators.versions import VERSION_ORDER
from tickfolio.plans.calendar import Calendar
from tickfolio.plans.lookup import Lookup


def daily_profit(
    uploads: DataFrame, positions: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Compute each portfolio's close-to-close `profit`, using the version effective on the previous trading day.

    An upload takes effect on its own trading day, so trades are never counted as profit. Positions with no
    value on one or both days are counted in `skipped_count`. `ret` is relative to `gross_value`, the long plus short
    exposure at the previous close. `uploads` holds the valid uploads, and `positions` joins to it on `file_id`.
    """
    calendar = Calendar(daily_closes(ticks))
    aggregator = ExactSumAggregator(
        max_abs_amount(positions, "quantity") * max_abs_amount(calendar.rows, "close")
    )
    effective_ranges = Lookup(_effective_date_ranges(uploads, calendar), "file_id")
    explode_days_sql = "explode(sequence(first_place, last_place)) AS place"

    holdings = effective_ranges.join(
        positions.select("file_id", "node_id", "pos_idx", "symbol", "quantity"), "inner"
    )
    position_values = (
        Lookup(calendar.vectors("close"), "symbol")
        .join(holdings)
        .selectExpr("*", explode_days_sql)
        .select(
            *("file_name", "file_id", "place"),
            finite_or_null(expr("quantity * close[place - 1]")).alias("before"),
            finite_or_null(expr("quantity * close[place]")).alias("after"),
        )
    )
    zero_value_rows = effective_ranges.table.selectExpr(
        "file_name", "file_id", explode_days_sql, "0d AS before", "0d AS after"
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("place")
    profits = (
        position_values.unionByName(zero_value_rows)
        .withColumns(
            {
                "before": expr("nvl2(after, before, NULL)"),
                "after": expr("nvl2(before, after, NULL)"),
            }
        )
        .groupBy("file_name", "file_id", "place")
        .agg(
            expr("count_if(before IS NULL) AS skipped_count"),
            aggregator.amount(aggregator.sum("abs(before)")).alias("gross_value"),
            aggregator.minus(aggregator.sum("after"), aggregator.sum("before")).alias(
                "gain"
            ),
        )
        .withColumn("gain_so_far", aggregator.add("gain", over=cumulative_window))
    )
    return calendar.dated(profits).select(
        *("file_name", "trade_date", "file_id", "skipped_count", "gross_value"),
        aggregator.amount("gain").alias("profit"),
        try_divide(aggregator.amount("gain"), "gross_value").alias("ret"),
        aggregator.amount("gain_so_far").alias("cumulative_profit"),
    )


def _effective_date_ranges(uploads: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the inclusive range of trading-day indexes whose profit belongs to each version held overnight."""
    next_version_start = lead("place", default=len(calendar) - 1).over(
        Window.partitionBy("file_name").orderBy("place")
    )
    return (
        calendar.on_or_after(uploads, "received_at")
        .groupBy("file_name", "place")
        .agg(F.max(struct(*VERSION_ORDER))["file_id"].alias("file_id"))
        .withColumn("last_place", least(next_version_start, lit(len(calendar) - 1)))
        .selectExpr("file_id", "file_name", "place + 1 AS first_place", "last_place")
        .filter("first_place <= last_place")
    )
