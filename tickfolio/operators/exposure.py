"""Market exposure by symbol, top-level portfolio and owner.

`roots` comes from `node_roots` and `prices` from `latest_prices`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    to_date,
    try_divide,
)

from tickfolio.functions.numbers import finite_or_null
from tickfolio.operators.hierarchy import with_root
from tickfolio.operators.valuation import join_market_data
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.series import Series
from tickfolio.plans.totals import max_amount_metric, materialize_totals


def _with_market_value(priced_positions: DataFrame) -> DataFrame:
    return priced_positions.withColumn(
        "worth", finite_or_null(expr("last_price * quantity"))
    )


def root_positions(
    roots: DataFrame, positions: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the positions of rooted nodes with `root_id` and `worth`, the unrounded market value."""
    return _with_market_value(
        join_market_data(
            with_root(positions, roots), prices.select("symbol", "last_price")
        )
    )


def lookthrough_exposure(
    roots: DataFrame, positions: DataFrame, prices: DataFrame
) -> DataFrame:
    """Net valued holdings by symbol across each top-level portfolio's tree and rank them by gross value."""
    valued_positions = root_positions(roots, positions, prices).filter(
        "worth IS NOT NULL"
    )
    exposures, aggregator, _ = materialize_totals(
        lambda aggregator: valued_positions.groupBy("root_id", "symbol").agg(
            count("*").alias("position_count"),
            aggregator.amount(aggregator.sum("worth")).alias("net_value"),
            aggregator.sum("abs(worth)").alias("gross"),
            max_amount_metric("worth"),
        )
    )
    exposures = exposures.withColumn("gross_value", aggregator.amount("gross"))
    gross_total = aggregator.amount(aggregator.add("gross")).alias("book")
    totals = exposures.groupBy("root_id").agg(gross_total, count("*").alias("symbols"))
    totals_lookup = Lookup(totals, "root_id", longest=F.max("symbols"))
    ranking = Series(
        exposures.selectExpr("*", "-gross_value AS largest_first"),
        order=("largest_first", "symbol"),
        keys=("root_id",),
        longest=totals_lookup.figures["longest"] or 0,
    )
    return totals_lookup.join(ranking.own_rows(ranking.numbered_rows())).select(
        "root_id",
        "symbol",
        "position_count",
        "net_value",
        "gross_value",
        try_divide("gross_value", "book").alias("gross_share"),
        col("row_no").alias("place"),
    )


def symbol_exposure(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute long, short and net exposure per symbol, and the number of days its price lags the feed."""
    price_lookup = Lookup(
        prices, "symbol", today=expr("cast(cast(max(last_ts) AS date) AS string)")
    )
    valued_positions = _with_market_value(price_lookup.join(positions, "inner")).filter(
        "worth IS NOT NULL"
    )
    exposures, _, _ = materialize_totals(
        lambda aggregator: valued_positions.groupBy("symbol").agg(
            count_distinct("node_id").alias("node_count"),
            aggregator.amount(aggregator.sum("greatest(worth, 0)")).alias("long_value"),
            aggregator.amount(aggregator.sum("least(worth, 0)")).alias("short_value"),
            aggregator.amount(aggregator.sum("worth")).alias("net_value"),
            F.max("last_ts").alias("last_ts"),
            max_amount_metric("worth"),
        )
    )
    return exposures.withColumn(
        "stale_days",
        datediff(lit(price_lookup.figures["today"]).cast("date"), to_date("last_ts")),
    )


def owner_gains(roots: DataFrame, positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare market value with the stated cost basis for each `owner` of top-level portfolios.

    Only positions with both a value and a cost are compared; the others are counted as skipped.
    """
    with_cost = root_positions(roots, positions, prices).withColumn(
        "cost", finite_or_null(expr("price * quantity"))
    )
    root_totals, aggregator, _ = materialize_totals(
        lambda aggregator: with_cost.groupBy("root_id").agg(
            count("*").alias("held"),
            expr("count(worth, cost) AS compared"),
            aggregator.sum("nvl2(cost, worth, NULL)").alias("worth"),
            aggregator.sum("nvl2(worth, cost, NULL)").alias("paid"),
            max_amount_metric("worth", "cost"),
        )
    )
    return (
        roots.filter("depth = 0")
        .join(root_totals, "root_id", "left")
        .groupBy("owner")
        .agg(
            count("*").alias("root_count"),
            expr("coalesce(sum(compared), 0) AS compared_count"),
            expr("coalesce(sum(held - compared), 0) AS skipped_count"),
            aggregator.amount(aggregator.add("worth")).alias("market_value"),
            aggregator.amount(aggregator.add("paid")).alias("cost_value"),
            aggregator.amount(
                aggregator.minus(aggregator.add("worth"), aggregator.add("paid"))
            ).alias("gain"),
        )
    )
