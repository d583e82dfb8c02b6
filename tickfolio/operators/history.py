"""Valuation of current holdings at historical prices."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    desc,
    expr,
    lag,
    last_day,
    max_by,
    row_number,
    stddev_samp,
    struct,
)

from tickfolio.functions.money import ExactSumAggregator, max_abs_amount, market_value
from tickfolio.functions.numbers import finite_or_null
from tickfolio.functions.returns import relative_change
from tickfolio.operators.bars import daily_closes, daily_returns
from tickfolio.operators.exposure import root_positions
from tickfolio.operators.hierarchy import with_root
from tickfolio.operators.risk import latest_prices, symbol_risk_history
from tickfolio.operators.rolling import DEFAULT_WINDOW
from tickfolio.operators.rollup import NODE_METRICS, roll_up
from tickfolio.operators.valuation import join_market_data
from tickfolio.plans.calendar import Calendar
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.sizes import range_partition_by_group
from tickfolio.plans.totals import max_amount_metric, materialize_totals


def rollup_at_month_ends(
    nodes: DataFrame,
    positions: DataFrame,
    ticks: DataFrame,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Roll up `truncated_paths` as of each `month_end`, using only ticks on or before that date.

    Ticks are scanned once for all months. Metrics are forward-filled for symbols with no new ticks.
    """
    risk_metrics = struct("last_price", "volatility", "drawdown")
    months = Calendar(
        symbol_risk_history(ticks, window)
        .groupBy("symbol", last_day("trade_date").alias("month_end"))
        .agg(max_by(risk_metrics, "trade_date").alias("risk")),
        "month_end",
    )
    valued_positions = (
        join_market_data(
            positions.select("position_id", "node_id", "symbol", "quantity"),
            months.vectors("risk"),
        )
        .select("*", months.places())
        .selectExpr("place", "node_id", "quantity", "risk[place] AS risk")
        .select(
            "place",
            "node_id",
            market_value("risk.last_price", "quantity").alias("value"),
            "risk.*",
        )
    )
    monthly_rollup = roll_up(
        nodes.select("node_id", "path", months.places()), valued_positions, by=["place"]
    )
    return months.dated(monthly_rollup).select("node_id", "month_end", *NODE_METRICS)


def _with_vectors(
    holdings: DataFrame, member_col: str, vectors: DataFrame
) -> DataFrame:
    """Join each symbol's daily array to holdings, range-partitioned to co-locate each root's holdings.

    This lets the exploded daily values be partially aggregated before the shuffle.
    """
    lookup = Lookup(vectors, "symbol")
    if lookup.is_small:
        return lookup.join(range_partition_by_group(holdings, "root_id", member_col))
    return range_partition_by_group(lookup.join(holdings), "root_id", member_col)


def value_history(
    roots: DataFrame, positions: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Value each top-level portfolio from `node_roots` at the end of every trading day.

    Each symbol is marked at its last finite price as of that day. `total_value` is NULL on days when any position
    cannot be valued; `valued_total` sums the positions that can.
    """
    days = Calendar(daily_closes(ticks))
    aggregator = ExactSumAggregator(
        max_abs_amount(positions, "quantity") * max_abs_amount(days.rows, "close")
    )
    holdings = with_root(
        positions.select("position_id", "node_id", "symbol", "quantity"), roots
    )
    daily_marks = _with_vectors(
        holdings, "position_id", days.vectors("close")
    ).selectExpr(
        "root_id",
        "quantity",
        f"posexplode(coalesce(close, array_repeat(NULL, {len(days)}))) AS (place, mark)",
    )
    zero_placeholders = roots.filter("depth = 0").selectExpr(
        "root_id",
        "0d AS quantity",
        f"posexplode(array_repeat(0d, {len(days)})) AS (place, mark)",
    )
    totals = (
        daily_marks.unionByName(zero_placeholders)
        .withColumn("worth", finite_or_null(expr("mark * quantity")))
        .groupBy("root_id", "place")
        .agg(
            aggregator.amount(aggregator.sum("worth")).alias("valued_total"),
            expr("count_if(worth IS NULL) AS unvalued_count"),
        )
    )
    total_value = "if(unvalued_count = 0, valued_total, NULL) AS total_value"
    return days.dated(totals).selectExpr(
        "root_id", "trade_date", total_value, "valued_total", "unvalued_count"
    )


def value_series_risk(history: DataFrame) -> DataFrame:
    """Compute each portfolio's volatility, Sharpe ratio and maximum drawdown from its daily `value_history`.

    Unlike the roll-up, these metrics reflect diversification. Portfolios whose value was ever zero or negative
    have no meaningful returns and are excluded.
    """
    date_window = Window.partitionBy("root_id").orderBy("trade_date")
    return (
        history.filter("total_value IS NOT NULL")
        .withColumns(
            {
                "ret": relative_change(
                    "total_value", lag("total_value").over(date_window)
                ),
                "drawdown": relative_change(
                    "total_value", F.max("total_value").over(date_window)
                ),
            }
        )
        .groupBy("root_id")
        .agg(
            count("*").alias("day_count"),
            stddev_samp("ret").alias("volatility"),
            expr("try_divide(avg(ret), stddev_samp(ret)) AS sharpe"),
            F.min("drawdown").alias("max_drawdown"),
            F.min("total_value").alias("lowest"),
        )
        .filter("lowest > 0")
        .drop("lowest")
    )


def historical_value_at_risk(
    roots: DataFrame, positions: DataFrame, ticks: DataFrame, tail_percent: float = 5
) -> DataFrame:
    """Compute one-day value at risk by historical simulation for each fully valued top-level portfolio.

    Each past day's returns form one scenario. `value_at_risk` is the smallest loss among the worst
    `tail_percent` of days, and `expected_shortfall` is their mean loss.
    """
    if not 0 < tail_percent <= 100:
        raise ValueError(
            f"tail_percent must be above 0 and at most 100, not {tail_percent}"
        )
    days = Calendar(daily_returns(ticks).drop("previous_date"))
    tail_size = max(1, math.ceil(len(days) * tail_percent / 100))
    grouped = root_positions(roots, positions, latest_prices(ticks)).groupBy(
        "root_id", "symbol"
    )
    holdings, aggregator, _ = materialize_totals(
        lambda aggregator: grouped.agg(
            aggregator.sum("worth", strict=True).alias("total"),
            max_amount_metric("worth"),
        )
    )
    totals = holdings.groupBy("root_id").agg(
        aggregator.amount(aggregator.add("total", strict=True)).alias("total_value")
    )
    exposures = holdings.select(
        "root_id", "symbol", aggregator.amount("total").alias("value")
    )
    tail_risk = (
        _with_vectors(exposures, "symbol", days.vectors("ret", gap=0.0))
        .selectExpr(
            "root_id",
            "value",
            f"posexplode(coalesce(ret, array_repeat(0d, {len(days)}))) AS (place, move)",
        )
        .groupBy("root_id", "place")
        .agg(expr("0d - sum(value * move) AS loss"))
        .withColumn(
            "badness",
            row_number().over(Window.partitionBy("root_id").orderBy(desc("loss"))),
        )
        .filter(f"badness <= {tail_size}")
        .groupBy("root_id")
        .agg(
            F.min("loss").alias("value_at_risk"),
            avg("loss").alias("expected_shortfall"),
        )
    )
    return totals.filter("total_value IS NOT NULL").join(tail_risk, "root_id")
