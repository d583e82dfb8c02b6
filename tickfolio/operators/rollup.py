"""Aggregate value, volatility and drawdown over portfolio hierarchies.

A node's volatility is the value-weighted volatility of two groups: its direct positions and its
sub-portfolios. A group with a non-positive net value contributes value but no risk, and a node with a
non-positive total has zero volatility. A NULL position value makes the total NULL for every portfolio
above that position.

These rules are recursive but do not require one pass per level. Totals are summed into each node's ancestors
and determine the *gates*: boolean flags for whether a group's risk is included. A position's risk propagates
to an ancestor if and only if every gate on the path is true. Totals and risk both propagate a bounded number
of steps per pass, with geometrically increasing strides.

Throughout, `nodes` has `node_id` and the `path` from `truncated_paths`, and `positions` has `node_id` and the
columns from `position_metrics`. The `by` columns, present in both, distinguish forests that reuse node ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, size, struct, when

from tickfolio.functions.columns import quoted_columns
from tickfolio.functions.money import ExactSumAggregator
from tickfolio.functions.numbers import finite_or_null, finite_sql, strict_sum
from tickfolio.operators.hierarchy import Ancestry, truncated_paths
from tickfolio.operators.valuation import position_metrics
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize
from tickfolio.plans.steps import run_concurrently
from tickfolio.plans.totals import max_amount_metric, materialize_totals

#: Default name for unnamed portfolios.
DEFAULT_NAME = "Portfolio"
NODE_METRICS = ["total_value", "aggregate_volatility", "max_drawdown"]


def _with_direct_totals(
    nodes: DataFrame,
    positions: DataFrame,
    aggregator: ExactSumAggregator,
    by: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Add the count, exact total and `extra_aggs` of each node's direct positions."""
    totals = positions.groupBy(*by, "node_id").agg(
        count("*").alias("own_count"),
        aggregator.sum("value", strict=True).alias("own_total"),
        max_amount_metric("value"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    direct_total = when(col("own_count") > 0, col("own_total")).otherwise(
        aggregator.zero()
    )
    joined = nodes.join(totals, [*by, "node_id"], "left")
    return joined.withColumns(
        {"own_total": direct_total, "own_count": expr("coalesce(own_count, 0)")}
    )


def _with_direct_risk(
    nodes: DataFrame,
    positions: DataFrame,
    aggregator: ExactSumAggregator,
    by: Sequence[str] = (),
) -> DataFrame:
    """Extend `_with_direct_totals` with the direct positions' value-weighted risk and worst drawdown."""
    risk = strict_sum(expr("value * volatility"))
    direct_totals = _with_direct_totals(
        nodes, positions, aggregator, by, own_risk=risk, own_drawdown=F.min("drawdown")
    )
    return direct_totals.withColumns(
        {
            "own_risk": expr("if(own_count > 0, own_risk, 0d)"),
            "own_drawdown": expr("least(own_drawdown, 0d)"),
        }
    )


def node_direct_values(nodes: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the `total_value` of each node's direct positions. The only position metric required is `value`."""
    direct_totals, aggregator, _ = materialize_totals(
        lambda aggregator: _with_direct_totals(
            nodes.select("node_id"), positions, aggregator, ()
        )
    )
    return direct_totals.select(
        "node_id", aggregator.amount("own_total").alias("total_value")
    )


def node_direct_metrics(nodes: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the total value, value-weighted volatility and worst drawdown of each node's direct positions."""
    direct_totals, aggregator, _ = materialize_totals(
        lambda aggregator: _with_direct_risk(
            nodes.select("node_id"), positions, aggregator
        )
    )
    return direct_totals.withColumn(
        "total_value", aggregator.amount("own_total")
    ).selectExpr(
        "node_id",
        "own_count AS position_count",
        "total_value",
        "if(total_value > 0, own_risk / total_value, 0d) AS weighted_volatility",
        "own_drawdown AS worst_drawdown",
    )


class _Forest:
    """Nodes with materialized totals of their direct positions (`own`), and their `ancestry`."""

    def __init__(self, nodes: DataFrame, positions: DataFrame, by: Sequence[str] = ()):
        self.by, self.key = list(by), [*by, "node_id"]
        self.own, self.ledger, metrics = materialize_totals(
            lambda aggregator: _with_direct_risk(nodes, positions, aggregator, by),
            path=F.max(size("path")),
        )
        self.ancestry = Ancestry(self.own, by, longest=metrics["path"] or 0)

    def gates(self) -> DataFrame:
        """Return each node's subtree metrics, its two gate flags, and the `risk` included from its direct positions."""
        aggregator = self.ledger
        is_self = col("dist") == 0
        totals = self.own.select(
            *self.key,
            "path",
            "own_risk",
            col("own_total").alias("total"),
            aggregator.zero().alias("below"),
            col("own_drawdown").alias("max_drawdown"),
        )
        for stride_index, paths in enumerate(self.ancestry.strides):
            totals = (
                Ancestry.steps(totals.join(paths, self.key) if stride_index else totals)
                .groupBy(*self.key)
                .agg(
                    F.max(when(is_self, col("own_risk"))).alias("own_risk"),
                    aggregator.add("total", strict=True).alias("total"),
                    aggregator.add(
                        when(is_self, col("below")).otherwise(col("total"))
                    ).alias("below"),
                    F.min("max_drawdown").alias("max_drawdown"),
                )
            )

        def includes_risk(group_total: Column | str) -> Column:
            return coalesce(
                (col("total_value") > 0) & (aggregator.amount(group_total) > 0),
                lit(False),
            )

        return (
            totals.withColumn("total_value", aggregator.amount("total"))
            .withColumns(
                {
                    "admits_own": includes_risk(aggregator.minus("total", "below")),
                    "admits_below": includes_risk("below"),
                }
            )
            .selectExpr("*", "if(admits_own, own_risk, 0d) AS risk")
            .drop("own_risk", "total", "below")
        )

    def flow(self) -> DataFrame:
        """Propagate risk up the hierarchy and return each node's subtree metrics with its accumulated `risk`.

        `clear` is true when all gates between a node and the next entry in its path are true.
        """
        state = self.gates().withColumn("clear", lit(True))
        source_window = Window.partitionBy(*self.by, "source_id")
        cutoff_dist = expr(
            "CASE WHEN dist > 0 AND NOT admits_below THEN dist WHEN NOT clear THEN dist + 1 END"
        )
        source_columns = {
            "barrier": F.min(cutoff_dist).over(source_window),
            "sent": F.max(expr("if(dist = 0, risk, NULL)")).over(source_window),
        }
        for paths in self.ancestry.strides:
            state = (
                Lookup(state, *self.key)
                .join(Ancestry.steps(paths), "inner")
                .withColumns(source_columns)
                .groupBy(*self.key)
                .agg(
                    *(
                        F.max(name).alias(name)
                        for name in ("total_value", "max_drawdown", "admits_below")
                    ),
                    strict_sum(expr("if(dist >= barrier, 0d, sent)")).alias("risk"),
                    expr("bool_or(dist = 0 AND barrier IS NULL) AS clear"),
                )
            )
        return state


def roll_up(
    nodes: DataFrame,
    positions: DataFrame,
    by: Sequence[str] = (),
    counted: bool = False,
) -> DataFrame:
    """Add `total_value`, `aggregate_volatility` and `max_drawdown` to each node, aggregated over its subtree.

    `max_drawdown` is the worst drawdown of any single position, not the drawdown of the portfolio's value.
    If `counted` is true, also add `own_count`, the number of direct positions.
    """
    forest = _Forest(nodes, positions, by)
    volatility = finite_or_null(expr("if(total_value > 0, risk / total_value, 0d)"))
    metrics = (
        forest.flow()
        .withColumn("aggregate_volatility", volatility)
        .select(*forest.key, *NODE_METRICS)
    )
    metric_columns = [*NODE_METRICS, "own_count"] if counted else NODE_METRICS
    return forest.own.join(metrics, forest.key).select(
        *quoted_columns(nodes), *metric_columns
    )


def roll_up_within_partitions(
    positions: DataFrame,
    by: Sequence[str],
    aggregator: ExactSumAggregator,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute `roll_up` without a join, for trees that each fit in one task.

    No shuffle is needed if the input is already partitioned on the tree key `by`.

    `positions` is grouped into runs of rows that share a `place`. Each run belongs to one node and has that node's
    full `path` on at least one row. Every node needs a run, even if it is only a zero-value placeholder position.
    Returns one row per run, with its node's metrics and `extra_aggs` computed over the run's rows.
    """
    runs = positions.groupBy(*by, "place").agg(
        F.max("path").alias("path"),
        aggregator.sum("value", strict=True).alias("own_total"),
        strict_sum(expr("value * volatility")).alias("own_risk"),
        F.min("drawdown").alias("own_drawdown"),
        struct(
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items())
        ).alias("more"),
    )
    ancestor_rows = runs.selectExpr(
        "*", "posexplode(path) AS (dist, node_id)"
    ).selectExpr(
        *by,
        "place",
        "node_id",
        "dist",
        "own_total",
        "own_risk",
        "own_drawdown",
        "if(dist = 0, more, NULL) AS more",
    )
    tree_keys_sql = ", ".join(by)
    subtree_window = Window.partitionBy(*by, "node_id")
    subtree_total = aggregator.add("own_total", strict=True, over=subtree_window).alias(
        "total"
    )
    descendant_total = aggregator.add(
        expr("if(dist > 0, own_total, NULL)"), over=subtree_window
    ).alias("below")
    group_total = when(col("dist") == 0, aggregator.minus("total", "below")).otherwise(
        col("below")
    )
    gate_sql = "coalesce(total_value > 0 AND group_value > 0, false)"
    included_risk_sql = f"if(bool_and({gate_sql}) OVER (PARTITION BY {tree_keys_sql}, place ORDER BY dist), own_risk, 0d) AS admitted"
    over_clause = f"OVER (PARTITION BY {tree_keys_sql}, node_id)"
    risk_sql = f"if(bool_or(admitted IS NULL) {over_clause}, NULL, sum(admitted) {over_clause}) AS risk"
    volatility_sql = finite_sql("if(total_value > 0, risk / total_value, 0d)")
    return (
        ancestor_rows.select("*", subtree_total, descendant_total)
        .withColumns(
            {
                "total_value": aggregator.amount("total"),
                "group_value": aggregator.amount(group_total),
            }
        )
        .selectExpr("*", included_risk_sql)
        .selectExpr(
            "*", risk_sql, f"least(min(own_drawdown) {over_clause}, 0d) AS max_drawdown"
        )
        .filter("dist = 0")
        .selectExpr(
            *by,
            "place",
            "total_value",
            f"{volatility_sql} AS aggregate_volatility",
            "max_drawdown",
            "more.*",
        )
    )


def fill_default_names(nodes: DataFrame) -> DataFrame:
    """Select `node_id`, `parent_id` and `name`, replacing NULL names with `DEFAULT_NAME`."""
    return nodes.select(
        "node_id", "parent_id", coalesce("name", lit(DEFAULT_NAME)).alias("name")
    )


def portfolio_rollup(
    nodes: DataFrame, holdings: DataFrame, risk: DataFrame
) -> DataFrame:
    """Value holdings using `symbol_risk` and roll them up a parent-child table, returning one row per rooted node."""
    paths, positions = run_concurrently(
        nodes.sparkSession,
        lambda: truncated_paths(fill_default_names(nodes)),
        lambda: position_metrics(
            holdings.select("position_id", "node_id", "symbol", "quantity"), risk
        ),
    )
    return roll_up(paths, positions).drop("path")


def risk_contributions(nodes: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each position's contribution to its root's `aggregate_volatility`; 0 if any gate on its path is false."""
    forest = _Forest(nodes.select("node_id", "path"), positions)
    gates = materialize(
        forest.gates().join(
            forest.own.selectExpr("node_id", "size(path) = 1 AS is_root"), "node_id"
        )
    )
    root_sql = "if(is_root, struct(node_id AS root_id, total_value AS root_value), NULL) AS root"
    ancestor_summary = forest.ancestry.over_ancestors(
        gates.selectExpr("node_id", "int(NOT admits_below) AS closed", root_sql),
        closed=F.sum("closed"),
        root=F.max("root"),
    )
    counted_sql = "admits_own AND closed = int(NOT admits_below) AS counted"
    node_lookup = Lookup(
        gates.join(ancestor_summary, "node_id").selectExpr(
            "node_id", counted_sql, "root.*"
        ),
        "node_id",
    )
    return node_lookup.join(positions, "inner").selectExpr(
        "position_id",
        "root_id",
        "counted",
        "if(counted, value * volatility / root_value, 0d) AS contribution",
    )


def valuation_gaps(nodes: DataFrame, positions: DataFrame) -> DataFrame:
    """Return nodes whose total is NULL because positions lack a `value`, with the total of the valued positions."""
    grouped_positions = positions.groupBy(
        "node_id", expr("if(value IS NULL, symbol, NULL) AS unvalued_symbol")
    )
    aggregates = (
        count("*").alias("held"),
        count("value").alias("valued"),
        max_amount_metric("value"),
    )
    direct_totals, aggregator, _ = materialize_totals(
        lambda aggregator: grouped_positions.agg(
            *aggregates, aggregator.sum("value").alias("total")
        )
    )
    return (
        Ancestry(nodes)
        .over_subtrees(
            direct_totals,
            "unvalued_symbol",
            held=F.sum("held"),
            valued=F.sum("valued"),
            total=aggregator.add("total"),
        )
        .groupBy("node_id")
        .agg(
            F.sum("held").alias("position_count"),
            expr("sum(held - valued) AS unvalued_count"),
            count("unvalued_symbol").alias("unvalued_symbols"),
            aggregator.amount(aggregator.add("total")).alias("valued_total"),
        )
        .filter("unvalued_count > 0")
    )


def worst_holdings(nodes: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the position that determines each node's `max_drawdown`, and its depth below that node."""
    direct_worst = (
        positions.filter("drawdown < 0")
        .groupBy("node_id")
        .agg(expr("min(struct(drawdown, position_id, symbol, 0 AS dist)) AS worst"))
    )
    worst_with_total_dist = col("worst").withField(
        "dist", col("worst.dist") + col("dist")
    )
    subtree_worst = Ancestry(nodes).over_subtrees(
        direct_worst, worst=F.min(worst_with_total_dist)
    )
    return subtree_worst.select(
        "node_id", "worst.position_id", "worst.symbol", "worst.drawdown", "worst.dist"
    )
