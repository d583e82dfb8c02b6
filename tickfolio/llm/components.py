"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to `root`, the smallest node in its component. Roots are omitted.

    In each iteration, a node picks its smallest neighbour as its parent, moves its other edges to that parent and
    points to its grandparent (pointer jumping). The edge count never grows, and paths shrink by a constant factor
    until every component is a star. Every step is a partial aggregation or a lookup, so no single task collects all
    the neighbours of a high-degree node.
    """
    current_edges, changed = _materialize_edges(edges, col("a"), col("b"), lit(True))
    while changed:
        parent_lookup = Lookup(
            current_edges.groupBy("node").agg(F.min("root").alias("parent")), "node"
        )
        by_target = parent_lookup.join(current_edges).selectExpr(
            "node AS child", "parent AS own_parent", "root AS node"
        )
        is_parent_edge = col("node") == col("own_parent")
        current_edges, changed = _materialize_edges(
            parent_lookup.join(by_target),
            when(is_parent_edge, col("child")).otherwise(col("own_parent")),
            coalesce("parent", "node"),
            ~is_parent_edge | col("parent").isNotNull(),
        )
    return current_edges


def _materialize_edges(
    df: DataFrame, a: Column, b: Column, changed: Column
) -> tuple[DataFrame, bool]:
    """Materialize deduplicated edges, directed from larger to smaller node, and report whether any changed."""
    edges = df.filter(a != b).select(
        greatest(a, b).alias("node"), least(a, b).alias("root"), changed.alias("moved")
    )
    distinct_edges = edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
    materialized, metrics = materialize_with_metrics(
        distinct_edges, moved=count_if("moved")
    )
    return materialized.drop("moved"), bool(metrics["moved"])
