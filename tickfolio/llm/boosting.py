"""Gradient-boosted trees for binary classification, trained and scored using only Spark SQL.

Features are binned to small integers, so training rows aggregate into weighted feature vectors. Each tree level
takes one aggregation of gradients by node, feature and bin. Only that histogram is collected to the driver, and its
size does not depend on the data. The trained model is a sum of CASE expressions.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, floor, greatest, least, lit

from tickfolio.plans.scratch import materialize_with_metrics

BINS = 64
_CELLS_PER_TASK = 200_000
# Gradients are summed as integer multiples of this value, so splits do not depend on summation order.
_RESOLUTION = 2.0**-20


def bin_feature(value: Column, bins_per_unit: float = 1) -> Column:
    """Map a feature to one of `BINS` fixed-width bins from 0. Out-of-range values are clamped, and NULL maps to 0."""
    return least(greatest(floor(value * bins_per_unit), lit(0)), lit(BINS - 1)).cast(
        "int"
    )


@dataclass
class Tree:
    """A binary decision tree rooted at node 1.

    A split (feature, threshold) at node n routes values <= threshold to node 2n and the rest to node 2n + 1.
    """

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, features: str, leaf_numbers: bool = False, node: int = 1) -> str:
        """Build a SQL expression mapping the `features` array to its leaf value, or node number if `leaf_numbers`."""
        if node not in self.splits:
            return str(node) if leaf_numbers else f"{self.values[node]!r}D"
        feature, threshold = self.splits[node]
        left_sql, right_sql = (
            self.sql(features, leaf_numbers, child)
            for child in (2 * node, 2 * node + 1)
        )
        return f"CASE WHEN {features}[{feature}] <= {threshold} THEN {left_sql} ELSE {right_sql} END"


@dataclass
class BoostedTrees:
    """A tree ensemble that predicts log-odds as a prior plus one leaf value per tree."""

    prior: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self, features: str) -> Column:
        """Return the positive-class probability, given a SQL expression for an array of `bin_feature` values."""
        log_odds = " + ".join(
            [f"{self.prior!r}D", *(tree.sql(features) for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


def train_boosted_trees(
    examples: DataFrame,
    trees: int = 12,
    depth: int = 3,
    learning_rate: float = 0.5,
    l2_penalty: float = 1.0,
    min_gain: float = 2.0,
) -> BoostedTrees:
    """Fit a model to all rows of `examples` using Newton steps on the logistic loss.

    Expects `features` (an array of `bin_feature` values) and `label`. Rows with a NULL label are skipped, and
    training stops early once no split reaches `min_gain`. With no examples, the model predicts 0.5.
    """
    count_aggs = count("*").alias("rows"), count_if("label").alias("yes")
    grouped = examples.filter("label IS NOT NULL").groupBy("features").agg(*count_aggs)
    grouped, metrics = materialize_with_metrics(
        grouped, cells=count("*"), total=F.sum("rows"), yes=F.sum("yes")
    )
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    grouped = grouped.coalesce(
        max(parallelism, math.ceil(metrics["cells"] / _CELLS_PER_TASK))
    )
    num_rows = metrics["total"] or 0
    num_positives = metrics["yes"] or 0

    model = BoostedTrees(math.log((num_positives + 1) / (num_rows - num_positives + 1)))
    for _ in range(trees):
        tree = Tree()
        for _ in range(depth):
            if not _grow_tree(
                tree,
                _build_histogram(grouped, model, tree),
                learning_rate,
                l2_penalty,
                min_gain,
            ):
                break
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _build_histogram(
    grouped_examples: DataFrame, model: BoostedTrees, tree: Tree
) -> list[Row]:
    """Sum the loss gradient (`slope`) and Hessian (`curvature`), grouped and sorted by leaf, feature and bin."""
    leaf = expr(tree.sql("features", leaf_numbers=True))
    scored = grouped_examples.withColumns(
        {"p": model.probability("features"), "leaf": leaf}
    )
    gradients = scored.selectExpr(
        "leaf",
        "features",
        f"CAST(rint((rows * p - yes) / {_RESOLUTION!r}D) AS long) AS slope",
        f"CAST(rint(rows * p * (1 - p) / {_RESOLUTION!r}D) AS long) AS curvature",
    ).selectExpr(
        "leaf", "slope", "curvature", "posexplode(features) AS (feature, value)"
    )
    sums = ((F.sum(name) * _RESOLUTION).alias(name) for name in ("slope", "curvature"))
    return sorted(gradients.groupBy("leaf", "feature", "value").agg(*sums).collect())


def _grow_tree(
    tree: Tree,
    histogram: Sequence[Row],
    learning_rate: float,
    l2_penalty: float,
    min_gain: float,
) -> bool:
    """Split every leaf whose best gain reaches `min_gain`, and return whether any leaf was split."""
    initial_split_count = len(tree.splits)
    for leaf, rows in itertools.groupby(histogram, lambda row: row.leaf):
        best_split = max(
            _candidate_splits(list(rows), l2_penalty),
            key=lambda split: split[0],
            default=None,
        )
        if best_split and best_split[0] >= min_gain:
            _, tree.splits[leaf], newton_steps = best_split
            tree.values |= {
                2 * leaf + side: learning_rate * step
                for side, step in enumerate(newton_steps)
            }
    return len(tree.splits) > initial_split_count


def _candidate_splits(
    rows: Sequence[Row], l2_penalty: float
) -> Iterator[tuple[float, tuple[int, int], list[float]]]:
    """Yield the gain, (feature, threshold) and per-child Newton steps for every possible split of one leaf."""
    for feature, group in itertools.groupby(rows, lambda row: row.feature):
        bins = list(group)
        gradient = sum(row.slope for row in bins)
        hessian = sum(row.curvature for row in bins)
        left_gradient = left_hessian = 0.0
        for row, next_row in itertools.pairwise(bins):
            left_gradient = left_gradient + row.slope
            left_hessian = left_hessian + row.curvature
            child_stats = (left_gradient, left_hessian), (
                gradient - left_gradient,
                hessian - left_hessian,
            )
            gain = sum(
                g * g / (h + l2_penalty) for g, h in child_stats
            ) - gradient * gradient / (hessian + l2_penalty)
            threshold = (row.value + next_row.value - 1) // 2
            yield gain / 2, (feature, threshold), [
                -g / (h + l2_penalty) for g, h in child_stats
            ]
