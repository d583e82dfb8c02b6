"""Risk clusters: k-means over each symbol's volatility and drawdown.

MLlib's initialization depends on how the input is partitioned, so cluster assignments could change between runs.
This implementation samples deterministically from a hash of the symbol, and each iteration is a single
aggregation over all symbols that updates several independently initialized runs at once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, log, min_by, struct, xxhash64

from tickfolio.plans.scratch import materialize_with_metrics

_NUM_INITIALIZATIONS = 10
# Every run gets this many iterations. Only the lowest-cost run then continues to convergence.
_TRIAL_ITERATIONS = 4
# In standard deviations. Centroids that move less than this have converged.
_CONVERGENCE_TOLERANCE = 2e-3

Centroids = list[tuple[float, float]]


def risk_clusters(risk: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Assign a `cluster` to each symbol of `symbol_risk` with positive volatility.

    The features are log volatility and drawdown (floored at -1), both standardized. Clusters are numbered in
    ascending order of volatility, and all are used unless there are fewer distinct points than clusters.
    """
    points, feature_stats = materialize_with_metrics(
        risk.filter("volatility > 0 AND drawdown IS NOT NULL").selectExpr(
            "symbol",
            "volatility",
            "drawdown",
            "ln(volatility) AS x",
            "greatest(drawdown, -1d) AS y",
        ),
        x=expr("struct(avg(x), stddev_pop(x))"),
        y=expr("struct(avg(y), stddev_pop(y))"),
    )
    points = points.withColumns(
        {
            name: (col(name) - mean) / std if std else lit(0.0)
            for name, (mean, std) in feature_stats.items()
        }
    )
    runs = _init_centroids(points, num_clusters)
    centroids = _run_kmeans(points, runs) if runs else [(0.0, 0.0)]
    return _assign_clusters(points, [sorted(centroids)]).select(
        "symbol", "volatility", "drawdown", "cluster"
    )


def _assign_clusters(points: DataFrame, runs: Sequence[Centroids]) -> DataFrame:
    """Return one row per point and run (`attempt`), with the nearest `cluster` and its squared distance (`gap`)."""
    centroids_sql = ", ".join(
        f"{value:.17e}"
        for centroids in runs
        for centroid in centroids
        for value in centroid
    )
    stride = 2 * len(runs[0])
    distances_sql = ", ".join(
        f"pow(x - centres[attempt * {stride} + {offset}], 2) + pow(y - centres[attempt * {stride} + {offset + 1}], 2)"
        for offset in range(0, stride, 2)
    )
    return (
        points.selectExpr(
            "*",
            f"explode(sequence(0, {len(runs) - 1})) AS attempt",
            f"array({centroids_sql}) AS centres",
        )
        .selectExpr("*", f"array({distances_sql}) AS gaps")
        .selectExpr(
            "*",
            "array_min(gaps) AS gap",
            "int(array_position(gaps, array_min(gaps))) - 1 AS cluster",
        )
    )


def _init_centroids(points: DataFrame, num_clusters: int) -> list[Centroids]:
    """Initialize each run's centroids with k-means++ (Arthur and Vassilvitskii, 2007).

    Each new centroid is sampled with probability proportional to its squared distance (`gap`): every point gets
    an exponentially distributed key with that rate, and the point with the smallest key is selected.
    """
    runs: list[Centroids] = []
    candidates = points.selectExpr(
        "*", f"explode(sequence(0, {_NUM_INITIALIZATIONS - 1})) AS attempt", "1d AS gap"
    )
    for cluster_idx in range(num_clusters):
        key = -log(
            xxhash64("symbol", "attempt", lit(cluster_idx)) / 2.0**64 + 0.5
        ) / col("gap")
        sampled = sorted(
            candidates.filter("gap > 0")
            .groupBy("attempt")
            .agg(min_by(struct("x", "y"), key))
            .collect()
        )
        if not sampled:
            break
        runs = [
            [*(runs[run_idx] if cluster_idx else []), tuple(point)]
            for run_idx, point in sampled
        ]
        candidates = _assign_clusters(points, runs)
    return runs


def _run_kmeans(points: DataFrame, runs: list[Centroids]) -> Centroids:
    """Run Lloyd's algorithm until no cluster is empty and the centroids converge.

    Each iteration lowers the cost, so the loop terminates.
    """
    iteration = 0
    while True:
        cluster_stats = (
            _assign_clusters(points, runs)
            .groupBy("attempt", "cluster")
            .agg(avg("x").alias("x"), avg("y").alias("y"), F.sum("gap").alias("cost"))
            .collect()
        )
        run_stats = [
            [row for row in cluster_stats if row.attempt == run_idx]
            for run_idx in range(len(runs))
        ]
        if (iteration := iteration + 1) >= _TRIAL_ITERATIONS:
            best_idx = min(
                range(len(runs)),
                key=lambda run_idx: round(
                    sum(row.cost for row in run_stats[run_idx]), 6
                ),
            )
            runs, run_stats = [runs[best_idx]], [run_stats[best_idx]]
            shifts = [
                math.dist(runs[0][row.cluster], (row.x, row.y)) for row in run_stats[0]
            ]
            if len(shifts) == len(runs[0]) and max(shifts) < _CONVERGENCE_TOLERANCE:
                return runs[0]
        runs = [
            _update_centroids(points, centroids, stats)
            for centroids, stats in zip(runs, run_stats)
        ]


def _update_centroids(
    points: DataFrame, centroids: Centroids, cluster_stats: Sequence[Row]
) -> Centroids:
    """Move centroids to their cluster means, or reseed each empty cluster at the point farthest from all centroids."""
    means = [(round(row.x, 12), round(row.y, 12)) for row in sorted(cluster_stats)]
    if len(means) == len(centroids):
        return means
    new_centroids = [centroids[row.cluster] for row in sorted(cluster_stats)]
    while len(new_centroids) < len(centroids):
        new_centroids.append(
            _assign_clusters(points, [new_centroids])
            .agg(F.max(struct("gap", "x", "y")))
            .first()[0][1:]
        )
    return new_centroids
