"""Long-only minimum-variance portfolio weights, based on daily returns.

Treating each symbol's centered daily returns as a point, the solution is the minimum-norm point of their convex
hull (Wolfe, 1976). It never needs more symbols than there are days, so a portfolio of any size can be solved on a
bounded candidate set. Spark then checks the remaining symbols against the solution and adds the most promising
ones to the next candidate set, until none could improve it by more than the tolerance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count_if,
    expr,
    min_by,
    row_number,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickfolio.operators.bars import daily_returns
from tickfolio.operators.feeds import concat_tables
from tickfolio.operators.hierarchy import with_root
from tickfolio.plans.calendar import Calendar
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize, materialize_with_metrics
from tickfolio.plans.sizes import repartition_for_fanout

#: A solution has converged once its volatility is within this relative or absolute gap of the optimum.
RELATIVE_GAP, ABSOLUTE_GAP = 1e-3, 1e-7
_SOLUTION_SCHEMA = """weights array<struct<symbol string, weight double>>, point array<double>, volatility double,
          equal_volatility double"""


def minimum_variance_weights(
    roots: DataFrame,
    positions: DataFrame,
    ticks: DataFrame,
    min_days: int = 40,
    max_candidates: int = 500,
) -> DataFrame:
    """Return the minimum-variance `weight` of each eligible symbol held in each tree of `node_roots`.

    A symbol is eligible if it has at least `min_days` returns, not all 0. `volatility` is the portfolio's
    population standard deviation over all days on which any symbol has a return, with missing returns filled
    with 0. `equal_volatility` is the same measure for equal weights. Position quantities are ignored.
    """
    vectors = Lookup(_build_return_vectors(ticks, min_days), "symbol")
    symbols = with_root(
        positions.select("position_id", "node_id", "symbol"), roots
    ).select("root_id", "symbol")
    holdings = materialize(vectors.join(symbols.distinct(), "left_semi"))
    candidates = _shortlist_candidates(
        vectors.join(holdings), "variance", max_candidates
    )
    at_limit = col("tried") >= max_candidates
    solutions, metrics = materialize_with_metrics(
        _solve_portfolios(vectors.join(candidates)), crowded=count_if(at_limit)
    )
    if metrics["crowded"]:
        solutions = concat_tables(
            solutions.where(~at_limit),
            _solve_full_universe(
                solutions.where(at_limit), holdings, vectors.table, max_candidates
            ),
        )
    volatilities = Lookup(
        solutions.select("root_id", "volatility", "equal_volatility"), "root_id"
    )
    weighted = holdings.join(
        solutions.selectExpr("root_id", "inline(weights)"),
        ["root_id", "symbol"],
        "left",
    )
    return volatilities.join(weighted.fillna(0.0, ["weight"]))


def solve_min_norm_point(points: np.ndarray) -> np.ndarray:
    """Return non-negative weights summing to 1 that minimize the norm of the weighted sum of the rows of `points`."""
    active = np.square(points).sum(axis=1).argmin(keepdims=True)
    weights = np.ones(1)
    while True:
        current_point = weights @ points[active]
        norm = np.linalg.norm(current_point)
        dot_products = points @ current_point
        if norm <= ABSOLUTE_GAP / 10 or dot_products.min() >= norm**2 * (
            1 - RELATIVE_GAP / 10
        ):
            break
        new_active, new_weights = _reduce_active_set(
            points, np.append(active, dot_products.argmin()), np.append(weights, 0)
        )
        if not np.linalg.norm(new_weights @ points[new_active]) < norm:
            break
        active, weights = new_active, new_weights
    return np.bincount(active, weights, len(points))


def _reduce_active_set(
    points: np.ndarray, active: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Step towards the affine minimizer of the active set, dropping each point whose weight reaches 0."""
    while True:
        base, *_ = active_points = points[active]
        coefficients = np.linalg.lstsq((active_points[1:] - base).T, -base, rcond=None)[
            0
        ]
        target = np.append(1 - coefficients.sum(), coefficients)
        if (target >= 0).all():
            return active, target
        negative_idx = np.flatnonzero(target < 0)
        step_sizes = weights[negative_idx] / (
            weights[negative_idx] - target[negative_idx]
        )
        weights = np.maximum(weights + step_sizes.min() * (target - weights), 0)
        active, weights = (
            np.delete(values, negative_idx[step_sizes.argmin()])
            for values in (active, weights)
        )


def _build_return_vectors(ticks: DataFrame, min_days: int) -> DataFrame:
    """Build a centered return `vector` per eligible symbol, scaled so its norm is the returns' standard deviation."""
    calendar = Calendar(daily_returns(ticks).drop("previous_date"))
    eligibility = calendar.rows.groupBy("symbol").agg(
        expr(f"count(*) >= {min_days} AND bool_or(ret != 0) AS eligible")
    )
    return (
        calendar.vectors("ret", gap=0.0)
        .join(eligibility.where("eligible"), "symbol")
        .selectExpr(
            "*", "aggregate(ret, 0d, (total, x) -> total + x) / size(ret) AS centre"
        )
        .selectExpr(
            "symbol",
            "if(isnan(centre), NULL, transform(ret, x -> (x - centre) / sqrt(size(ret)))) AS vector",
        )
        # explode() blocks predicate pushdown, which would recompute the vector once per element inside the filter.
        .selectExpr(
            "*",
            "explode(array(aggregate(vector, 0d, (total, x) -> total + x * x))) AS variance",
        )
        .where("variance < double('inf')")
    )


def _shortlist_candidates(df: DataFrame, order: str, max_candidates: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("root_id").orderBy(order, "symbol"))
    return (
        df.select("root_id", "symbol", rank.alias("rank"))
        .where(col("rank") <= max_candidates)
        .drop("rank")
    )


def _solve_full_universe(
    initial: DataFrame, holdings: DataFrame, vectors: DataFrame, max_candidates: int
) -> DataFrame:
    """Optimize over all held symbols for roots whose `initial` solution reached the candidate limit.

    Returns `weights`, `volatility` and `equal_volatility` per root.
    """

    def with_vectors(df: DataFrame) -> DataFrame:
        # Use a sort-merge join: a broadcast would send all vectors through the driver on every join. The join key
        # is not skewed, since each of these roots holds many symbols, each only once.
        return df.join(vectors.hint("merge"), "symbol")

    holdings = materialize(
        Lookup(initial.select("root_id"), "root_id").join(holdings, "left_semi")
    )
    solutions, unconverged = [initial], initial
    while True:
        # The smallest projection of any symbol onto the current solution's direction is a lower bound on volatility.
        projection = "aggregate(zip_with(vector, point, (a, b) -> a * b), 0d, (total, x) -> total + x) / volatility"
        pending = Lookup(unconverged.where(col("volatility") > ABSOLUTE_GAP), "root_id")
        members = with_vectors(pending.join(holdings, "left_semi"))
        projected = pending.join(members, "inner").withColumn(
            "projection", expr(projection)
        )
        improving = projected.where(f"projection < volatility * {1 - RELATIVE_GAP}d")
        candidates = materialize(
            _shortlist_candidates(improving, "projection", max_candidates)
        )
        if candidates.isEmpty():
            break
        active = (
            solutions[-1]
            .join(candidates, "root_id", "left_semi")
            .selectExpr("root_id", "explode(weights.symbol)")
        )
        previous_volatility = solutions[-1].selectExpr(
            "root_id", "volatility AS before"
        )
        solutions.append(
            materialize(
                _solve_portfolios(with_vectors(candidates.union(active).distinct()))
            )
        )
        unconverged = (
            solutions[-1]
            .join(previous_volatility, "root_id")
            .where("volatility < before")
        )
    equal_weight_vol = (
        with_vectors(holdings)
        .selectExpr("root_id", "posexplode(vector) AS (place, move)")
        .groupBy("root_id", "place")
        .agg(avg("move").alias("move"))
        .groupBy("root_id")
        .agg(expr("sqrt(sum(move * move)) AS equal_volatility"))
    )
    best = min_by(struct("weights", "volatility"), "volatility").alias("best")
    return materialize(
        concat_tables(*solutions)
        .groupBy("root_id")
        .agg(best)
        .select("root_id", "best.*")
        .join(equal_weight_vol, "root_id")
    )


def _solve_portfolios(candidates: DataFrame) -> DataFrame:
    """Solve each root's portfolio, returning its candidate count (`tried`) and the `_SOLUTION_SCHEMA` fields."""
    solution_type = to_arrow_type(StructType.fromDDL(_SOLUTION_SCHEMA))

    def solve_portfolio(members: pa.StructArray) -> dict:
        matrix = members.field("vector").flatten().to_numpy().reshape(len(members), -1)
        weights = solve_min_norm_point(matrix)
        active = [
            pair
            for pair in zip(members.field("symbol").to_pylist(), weights)
            if pair[1] > 0
        ]
        point = weights @ matrix
        equal_weight_vol = np.linalg.norm(matrix.mean(axis=0))
        return {
            "weights": active,
            "point": point,
            "volatility": np.linalg.norm(point),
            "equal_volatility": equal_weight_vol,
        }

    def solve_batch(batch):
        return pa.array(
            [solve_portfolio(members.values.sort(by="symbol")) for members in batch],
            solution_type,
        )

    members = collect_list(struct("symbol", "vector")).alias("members")
    grouped = (
        repartition_for_fanout(candidates, "root_id").groupBy("root_id").agg(members)
    )
    solution = arrow_udf(solve_batch, _SOLUTION_SCHEMA)("members").alias("mix")
    solved = grouped.select("root_id", size("members").alias("tried"), solution)
    return solved.select("root_id", "tried", "mix.*")
