"""Common factors of daily returns, estimated by principal component analysis."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfolio.models.vectors import ReturnVectors, unit_return_vectors

# Extra directions beyond the requested factors. They keep closely spaced eigenvalues from slowing convergence.
_OVERSAMPLING_DIRECTIONS = 24
_RESIDUAL_TOLERANCE = 1e-10
_SCHEMA = "factor int, place int, score double, explained_share double"


def return_factors(
    ticks: DataFrame, num_factors: int = 3, min_days: int = 40
) -> DataFrame:
    """Return each leading factor's `score` per date and its explained variance ratio.

    Signs are normalized so that each factor's largest-magnitude score is positive. The result is empty if there
    are fewer symbols or dates than factors.
    """
    vectors = unit_return_vectors(ticks, min_days)
    num_dates, factor_data = len(vectors.calendar), []
    if min(vectors.count, num_dates) >= num_factors:
        variance_ratios, scores = _compute_principal_components(vectors, num_factors)
        scores = (
            scores
            * np.sign(scores[np.arange(num_factors), np.abs(scores).argmax(axis=1)])[
                :, None
            ]
        )
        factor_idx, date_idx = np.indices(scores.shape).reshape(2, -1)
        factor_data = pa.table(
            {
                "factor": factor_idx + 1,
                "place": date_idx,
                "score": scores.ravel(),
                "explained_share": variance_ratios[factor_idx],
            }
        )
    scores_df = vectors.calendar.dated(
        ticks.sparkSession.createDataFrame(factor_data, _SCHEMA)
    )
    return scores_df.select("factor", "trade_date", "score", "explained_share")


def _compute_principal_components(
    vectors: ReturnVectors, num_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading eigenvalues and eigenvectors with unpreconditioned LOBPCG (Knyazev, 2001).

    The date-by-date covariance matrix is never materialized. Each pass over the symbols multiplies it by a few
    basis vectors, so a task only holds a few values per date.
    """
    num_dates = len(vectors.calendar)
    block_size = min(num_factors + _OVERSAMPLING_DIRECTIONS, num_dates)
    subspace = previous = np.random.default_rng(0).standard_normal(
        (num_dates, block_size)
    )
    while True:
        basis = np.linalg.qr(subspace)[0]
        cov_product = _multiply_by_covariance(vectors, basis)
        eigenvalues, rotation = np.linalg.eigh(basis.T @ cov_product)
        eigenvalues = eigenvalues[::-1][:block_size]
        rotation = rotation[:, ::-1][:, :block_size]
        eigenvectors = basis @ rotation
        residuals = cov_product @ rotation - eigenvectors * eigenvalues
        if (
            np.linalg.norm(residuals[:, :num_factors], axis=0).max()
            < _RESIDUAL_TOLERANCE
        ):
            return eigenvalues[:num_factors], eigenvectors.T[:num_factors]
        subspace = np.hstack([eigenvectors, residuals, previous])
        previous = eigenvectors


def _multiply_by_covariance(vectors: ReturnVectors, basis: np.ndarray) -> np.ndarray:
    def compute_partial_products(batches):
        total = np.zeros(basis.shape)
        for batch in batches:
            block = batch["vector"].flatten().to_numpy().reshape(-1, len(basis))
            total += block.T @ (block @ basis)
        yield pa.record_batch({"cell": np.arange(total.size), "product": total.ravel()})

    partial_products = vectors.rows.select("vector").mapInArrow(
        compute_partial_products, "cell long, product double"
    )
    cells = (
        partial_products.groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")
    )
    return cells["product"].to_numpy().reshape(basis.shape) / vectors.count
