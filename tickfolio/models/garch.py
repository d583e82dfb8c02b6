"""GARCH(1,1) volatility (Bollerslev, 1986), fitted to each symbol's daily returns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, size

from tickfolio.models.vectors import return_series

MAX_PERSISTENCE = 0.999
_FIELDS = ["long_run_variance", "alpha", "beta", "log_likelihood", "next_volatility"]
# (step size, radius in steps) per grid. The first covers the feasible region; the rest refine the best point.
_GRIDS = [(0.05, 20), (0.01, 5), (0.001, 10)]


def _fit(returns: np.ndarray) -> tuple[float, ...]:
    """Maximize the Gaussian likelihood with a coarse-to-fine grid search, vectorized over each grid."""
    sq_returns = returns**2
    long_run_var, best_alpha, best_beta = sq_returns.mean(), 0.0, 0.0
    for step, radius in _GRIDS:
        offsets = step * np.arange(-radius, radius + 1)
        alpha, beta = (
            axis.ravel().round(6)
            for axis in np.meshgrid(best_alpha + offsets, best_beta + offsets)
        )
        feasible = (alpha >= 0) & (beta >= 0) & (alpha + beta <= MAX_PERSISTENCE)
        # When alpha is 0 the variance is constant, so beta is not identifiable.
        feasible &= (alpha > 0) | (beta == 0)
        alpha, beta = alpha[feasible], beta[feasible]
        variances = np.vstack(
            [
                np.full(len(alpha), long_run_var),
                long_run_var * (1 - alpha - beta) + np.outer(sq_returns, alpha),
            ]
        )
        for current_var, next_var in zip(variances, variances[1:]):
            next_var += beta * current_var
        log_likelihood = -0.5 * (
            np.log(variances[:-1]) + sq_returns[:, None] / variances[:-1]
        ).sum(axis=0)
        best_idx = log_likelihood.argmax()
        best_alpha, best_beta = alpha[best_idx], beta[best_idx]
    return (
        long_run_var,
        best_alpha,
        best_beta,
        log_likelihood[best_idx],
        np.sqrt(variances[-1, best_idx]),
    )


def garch_volatility(ticks: DataFrame, min_days: int = 60) -> DataFrame:
    """Estimate `alpha`, `beta` and next-day volatility for each symbol with at least one nonzero return.

    The variance `h` starts at, and reverts to, the mean squared return `v`; after a return `r` it becomes
    `v (1 - alpha - beta) + alpha r^2 + beta h`. Fitting this recursion is the only step that runs in NumPy.
    """

    def fit_batch(batch):
        return pd.DataFrame([_fit(returns) for returns in batch], columns=_FIELDS)

    fit_udf = pandas_udf(fit_batch, ", ".join(f"{name} double" for name in _FIELDS))
    return (
        return_series(ticks, min_days)
        .where("exists(returns, ret -> ret != 0)")
        .select(
            "symbol",
            size("returns").cast("long").alias("return_count"),
            fit_udf("returns").alias("fit"),
        )
        .select("symbol", "return_count", "fit.*")
    )
