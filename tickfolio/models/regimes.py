"""Volatility regime detection with a two-state hidden Markov model of daily returns (Hamilton, 1989)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    lag,
    pandas_udf,
    size,
)

from tickfolio.models.vectors import return_series
from tickfolio.operators.feeds import concat_tables
from tickfolio.operators.ticks import priced_ticks
from tickfolio.plans.scratch import materialize

_EM_ITERATIONS = 40
# Pseudo-counts added to the observed transition counts to discourage rapid regime switching.
_PRIOR_TRANSITION_COUNTS = np.array([[9.5, 0.5], [0.5, 9.5]])
# Relative to the symbol's mean squared return. Keeps a run of unchanged prices from collapsing a state's variance.
_MIN_VARIANCE = 1e-4


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the forward-backward algorithm on (day, symbol, state) arrays.

    Returns the state posteriors, expected transition counts and log-likelihoods.
    """
    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    scale = np.empty(emissions.shape[:2] + (1,))
    state_prior = np.full(emissions.shape[1:], 0.5)
    for day, emission in enumerate(emissions):
        scale[day] = (state_prior * emission).sum(axis=1, keepdims=True)
        forward[day] = state_prior * emission / scale[day]
        state_prior = np.einsum("si,sij->sj", forward[day], transitions)
    for day in range(len(emissions) - 1, 0, -1):
        backward[day - 1] = np.einsum(
            "sij,sj->si", transitions, emissions[day] * backward[day] / scale[day]
        )
    weighted_backward = (emissions * backward / scale * mask)[1:]
    counts = transitions * np.einsum("dsi,dsj->sij", forward[:-1], weighted_backward)
    return forward * backward * mask, counts, np.log(scale).sum(axis=(0, 2))


def _fit_turbulence_probabilities(series: pd.Series) -> pd.Series:
    """Fit each return series in the batch by EM and return its daily probabilities of the turbulent state."""
    lengths = series.map(len).to_numpy()
    mask = (np.arange(lengths.max())[:, None] < lengths)[:, :, None]
    sq_returns = np.zeros(mask.shape)
    for symbol_idx, returns in enumerate(series):
        sq_returns[: len(returns), symbol_idx, 0] = returns**2 / (
            np.mean(returns**2) or 1.0
        )

    variances = np.tile([0.3, 3.0], (len(series), 1))
    counts = np.zeros((len(series), 2, 2))
    for _ in range(_EM_ITERATIONS):
        transitions = (counts + _PRIOR_TRANSITION_COUNTS) / (
            counts + _PRIOR_TRANSITION_COUNTS
        ).sum(axis=2, keepdims=True)
        emissions = np.where(
            mask,
            np.exp(-0.5 * sq_returns / variances) / np.sqrt(variances) + 1e-300,
            1.0,
        )
        posteriors, counts, log_likelihood = _forward_backward(
            emissions, transitions, mask
        )
        variances = np.maximum(
            (posteriors * sq_returns).sum(axis=0) / (posteriors.sum(axis=0) + 1e-12),
            _MIN_VARIANCE,
        )

    # The one-state log-likelihood is -n/2 in these units. Two states must beat it by the BIC penalty for 3 parameters.
    has_two_regimes = (
        log_likelihood + lengths / 2 > 1.5 * np.log(lengths)
    ) & sq_returns.any(axis=(0, 2))
    turbulent_probs = (
        posteriors[:, np.arange(len(series)), variances.argmax(axis=1)]
        * has_two_regimes
    )
    return pd.Series(
        [
            turbulent_probs[:length, symbol_idx]
            for symbol_idx, length in enumerate(lengths)
        ]
    )


def volatility_regimes(ticks: DataFrame, min_days: int = 20) -> DataFrame:
    """Segment each symbol's history into alternating 'calm' and 'turbulent' periods, with dates and volatility.

    Every symbol with a priced tick has at least one period. A symbol with at least `min_days` daily returns gets
    its own model, and has a single calm period if BIC favours one state. A shorter history yields a single calm
    period with `fitted` set to false. `day_count` is the number of daily returns in the period, `volatility` is
    their root mean square, and `confidence` is the mean posterior probability of the assigned regime.
    """
    date_window = Window.partitionBy("symbol").orderBy("dates")
    regime_changed = col("regime") != lag("regime").over(date_window)
    periods = materialize(
        return_series(ticks, min_days=1)
        .withColumn(
            "turbulence",
            pandas_udf(_fit_turbulence_probabilities, "array<double>")("returns"),
        )
        .withColumn("fitted", size("returns") >= min_days)
        .selectExpr(
            "symbol", "fitted", "inline(arrays_zip(dates, returns, turbulence))"
        )
        .withColumn(
            "regime", expr("if(fitted AND turbulence > 0.5, 'turbulent', 'calm')")
        )
        .withColumn("switches", regime_changed)
        .withColumn("period_no", count_if("switches").over(date_window) + 1)
        .groupBy("symbol", "period_no", "regime")
        .agg(
            F.min("dates").alias("first_date"),
            F.max("dates").alias("last_date"),
            count("*").alias("day_count"),
            expr("sqrt(avg(returns * returns)) AS volatility"),
            expr(
                "avg(least(greatest(turbulence, 1 - turbulence), 1)) FILTER (WHERE fitted) AS confidence"
            ),
            bool_and("fitted").alias("fitted"),
        )
    )
    without_returns = (
        priced_ticks(ticks)
        .groupBy("symbol")
        .agg(
            F.min("ts").cast("date").alias("first_date"),
            F.max("ts").cast("date").alias("last_date"),
        )
        .join(periods, "symbol", "left_anti")
        .selectExpr(
            "*",
            "1L AS period_no",
            "'calm' AS regime",
            "0L AS day_count",
            "false AS fitted",
        )
    )
    return concat_tables(periods, without_returns)
