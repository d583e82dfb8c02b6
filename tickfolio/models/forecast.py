"""Volatility forecasts for each symbol's next block of ticks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    lag,
    lit,
    log,
    stddev_pop,
    when,
)

from tickfolio.functions.numbers import finite_or_null
from tickfolio.operators.rolling import DEFAULT_WINDOW, with_return
from tickfolio.operators.ticks import positive_ticks
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.moments import validate_window
from tickfolio.plans.scratch import materialize, materialize_with_metrics
from tickfolio.plans.series import Series

_LOOKBACK_BLOCKS = 12
# Shrinks the weights towards 0, and so the forecast towards the long-run mean. More training data weakens the effect.
_RIDGE_PENALTY = 5.0


def build_return_blocks(
    ticks: DataFrame, block_size: int = DEFAULT_WINDOW
) -> DataFrame:
    """Aggregate each symbol's returns into complete blocks of `block_size`, with a 1-based `block_no`.

    `actual` is the block's population standard deviation. `typical` is the mean square root of its absolute
    returns, a volatility measure that is robust to a single bad tick.
    """
    series = Series(
        positive_ticks(ticks.select("symbol", "ts", "seq", "price")), lookback=1
    )
    return (
        series.own_rows(with_return(series.numbered_rows(), series))
        .filter("row_no > 1")
        .groupBy(
            "symbol",
            expr(f"(row_no - 2) div {validate_window(block_size)} + 1 AS block_no"),
        )
        .agg(
            count("*").alias("n"),
            stddev_pop("ret").alias("actual"),
            expr("avg(sqrt(abs(ret))) AS typical"),
        )
        .filter(col("n") == block_size)
        .drop("n")
    )


def volatility_forecast(
    ticks: DataFrame, block_size: int = DEFAULT_WINDOW, held_out_percent: int = 20
) -> DataFrame:
    """Return `forecast` and `actual` volatility for each symbol's last blocks, training on the earlier ones.

    A single ridge regression, pooled across symbols, predicts the deviation of log volatility from its long-run
    mean using lagged volatility over short, medium and long horizons (based on Corsi, 2009). If a symbol's price
    has recently been flat, the forecast falls back to the previous block's volatility.
    """
    blocks = materialize(build_return_blocks(ticks, block_size))
    series = Series(blocks, order=("block_no",), lookback=_LOOKBACK_BLOCKS)
    features = {
        "last_actual": log(lag("actual").over(series.window)),
        "long_actual": avg(log("actual")).over(
            series.window.rowsBetween(-_LOOKBACK_BLOCKS, -1)
        ),
        **{
            f"typical_{span}": log(
                avg("typical").over(series.window.rowsBetween(-span, -1))
            )
            for span in (1, 3, _LOOKBACK_BLOCKS)
        },
    }
    features_df = series.rows().withColumns(
        {name: finite_or_null(value) for name, value in features.items()}
    )
    train_cutoff = expr(
        f"max(block_no) - (max(block_no) * {held_out_percent}) div 100 AS last_fitted"
    )
    is_training = expr(
        f"block_no <= last_fitted AND target + {' + '.join(features)} IS NOT NULL"
    )
    regressors = [
        "1d",
        *(f"({name} - long_actual)" for name in features if name != "long_actual"),
    ]
    products = (
        expr(f"{a} * {b}")
        for a in regressors
        for b in (*regressors, "(target - long_actual)")
    )
    examples, metrics = materialize_with_metrics(
        Lookup(blocks.groupBy("symbol").agg(train_cutoff), "symbol")
        .join(series.own_rows(features_df))
        .withColumn("target", finite_or_null(log("actual")))
        .withColumn("fitted", is_training),
        sums=array(
            *(
                coalesce(F.sum(when(col("fitted"), product)), lit(0.0))
                for product in products
            )
        ),
    )

    sums = np.reshape(metrics["sums"], (len(regressors), -1))
    weights = np.linalg.solve(
        sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(regressors)), sums[:, -1]
    )
    predicted = sum(
        (expr(name) * float(weight) for name, weight in zip(regressors, weights)),
        col("long_actual"),
    )
    forecast = coalesce(finite_or_null(exp(predicted)), exp("last_actual"), lit(0.0))
    return examples.filter("block_no > last_fitted").select(
        "symbol", "block_no", "actual", forecast.alias("forecast")
    )
