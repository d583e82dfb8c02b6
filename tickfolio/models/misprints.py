"""Bad tick detection: predict which ticks will be corrected, based on past corrections."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    log,
    sqrt,
    xxhash64,
)

from tickfolio.functions.times import trade_date
from tickfolio.operators.ticks import positive_ticks
from tickfolio.plans.calendar import Calendar
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize
from tickfolio.plans.series import Series

_TYPICAL_MOVE_TICKS = 10
# One basis point. Smaller price moves are considered noise.
_NOISE_FLOOR = 1e-4
# Pseudo-count of corrections added per venue, smoothing low-volume venues towards the overall correction rate.
_PRIOR_CORRECTIONS = 5
_GRID = 20


def tick_features(ticks: DataFrame) -> DataFrame:
    """Compute log-price features for each positive-price tick from its neighbouring ticks.

    `spike` is the distance outside the range of the previous and next prices, `jump` is the distance from the
    previous price, and `usual` is the typical magnitude of the symbol's recent returns.
    """
    series = Series(positive_ticks(ticks), lookback=_TYPICAL_MOVE_TICKS + 2)
    log_price = log("price")
    price_diffs = series.rows().withColumns(
        {
            "rise": log_price - lag(log_price).over(series.window),
            "fall": log_price - lead(log_price).over(series.window),
            "reported": series.owns_next_row,
        }
    )
    typical_move = avg(sqrt(F.abs("rise"))).over(
        series.window.rowsBetween(-_TYPICAL_MOVE_TICKS, -1)
    )
    return (
        price_diffs.withColumn("usual", typical_move)
        .filter("reported")
        .select(
            "seq",
            "symbol",
            trade_date(),
            xxhash64("venue").alias("venue_key"),
            expr("if(rise * fall > 0, least(abs(rise), abs(fall)), 0d) AS spike"),
            expr("coalesce(abs(rise), abs(fall), 0d) AS jump"),
            expr("coalesce(usual * usual, abs(fall), 0d) AS usual"),
        )
    )


def bad_tick_scores(
    ticks: DataFrame, corrections: DataFrame, held_out_percent: int = 25
) -> DataFrame:
    """Return the correction probability (`score`) and label (`corrected`) for ticks on the most recent dates.

    A logistic regression is trained only on the earlier dates, using `tick_features` and each venue's correction
    rate over that training period.
    """
    labels = Lookup(
        corrections.selectExpr("seq", "true AS corrected").distinct(), "seq"
    )
    calendar = Calendar(labels.join(tick_features(ticks)).fillna(False))
    held_out_days = len(calendar) * held_out_percent // 100
    indexed_ticks = calendar.dates.join(calendar.rows)
    is_held_out = col("place") >= len(calendar) - held_out_days

    count_exprs = count("*").alias("seen"), count_if("corrected").alias("hits")
    venue_counts = (
        indexed_ticks.filter(~is_held_out).groupBy("venue_key").agg(*count_exprs)
    )
    venues = Lookup(venue_counts, "venue_key", seen=F.sum("seen"), hits=F.sum("hits"))
    base_rate = (
        venues.figures["hits"] / venues.figures["seen"]
        if venues.figures["seen"]
        else 0.0
    )
    examples = venues.join(indexed_ticks)
    if 0 < base_rate < 1:
        score = _fit_score_expression(examples.filter(~is_held_out), base_rate)
    else:
        # Training requires examples of both classes, so fall back to a heuristic based on spike size.
        score = expr(f"spike / (spike + 10 * (usual + {_NOISE_FLOOR}d))")
    return examples.filter(is_held_out).select(
        "seq", "symbol", "corrected", score.alias("score")
    )


def _fit_score_expression(examples: DataFrame, base_rate: float) -> Column:
    features = [
        f"log1p(spike / (usual + {_NOISE_FLOOR}d))",
        f"log1p(jump / (usual + {_NOISE_FLOOR}d))",
        f"tanh(spike / {300 * _NOISE_FLOOR}d)",
        f"coalesce(ln((hits + {_PRIOR_CORRECTIONS}) / (seen * {base_rate:.17e} + {_PRIOR_CORRECTIONS})), 0d)",
    ]
    # Quantize features to a fine grid so that any number of ticks reduces to a bounded set of weighted training rows.
    cell = expr(
        f"array({', '.join(f'rint({feature} * {_GRID}) / {_GRID}' for feature in features)}) AS cell"
    )
    cell_counts = materialize(
        examples.groupBy(cell, expr("double(corrected) AS label")).count()
    )
    regression = LogisticRegression(
        weightCol="count", regParam=base_rate / 10, maxIter=15, tol=1e-4
    )
    model = regression.fit(cell_counts.withColumn("features", array_to_vector("cell")))
    terms = (
        f"{weight:.17e} * {feature}"
        for weight, feature in zip(model.coefficients, features)
    )
    return expr(f"1 / (1 + exp(-({model.intercept:.17e} + {' + '.join(terms)})))")
