"""Jobs that fit models to tick data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfolio.jobs.series import symbol_risk
from tickfolio.models import (
    clusters,
    factors,
    forecast,
    garch,
    min_variance,
    misprints,
    neighbours,
    regimes,
)
from tickfolio.operators.hierarchy import node_roots
from tickfolio.sources.tables import read_table


def correlated_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five nearest neighbours by daily return correlation."""
    return neighbours.correlated_symbols(read_table(spark, data_dir, "ticks"))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three common factors that explain the most variance in daily returns."""
    return factors.return_factors(read_table(spark, data_dir, "ticks"))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model to each symbol's daily returns and forecast next-day volatility."""
    return garch.garch_volatility(read_table(spark, data_dir, "ticks"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each symbol's history into low- and high-volatility regimes."""
    return regimes.volatility_regimes(read_table(spark, data_dir, "ticks"))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and realized volatility over the next 20 ticks for held-out blocks."""
    return forecast.volatility_forecast(read_table(spark, data_dir, "ticks"))


def symbol_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five risk classes by volatility and drawdown."""
    return clusters.risk_clusters(symbol_risk(spark, data_dir))


def minimum_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-only symbol weights that minimize each top-level portfolio's daily volatility."""
    nodes, positions, ticks = (
        read_table(spark, data_dir, name)
        for name in ("portfolio_nodes", "positions", "ticks")
    )
    return min_variance.minimum_variance_weights(
        node_roots(nodes.select("node_id", "parent_id")), positions, ticks
    )


def bad_tick_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each recent tick's likelihood of correction with a model trained on historical corrections."""
    corrections = read_table(spark, data_dir, "tick_corrections")
    return misprints.bad_tick_scores(read_table(spark, data_dir, "ticks"), corrections)
