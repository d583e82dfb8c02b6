"""Valuation, rollup, exposure and history jobs for the in-house portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfolio.functions.numbers import finite_or_null
from tickfolio.jobs.series import latest_price, max_drawdown, symbol_risk
from tickfolio.operators import (
    exposure,
    hierarchy,
    history,
    overlap,
    rollup,
    snapshot,
    valuation,
)
from tickfolio.operators.rolling import DEFAULT_WINDOW
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize, create_scratch_dir
from tickfolio.sources.flat_csv import write_csv
from tickfolio.sources.snapshot_json import write_snapshot_parts
from tickfolio.sources.tables import read_table


def _nodes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "portfolio_nodes").select(
        "node_id", "parent_id", *columns
    )


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "positions").drop("price")


def _build_snapshot_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = hierarchy.truncated_paths(
        rollup.fill_default_names(_nodes(spark, data_dir, "name"))
    )
    return snapshot.snapshot_parts(paths, position_metrics(spark, data_dir))


def position_price_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each position to the timestamp and price of its symbol's latest tick."""
    joined = valuation.join_market_data(
        _positions(spark, data_dir), latest_price(spark, data_dir)
    )
    return joined.select("position_id", "node_id", "symbol", "last_ts", "last_price")


def market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's market value at its symbol's latest price."""
    valued_positions = valuation.position_values(
        _positions(spark, data_dir), latest_price(spark, data_dir)
    )
    return valued_positions.select("position_id", "node_id", "symbol", "value")


def position_metrics(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return each position's market value with its symbol's volatility and drawdown."""
    risk = symbol_risk(spark, data_dir, window)
    return valuation.position_metrics(_positions(spark, data_dir), risk).drop(
        "quantity"
    )


def unpriced_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions that have no current price in the market data."""
    return valuation.unpriced_positions(
        _positions(spark, data_dir).drop("quantity"), latest_price(spark, data_dir)
    )


def write_table_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export holdings to CSV with their market values and portfolio names."""
    valued_positions = valuation.position_values(
        _positions(spark, data_dir), latest_price(spark, data_dir)
    )
    with_names = Lookup(
        _nodes(spark, data_dir, "name").drop("parent_id"), "node_id"
    ).join(valued_positions)
    quantity = finite_or_null("quantity").alias("quantity")
    holdings = with_names.select(
        "position_id", "node_id", "name", "symbol", quantity, "value"
    )
    return write_csv(
        holdings, f"{output or create_scratch_dir(spark, 'export')}/holdings"
    )


def portfolio_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closure table that maps each portfolio to every portfolio it rolls up to."""
    return hierarchy.portfolio_ancestors(_nodes(spark, data_dir))


def hierarchy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag portfolios and holdings that a rollup would omit because of cycles or missing nodes."""
    return hierarchy.hierarchy_audit(
        _nodes(spark, data_dir), _positions(spark, data_dir)
    )


def node_own_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value, weighted volatility and worst drawdown of each portfolio's direct holdings."""
    return rollup.node_direct_metrics(
        _nodes(spark, data_dir), position_metrics(spark, data_dir)
    )


def total_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the values of each portfolio's direct holdings. The total is null if any value is null."""
    return rollup.node_direct_values(
        _nodes(spark, data_dir), market_value(spark, data_dir)
    )


def weighted_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value-weighted volatility of each portfolio's direct holdings."""
    return node_own_metrics(spark, data_dir).select("node_id", "weighted_volatility")


def worst_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst drawdown among each portfolio's direct holdings."""
    return node_own_metrics(spark, data_dir).select("node_id", "worst_drawdown")


def portfolio_rollup(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Roll up value, weighted volatility and worst drawdown to every node in the hierarchy."""
    risk = symbol_risk(spark, data_dir, window)
    return rollup.portfolio_rollup(
        _nodes(spark, data_dir, "name"), _positions(spark, data_dir), risk
    )


def nest_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each portfolio tree and its rollup metrics as one nested JSON document."""
    parts = materialize(_build_snapshot_parts(spark, data_dir))
    write_snapshot_parts(
        parts, f"{output or create_scratch_dir(spark, 'snapshots')}/snapshots"
    )
    return snapshot.concat_parts(parts)


def snapshot_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tree's JSON in numbered, size-limited parts, to support trees too large for one row."""
    return _build_snapshot_parts(spark, data_dir).drop("total_value", "is_last")


def risk_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's contribution to its top-level portfolio's volatility."""
    return rollup.risk_contributions(
        hierarchy.truncated_paths(_nodes(spark, data_dir)),
        position_metrics(spark, data_dir),
    )


def valuation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portfolios whose total is null due to unvalued holdings, with the subtotal of valued holdings."""
    return rollup.valuation_gaps(
        hierarchy.truncated_paths(_nodes(spark, data_dir)),
        market_value(spark, data_dir),
    )


def worst_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position with the worst drawdown in each portfolio."""
    positions = valuation.join_market_data(
        _positions(spark, data_dir), max_drawdown(spark, data_dir)
    )
    return rollup.worst_holdings(
        hierarchy.truncated_paths(_nodes(spark, data_dir)), positions
    )


def lookthrough_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net holdings by symbol across each top-level portfolio's tree and rank them by gross exposure."""
    roots = hierarchy.node_roots(_nodes(spark, data_dir))
    return exposure.lookthrough_exposure(
        roots, _positions(spark, data_dir), latest_price(spark, data_dir)
    )


def symbol_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long exposure, short exposure and price staleness for each symbol."""
    return exposure.symbol_exposure(
        _positions(spark, data_dir), latest_price(spark, data_dir)
    )


def owner_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare market value with reported cost basis for each top-level portfolio owner."""
    roots = hierarchy.node_roots(_nodes(spark, data_dir, "owner"))
    return exposure.owner_gains(
        roots, read_table(spark, data_dir, "positions"), latest_price(spark, data_dir)
    )


def similar_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of portfolios that hold nearly the same symbols."""
    return overlap.similar_portfolios(_positions(spark, data_dir))


def portfolio_rollup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rollup as of each month end, using only ticks up to that date."""
    paths = hierarchy.truncated_paths(_nodes(spark, data_dir))
    return history.rollup_at_month_ends(
        paths, _positions(spark, data_dir), read_table(spark, data_dir, "ticks")
    )


def portfolio_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each top-level portfolio's current holdings at the close of every trading day."""
    roots = hierarchy.node_roots(_nodes(spark, data_dir))
    return history.value_history(
        roots, _positions(spark, data_dir), read_table(spark, data_dir, "ticks")
    )


def portfolio_series_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, Sharpe ratio and drawdown from each top-level portfolio's daily value series."""
    return history.value_series_risk(portfolio_value_history(spark, data_dir))


def historical_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day 95% VaR for each top-level portfolio's current holdings by historical simulation."""
    roots = hierarchy.node_roots(_nodes(spark, data_dir))
    return history.historical_value_at_risk(
        roots, _positions(spark, data_dir), read_table(spark, data_dir, "ticks")
    )
