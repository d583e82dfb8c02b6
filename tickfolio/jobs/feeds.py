"""Jobs for selecting, profiling, correcting and reconciling the tick tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfolio.jobs.series import INDEX_FUND
from tickfolio.operators import feeds, profile, reconcile, ticks
from tickfolio.plans.scratch import create_scratch_dir
from tickfolio.sources.tables import read_table, write_table


def filter_symbol(
    spark: SparkSession, data_dir: str, symbol: str = INDEX_FUND
) -> DataFrame:
    """Return the ticks for one symbol."""
    return ticks.filter_symbol(clean_ticks(spark, data_dir), symbol)


def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ticks, replacing NaN and infinite prices with NULL."""
    return ticks.normalize_prices(read_table(spark, data_dir, "ticks"))


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct symbols in the main feed."""
    return ticks.distinct_symbols(read_table(spark, data_dir, "ticks"))


def sort_ticks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ticks sorted by symbol and timestamp."""
    output = output or create_scratch_dir(spark, "sorted")
    sorted_ticks = ticks.store_sorted(
        read_table(spark, data_dir, "ticks"), f"{output}/ticks"
    )
    return sorted_ticks.select("row_no", "seq", "symbol", "ts", "price")


def head_per_symbol(
    spark: SparkSession, data_dir: str, limit: int = 2_000
) -> DataFrame:
    """Return the first `limit` ticks per symbol, for trial runs that still cover every symbol."""
    head = ticks.head_per_symbol(read_table(spark, data_dir, "ticks"), limit)
    return head.select("seq", "symbol", "row_no", "ts", "price")


def concat_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the main and backup feeds, tagging each row with its source feed."""
    main = read_table(spark, data_dir, "ticks")
    backup = read_table(spark, data_dir, "backup_ticks")
    return feeds.concat_feeds({"main": main, "backup": backup})


def concat_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both feeds and return the timestamp, symbol and price of every row."""
    combined = feeds.concat_tables(
        read_table(spark, data_dir, "ticks"),
        read_table(spark, data_dir, "backup_ticks"),
    )
    return ticks.normalize_prices(combined).select("ts", "symbol", "price")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact row and symbol counts for each input table, to validate a load."""
    table_names = ("ticks", "backup_ticks", "positions")
    return profile.table_profile(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time range and data quality issues for each symbol."""
    return profile.symbol_coverage(read_table(spark, data_dir, "ticks"))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols traded per day, per month and overall."""
    return profile.approx_feed_profile(read_table(spark, data_dir, "ticks"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each symbol's returns."""
    return profile.approx_return_quantiles(read_table(spark, data_dir, "ticks"))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent symbols per month, with estimated tick counts."""
    return profile.approx_busiest_symbols(read_table(spark, data_dir, "ticks"))


def apply_tick_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ticks with amendments and cancellations applied, and write unmatched corrections separately."""
    output = output or create_scratch_dir(spark, "corrected")
    corrections = read_table(spark, data_dir, "tick_corrections")
    corrected = feeds.apply_corrections(
        read_table(spark, data_dir, "ticks"), corrections
    )
    write_table(corrected.unmatched, f"{output}/unmatched_corrections")
    return write_table(corrected.ticks, f"{output}/ticks").select(
        "seq", "ts", "symbol", "price", "correction_id"
    )


def merge_backup_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the main feed with missing prices and ticks backfilled from the backup feed."""
    output = output or create_scratch_dir(spark, "merged")
    merged = feeds.merge_backup(
        read_table(spark, data_dir, "ticks"),
        read_table(spark, data_dir, "backup_ticks"),
    )
    return write_table(merged, f"{output}/ticks").select(
        "seq", "symbol", "ts", "price", "origin"
    )


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks that differ between the main and backup feeds."""
    return reconcile.reconcile_feeds(
        read_table(spark, data_dir, "ticks"),
        read_table(spark, data_dir, "backup_ticks"),
    )


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the return metrics that change when tick corrections are applied."""
    original = read_table(spark, data_dir, "ticks").select(
        "seq", "symbol", "ts", "price"
    )
    return reconcile.restated_metrics(
        original, read_table(spark, data_dir, "tick_corrections")
    )
