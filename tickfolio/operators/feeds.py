"""Union, correct and backfill tick feeds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tickfolio.operators.ticks import normalize_prices, priced_ticks
from tickfolio.plans.lookup import Lookup


def concat_tables(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with NULL."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), others, first
    )


def concat_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all feeds, normalize prices and record each tick's source in `feed`."""
    return normalize_prices(
        concat_tables(
            *(df.select(lit(name).alias("feed"), "*") for name, df in feeds.items())
        )
    )


class CorrectionResult(NamedTuple):
    """Corrected ticks and the corrections that matched no tick."""

    ticks: DataFrame
    unmatched: DataFrame


def apply_corrections(ticks: DataFrame, corrections: DataFrame) -> CorrectionResult:
    """Update or delete ticks according to their latest correction, recording it in `correction_id`.

    Corrections are ordered by `issued_at`, then `correction_id`. This is idempotent: reapplying the same
    corrections leaves the ticks unchanged.
    """
    latest_corrections = Lookup(
        corrections.groupBy("seq").agg(
            expr("max(struct(issued_at, correction_id, cancelled, price)) AS fix")
        ),
        "seq",
    )
    previous_id_sql = "correction_id" if "correction_id" in ticks.columns else "NULL"
    corrected = (
        latest_corrections.join(ticks)
        .filter("fix IS NULL OR NOT fix.cancelled")
        .withColumns(
            {
                "price": expr("if(fix IS NULL, price, fix.price)"),
                "correction_id": expr(
                    f"coalesce(fix.correction_id, {previous_id_sql})"
                ),
            }
        )
        .drop("fix")
    )
    matched_keys = latest_corrections.join(ticks.select("seq"), "left_semi")
    return CorrectionResult(
        normalize_prices(corrected),
        corrections.distinct().join(matched_keys, "seq", "left_anti"),
    )


def merge_backup(ticks: DataFrame, backup: DataFrame) -> DataFrame:
    """Backfill missing prices and insert missing ticks from a backup feed, never overwriting an existing price.

    `origin` is 'main', 'filled' or 'inserted'. Backup rows are deduplicated by symbol and timestamp, keeping
    the latest received and breaking ties by highest price. The merge is idempotent.
    """
    ticks = normalize_prices(ticks)
    if "origin" not in ticks.columns:
        ticks = ticks.withColumn("origin", lit("main"))
    backup_prices = Lookup(
        priced_ticks(backup)
        .groupBy("symbol", "ts")
        .agg(expr("max(struct(received_at, price)).price AS spare")),
        "symbol",
        "ts",
    )
    # Join only the ticks that are missing a price.
    filled = (
        backup_prices.join(ticks.filter("price IS NULL"))
        .withColumns(
            {
                "price": col("spare"),
                "origin": expr("if(spare IS NULL, origin, 'filled')"),
            }
        )
        .drop("spare")
    )
    matched_keys = (
        backup_prices.join(ticks.select("symbol", "ts", "seq"), "left_semi")
        .select("symbol", "ts")
        .distinct()
    )
    inserted = backup_prices.table.join(
        matched_keys, ["symbol", "ts"], "left_anti"
    ).selectExpr("symbol", "ts", "spare AS price", "'inserted' AS origin")
    return concat_tables(ticks.filter("price IS NOT NULL"), filled, inserted)
