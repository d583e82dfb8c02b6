"""Nightly batch pipeline: reads CSV ticks and JSON portfolios, and writes metrics, risk snapshots and a summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_distinct, explode, lit, struct

from tickfolio.functions.columns import quoted_columns, quoted
from tickfolio.functions.money import ExactSumAggregator, max_abs_amount
from tickfolio.operators.feeds import concat_tables
from tickfolio.operators.reconcile import reconcile_tables
from tickfolio.operators.risk import latest_prices, symbol_risk
from tickfolio.operators.rolling import (
    DEFAULT_WINDOW,
    return_risk_metrics,
    rolling_metrics,
)
from tickfolio.operators.snapshot import (
    concat_parts,
    snapshot_parts,
    snapshot_parts_single_shuffle,
)
from tickfolio.operators.valuation import (
    position_metrics,
    position_values,
    build_risk_lookup,
)
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.moments import validate_window
from tickfolio.plans.scratch import materialize
from tickfolio.plans.series import MIN_SPLIT_THRESHOLD_ROWS
from tickfolio.plans.sizes import GROUP_ROWS_SETTING, get_int_setting
from tickfolio.plans.steps import run_concurrently
from tickfolio.sources.flat_csv import write_csv
from tickfolio.sources.portfolio_json import PortfolioDocuments
from tickfolio.sources.snapshot_json import (
    StoredSnapshots,
    write_bare_snapshots,
    write_snapshots,
)
from tickfolio.sources.tables import write_table
from tickfolio.sources.tick_csv import FILE_ORDER, TickFiles

SECTIONS = ["ingestion", "rolling", "return_risk", "positions", "nodes"]


class TotalsMismatchError(RuntimeError):
    """Raised when a portfolio's rolled-up total differs from the flat sum of its positions."""


def load_ticks(
    spark: SparkSession, tick_folder: str, output_folder: str, **options
) -> DataFrame:
    """Load a folder of CSV files into the `ticks` table, writing invalid lines to `rejected_lines`."""
    files = TickFiles.from_folder(spark, tick_folder, **options)
    rejected, ticks = files.rejected(), files.ticks()
    _, stored_ticks = run_concurrently(
        spark,
        lambda: write_table(rejected, f"{output_folder}/rejected_lines"),
        lambda: write_table(ticks, f"{output_folder}/ticks"),
    )
    return stored_ticks


def export_rolling_metrics(
    spark: SparkSession,
    tick_folder: str,
    output_folder: str,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Compute rolling metrics from CSV ticks and write them to `rolling_metrics` as CSV. Series span input files."""
    files = TickFiles.from_folder(spark, tick_folder)
    write_table(files.rejected(), f"{output_folder}/rejected_lines")
    ticks = materialize(
        files.ticks().select("file_id", "file", "row_no", "ts", "symbol", "price")
    )
    return write_csv(
        rolling_metrics(ticks, window, FILE_ORDER), f"{output_folder}/rolling_metrics"
    )


def document_parts(
    documents: PortfolioDocuments, risk: DataFrame | Lookup
) -> DataFrame:
    """Value each valid document using `symbol_risk` output and return its nested JSON in parts (see `snapshot_parts`).

    Documents that fit in one task need a single shuffle. Larger or deeper documents are distributed across tasks.
    """
    risk_lookup = build_risk_lookup(risk)
    regular, oversized = documents.split(
        get_int_setting(
            risk_lookup.table.sparkSession, GROUP_ROWS_SETTING, MIN_SPLIT_THRESHOLD_ROWS
        )
    )
    # Pad the bound, because rounding to cents can push a value slightly above quantity * price.
    aggregator = ExactSumAggregator(
        documents.largest_quantity * risk_lookup.figures["highest_price"] + 1
    )
    parts = snapshot_parts_single_shuffle(
        position_metrics(regular.entries(), risk_lookup), documents.origin, aggregator
    )
    if oversized is None:
        return parts
    # Wrap the key columns in a struct so that they compare equal even when `file_id` is NULL.
    document_key = struct(*map(quoted, documents.origin)).alias("document")
    nodes = oversized.nodes().select(document_key, "node_id", "path", "name", "depth")
    nodes = nodes.selectExpr("*", "0L AS root_id", "node_id AS place")
    positions = position_metrics(
        oversized.positions().select(
            document_key, "node_id", "pos_idx", "symbol", "quantity"
        ),
        risk_lookup,
    )
    oversized_parts = snapshot_parts(
        nodes, positions, by=["document"], position_order="pos_idx"
    )
    return parts.unionByName(
        oversized_parts.select(
            "document.*", *quoted_columns(oversized_parts, "document", "root_id")
        )
    )


def value_documents(
    documents: PortfolioDocuments, risk: DataFrame | Lookup
) -> DataFrame:
    """Return each valid document's `total_value` and nested JSON `snapshot`. Each document must fit in one row."""
    return concat_parts(
        materialize(document_parts(documents, risk)), documents.origin
    ).drop("node_count", "position_count")


def publish_snapshots(
    documents: PortfolioDocuments, risk: DataFrame | Lookup, output_folder: str
) -> StoredSnapshots:
    """Write snapshots of valid documents to `snapshots`, and invalid documents to `rejected_portfolios`."""
    rejected = documents.rejected()
    _, stored_snapshots = run_concurrently(
        rejected.sparkSession,
        lambda: write_table(rejected, f"{output_folder}/rejected_portfolios"),
        lambda: write_snapshots(
            document_parts(documents, risk),
            f"{output_folder}/snapshots",
            documents.origin,
        ),
    )
    return stored_snapshots


def check_totals(
    snapshots: DataFrame, documents: PortfolioDocuments, prices: DataFrame
) -> None:
    """Raise `TotalsMismatchError` if a snapshot's total differs from the flat sum of its document's positions."""
    values = position_values(documents.positions(), prices).select(
        *documents.origin, "value"
    )
    aggregator = ExactSumAggregator(max_abs_amount(values, "value"))
    expected_totals = (
        concat_tables(values, documents.accepted().withColumn("value", lit(0.0)))
        .groupBy(*documents.origin)
        .agg(
            aggregator.amount(aggregator.sum("value", strict=True)).alias("total_value")
        )
    )
    mismatch = reconcile_tables(
        snapshots, expected_totals, documents.origin, ["total_value"], rtol=0, atol=1e-6
    ).first()
    if mismatch:
        raise TotalsMismatchError(
            f"a snapshot's total differs from the sum of its positions: {mismatch.asDict()}"
        )


def run_batch(
    spark: SparkSession,
    tick_folder: str,
    portfolio_folder: str,
    output_folder: str,
    window: int = DEFAULT_WINDOW,
    timestamp_pattern: str | None = None,
    bare_snapshots: bool = False,
    indent: int | None = None,
) -> DataFrame:
    """Run the full batch and return a summary computed from the written outputs.

    Under `output_folder`, writes `ticks`, `rolling_metrics`, `return_risk_metrics`, `rejected_lines` and
    `rejected_portfolios` as Parquet, `snapshots` as JSON and, last, `summary` as CSV. Every step overwrites
    its own output, so an interrupted run is safe to rerun. Existing snapshots are kept until the new
    ones pass `check_totals`. With `bare_snapshots`, each portfolio tree is also written to a standalone file.
    Setting `indent` writes those files pretty-printed.
    """
    validate_window(window)
    ticks, documents = run_concurrently(
        spark,
        lambda: load_ticks(
            spark, tick_folder, output_folder, timestamp_pattern=timestamp_pattern
        ),
        lambda: PortfolioDocuments.from_folder(
            spark, portfolio_folder, node_paths=False
        ),
    )
    rolling, return_risk, _, parts = run_concurrently(
        spark,
        lambda: write_table(
            rolling_metrics(ticks, window, FILE_ORDER),
            f"{output_folder}/rolling_metrics",
        ),
        lambda: write_table(
            return_risk_metrics(ticks, window, FILE_ORDER),
            f"{output_folder}/return_risk_metrics",
        ),
        lambda: write_table(
            documents.rejected(), f"{output_folder}/rejected_portfolios"
        ),
        lambda: materialize(
            document_parts(documents, symbol_risk(ticks, window, FILE_ORDER))
        ),
    )
    check_totals(
        parts.filter("part_no = 1"), documents, latest_prices(ticks, FILE_ORDER)
    )
    snapshots = write_snapshots(parts, f"{output_folder}/snapshots", documents.origin)
    if bare_snapshots or indent is not None:
        write_bare_snapshots(parts, f"{output_folder}/bare_snapshots", indent=indent)

    summary = _build_summary(
        ticks.selectExpr("'ingestion' AS section", "symbol", "price AS figure"),
        rolling.selectExpr("'rolling' AS section", "symbol", "sharpe AS figure"),
        return_risk.selectExpr(
            "'return_risk' AS section", "symbol", "sharpe AS figure"
        ),
        snapshots.entries(node_paths=False).selectExpr(
            "if(pos_idx < 0, 'nodes', 'positions') AS section",
            "if(pos_idx < 0, NULL, label) AS symbol",
            "value AS figure",
        ),
    )
    return write_csv(summary.repartition(1), f"{output_folder}/summary")


def _build_summary(*outputs: DataFrame) -> DataFrame:
    """Return one row per section, including empty sections, with counts and a checksum of the `figure` column."""
    sections = (
        outputs[0]
        .sparkSession.range(1, numPartitions=1)
        .select(explode(lit(SECTIONS)).alias("section"))
    )
    combined = concat_tables(*outputs).withColumn("counts", lit(True))
    return (
        concat_tables(combined, sections)
        .groupBy("section")
        .agg(
            count("counts").alias("row_count"),
            count_distinct("symbol").alias("symbol_count"),
            count("figure").alias("filled_count"),
            coalesce(
                ExactSumAggregator().steady_sum("abs(figure)", 12), lit(0.0)
            ).alias("abs_sum"),
        )
    )
