"""Jobs that process the raw CSV tick files and JSON portfolio files stored in the archive tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfolio import batch
from tickfolio.jobs import series
from tickfolio.operators import lots
from tickfolio.operators.profit import daily_profit
from tickfolio.operators.rolling import DEFAULT_WINDOW
from tickfolio.operators.valuation import build_risk_lookup
from tickfolio.operators.versions import version_changes
from tickfolio.plans.scratch import create_scratch_dir
from tickfolio.plans.steps import run_concurrently
from tickfolio.sources import tick_csv
from tickfolio.sources.deliveries import unpack_archive
from tickfolio.sources.portfolio_json import PortfolioDocuments
from tickfolio.sources.snapshot_json import StoredSnapshots
from tickfolio.sources.tables import read_table, write_table


def _unpack_tick_files(spark: SparkSession, data_dir: str) -> str:
    return unpack_archive(
        read_table(spark, data_dir, "tick_files"),
        create_scratch_dir(spark, "tick-files"),
        "csv",
    )


def _unpack_portfolio_files(spark: SparkSession, data_dir: str) -> str:
    return unpack_archive(
        read_table(spark, data_dir, "portfolio_files"),
        create_scratch_dir(spark, "portfolio-files"),
        "json",
    )


def _documents(
    spark: SparkSession, data_dir: str, node_paths: bool = True
) -> PortfolioDocuments:
    uploads = read_table(spark, data_dir, "portfolio_files").select("file_id", "body")
    return PortfolioDocuments.from_archive(uploads, node_paths)


def _load_validated_documents(
    spark: SparkSession, data_dir: str, output: str | None
) -> PortfolioDocuments:
    documents = _documents(spark, data_dir)
    write_table(
        documents.rejected(),
        f"{output or create_scratch_dir(spark, 'documents')}/rejected_portfolios",
    )
    return documents


def read_ticks_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ticks from a directory of CSV files, mapping columns by header name."""
    return (
        tick_csv.TickFiles.from_folder(spark, _unpack_tick_files(spark, data_dir))
        .ticks()
        .drop("file", "other_fields")
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp of each valid CSV row and normalize it to UTC."""
    tick_files = tick_csv.TickFiles.from_archive(
        read_table(spark, data_dir, "tick_files")
    )
    return tick_files.ticks().select("file_id", "row_no", "ts")


def ingest_tick_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV tick files into a typed table, quarantining invalid rows."""
    loaded_ticks = batch.load_ticks(
        spark,
        _unpack_tick_files(spark, data_dir),
        output or create_scratch_dir(spark, "ingest"),
    )
    return loaded_ticks.drop("file", "other_fields")


def validate_tick_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header and count rows with an invalid structure, timestamp or price."""
    return tick_csv.validate_tick_files(read_table(spark, data_dir, "tick_files"))


def csv_rolling_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Compute rolling metrics from the CSV tick files and export them as CSV."""
    output = output or create_scratch_dir(spark, "csv-metrics")
    return batch.export_rolling_metrics(
        spark, _unpack_tick_files(spark, data_dir), output, window
    ).drop("file")


def read_portfolio_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of JSON files and return the root node of each valid document."""
    nodes = PortfolioDocuments.from_folder(
        spark, _unpack_portfolio_files(spark, data_dir), node_paths=False
    ).nodes()
    return nodes.filter("depth = 0").select(
        "file_id", "name", "position_count", "child_count"
    )


def validate_portfolio_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded document's validation status and rejection reason, if any."""
    return _documents(spark, data_dir, node_paths=False).verdicts()


def flatten_portfolio(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten valid documents into one row per node, with a reference to its parent."""
    return (
        _load_validated_documents(spark, data_dir, output)
        .nodes()
        .drop("node_id", "path")
    )


def flatten_positions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten valid documents into one row per position, with its node path."""
    return (
        _load_validated_documents(spark, data_dir, output).positions().drop("node_id")
    )


def portfolio_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each node's name to its typed positions, with defaults applied to missing fields."""
    documents = _documents(spark, data_dir)
    nodes = documents.nodes().select("file_id", "node_path", "name")
    return nodes.join(
        documents.positions().drop("node_id"), ["file_id", "node_path"], "left"
    )


def portfolio_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdings opened, closed or resized between consecutive versions of each portfolio."""
    documents = PortfolioDocuments.from_archive(
        read_table(spark, data_dir, "portfolio_files"), node_paths=False
    )
    return version_changes(documents.accepted(), documents.positions())


def portfolio_daily_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each uploaded portfolio's daily P&L and return from its point-in-time holdings."""
    documents = PortfolioDocuments.from_archive(
        read_table(spark, data_dir, "portfolio_files"), node_paths=False
    )
    return daily_profit(
        documents.accepted(),
        documents.positions(),
        read_table(spark, data_dir, "ticks"),
    )


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each uploaded portfolio's realized and unrealized gains using FIFO lot matching."""
    documents = PortfolioDocuments.from_archive(
        read_table(spark, data_dir, "portfolio_files"), node_paths=False
    )
    return lots.realized_gains(
        documents.accepted(),
        documents.positions(),
        read_table(spark, data_dir, "ticks"),
    )


def _publish_snapshots(
    spark: SparkSession, data_dir: str, output: str | None, window: int
) -> StoredSnapshots:
    documents, risk_lookup = run_concurrently(
        spark,
        lambda: PortfolioDocuments.from_folder(
            spark, _unpack_portfolio_files(spark, data_dir), node_paths=False
        ),
        lambda: build_risk_lookup(series.symbol_risk(spark, data_dir, window)),
    )
    return batch.publish_snapshots(
        documents, risk_lookup, output or create_scratch_dir(spark, "snapshots")
    )


def write_snapshot_json(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Write a nested JSON risk snapshot of each upload at the latest prices and return the stored parts."""
    return _publish_snapshots(spark, data_dir, output, window).parts().drop("file")


def portfolio_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Write each upload's risk snapshot and read it back as one row per node and position."""
    return _publish_snapshots(spark, data_dir, output, window).entries("file_id")


def market_batch_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Run the end-to-end batch pipeline on the raw files and return the run summary."""
    input_dirs = run_concurrently(
        spark,
        lambda: _unpack_tick_files(spark, data_dir),
        lambda: _unpack_portfolio_files(spark, data_dir),
    )
    return batch.run_batch(
        spark, *input_dirs, output or create_scratch_dir(spark, "batch"), window
    )
