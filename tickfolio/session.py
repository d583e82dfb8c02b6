"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Lets window operators buffer a typical slice in an in-memory array rather than a spillable sorter.
    "spark.sql.windowExec.buffer.in.memory.threshold": "131072",
    # Lets window operators reuse the sort order of a tick store's buckets instead of sorting again.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Incremental jobs run the same plans for every load; this lets them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. If `master` is omitted, spark-submit determines it."""
    active_session = SparkSession.getActiveSession()
    if active_session:
        return active_session
    builder = SparkSession.builder.appName("tickfolio").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
