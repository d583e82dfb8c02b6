"""Materialize intermediate results in the shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import sys
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tickfolio.plans import sizes
from tickfolio.sources import folders

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_OBSERVATION_SECONDS = 30
# Directories to delete when each active `short_lived_pins` scope exits, outermost scope first.
_to_release: ContextVar[tuple[list[str], ...]] = ContextVar("to_release", default=())
_releases_shuffles = ContextVar("releases_shuffles", default=False)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = f"{tempfile.gettempdir()}/tickfolio-{uuid.uuid4().hex}"
        folders.create_temp_dir(spark, checkpoint_dir)
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    path = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/tickfolio-{label}-{uuid.uuid4().hex}"
    )
    folders.create_temp_dir(spark, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating the lineage. Use for results that are read more than once."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if scopes := _to_release.get():
        scopes[-1].append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    if _releases_shuffles.get():
        rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return (
        _reset_size_estimate(checkpointed_df)
        if sizes.estimated_bytes(checkpointed_df) >= sys.maxsize
        else checkpointed_df
    )


def materialize_as_parquet(rows: DataFrame, outlives: int = 0) -> DataFrame:
    """Materialize a large result as Parquet, which is smaller than a checkpoint and supports column pruning.

    `outlives` is the number of enclosing `short_lived_pins` scopes whose cleanup the result survives.
    """
    path = create_scratch_dir(rows.sparkSession, "table")
    if len(scopes := _to_release.get()) > outlives:
        scopes[-1 - outlives].append(path)
    rows.write.mode("append").parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_shuffles() -> Iterator[None]:
    """Make `materialize` calls in this thread clean up upstream shuffles without waiting for driver GC."""
    token = _releases_shuffles.set(True)
    try:
        yield
    finally:
        _releases_shuffles.reset(token)


@contextmanager
def short_lived_pins(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the results this thread materialized within the scope. They must not be read afterwards."""
    token = _to_release.set((*_to_release.get(), created_paths := []))
    try:
        yield
    finally:
        _to_release.reset(token)
        for path in created_paths:
            folders.remove_own(spark, path)


def _reset_size_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Drop the size estimate that a checkpoint inherits from its plan. Every join multiplies the estimate, so in
    an iterative job it would grow until big-integer arithmetic dominates planning time.
    """
    spark = checkpointed_df.sparkSession
    jdf = checkpointed_df._jdf
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        jdf.logicalPlan().rdd(), jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute global aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    checkpointed_df = materialize(rows.observe(observation, *metric_exprs))
    return checkpointed_df, (
        observation.get
        if _wait_for_observation(observation)
        else checkpointed_df.agg(*metric_exprs).first().asDict()
    )


def _wait_for_observation(observation: Observation) -> bool:
    """Return whether the metrics arrive before the timeout. Spark's listener bus can drop them when overloaded."""
    future = observation._jo.future()
    deadline = time.monotonic() + _OBSERVATION_SECONDS
    while time.monotonic() < deadline:
        if future.isCompleted():
            return True
        time.sleep(0.002)
    return False
