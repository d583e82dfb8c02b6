"""Resumable pipeline runs that persist the output of each step."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickfolio.plans.scratch import create_scratch_dir, short_lived_pins
from tickfolio.sources import folders

_INPUT_PREFIX = "input-"


class PipelineRun:
    """A run over the files in `inputs` that stores each step as Parquet in `run_dir` or a scratch directory.

    `run_dir` records a fingerprint of the input paths, sizes and modification times; resuming fails if it differs.
    """

    def __init__(self, spark: SparkSession, run_dir: str | None, inputs: Sequence[str]):
        self.spark = spark
        self.folder = run_dir or create_scratch_dir(spark, "run")
        if run_dir:
            files = spark.read.load(
                list(inputs), "binaryFile", recursiveFileLookup=True
            )
            fingerprint = files.selectExpr(
                "hex(bit_xor(xxhash64(path, length, modificationTime)))"
            ).first()[0]
            input_markers = {
                name
                for name in folders.list_committed_subdirs(spark, run_dir)
                if name.startswith(_INPUT_PREFIX)
            }
            if input_markers - {f"{_INPUT_PREFIX}{fingerprint}"}:
                raise FileExistsError(f"{run_dir} holds a run on other input")
            folders.mark_finished(spark, f"{run_dir}/{_INPUT_PREFIX}{fingerprint}")

    def step(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a step's stored output, computing it unless a previous attempt already committed it.

        Output is written to a staging path and committed by rename. Materialized intermediates are cleaned up.
        """
        path = f"{self.folder}/{name}"
        staging_path = f"{self.folder}/_{name}-{uuid.uuid4().hex}"
        if not folders.exists(self.spark, path):
            with short_lived_pins(self.spark):
                compute().write.parquet(staging_path)
            folders.mark_finished(self.spark, staging_path)
            folders.rename(self.spark, staging_path, path)
        if name not in folders.list_committed_subdirs(self.spark, self.folder):
            raise FileExistsError(f"{path} holds something other than a finished step")
        return self.spark.read.parquet(path)
