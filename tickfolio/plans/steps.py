"""Concurrent execution of a job's independent steps."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tickfolio.plans.scratch import get_checkpoint_dir


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run `steps` concurrently to make use of idle cores, and return their results in order.

    Each step inherits the caller's job group and cleanup scopes for materialized results. If any fail, the exception
    from the first failed step in argument order is raised after all steps have finished.
    """
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
