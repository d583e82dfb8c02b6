"""Helpers for per-row array operations in Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    length,
    lit,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum, in log2(n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def build_step_indices(array: Column) -> Column:
        return sequence(lit(0), length(F.bin(greatest(size(array) - 1, lit(0)))) - 1)

    return let(
        values, lambda array: aggregate(build_step_indices(array), array, scan_step)
    )


def preceding_max_ends(spans: Column) -> Column:
    """For spans sorted by `start`, return the maximum `end` before each (0 for the first), then the overall maximum."""
    return concat(F.array(lit(0)), cumulative_scan(spans["end"], greatest))
