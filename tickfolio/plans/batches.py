"""One-to-many Python transformations that stream their output in batches to bound memory use."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20
#: Estimated Python worker memory for a row of a few numbers and short strings.
ROW_BYTES = 400

#: Maps a partition's rows, in order, to one (size in bytes beyond `ROW_BYTES`, values) pair per output row.
Expansion = Callable[[Iterator[tuple]], Iterable[tuple[int, tuple]]]


def expand_rows(
    df: DataFrame,
    expand_fn: Expansion,
    passthrough_columns: Iterable[str],
    added_columns_ddl: str,
) -> DataFrame:
    """Apply `expand_fn` to each partition. The output schema is `passthrough_columns`, then `added_columns_ddl`."""
    schema = StructType(
        [
            *(df.schema[name] for name in passthrough_columns),
            *StructType.fromDDL(added_columns_ddl),
        ]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            tuple(value.as_py() for value in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        return bounded_batches(expand_fn(input_rows), arrow_schema)

    return df.mapInArrow(expand_partition, schema)


def bounded_batches(
    sized_rows: Iterable[tuple[int, tuple]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow batches, flushing as soon as the estimated size reaches `BATCH_BYTES`."""
    buffer, buffered_bytes = [], 0
    for extra_bytes, row in sized_rows:
        buffer.append(row)
        buffered_bytes += ROW_BYTES + extra_bytes
        if buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
