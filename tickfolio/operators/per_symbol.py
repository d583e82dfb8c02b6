"""Apply a user-defined pandas function to each symbol's history."""

from __future__ import annotations

import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickfolio.operators.rolling import DEFAULT_WINDOW
from tickfolio.operators.ticks import series_ticks
from tickfolio.plans.moments import validate_window
from tickfolio.plans.series import CONTEXT, FINAL, SLICE, TICK_ORDER, Sample, Series

Frames = Iterator[pd.DataFrame]
#: Target number of ticks sorted per task. Larger tables use more tasks.
TASK_ROWS = 500_000
_STATE = "_state"


class RunningState(NamedTuple):
    """Defines how a stateful calculation resumes partway through a series.

    `summarise(ticks)` aggregates a batch of ticks independently of earlier batches, and
    `advance(state, summary)` returns the state after that batch. The state starts as `initial`.
    """

    initial: Any
    summarise: Callable[[pd.DataFrame], Any]
    advance: Callable[[Any, Any], Any]


def apply_per_symbol(
    ticks: DataFrame,
    calculate: Callable[..., Any],
    schema: StructType | str,
    *,
    lookback: int | None = None,
    state: RunningState | None = None,
    in_batches: bool = False,
    order: Sequence[str] = TICK_ORDER,
) -> DataFrame:
    """Call `calculate` on each symbol's ticks, in series order, and return the combined results with `schema`.

    Set one of these options so that a worker holds only one Arrow batch of ticks at a time:

    * `lookback=n`: `calculate` reads at most `n` preceding rows and returns one row per tick, in order.
    * `state=RunningState(...)`: it is called as `calculate(ticks, state)`, with the state before `ticks`.
    * `in_batches=True`: it receives an ordered iterator of one symbol's DataFrames and yields arbitrary DataFrames.

    The first two also parallelise within a long series. By default, `calculate` receives the whole series as one
    pandas DataFrame, which must fit in worker memory, and may return arbitrary rows. Timestamps keep microsecond
    precision, so years 1 to 9999 are supported.
    """
    if (lookback is not None) + (state is not None) + in_batches > 1:
        raise ValueError("give only one of lookback, state and in_batches")
    if lookback is not None and lookback < 0:
        raise ValueError(f"lookback cannot be negative: {lookback}")
    ticks = series_ticks(ticks, order)
    sample = Sample.of(ticks.select("symbol", *order), lookback or 0, ["symbol"])
    if state is not None:
        return _apply_with_state(
            Series(ticks, order, sample=sample), calculate, schema, state, sample.total
        )
    if lookback is not None:
        series = Series(ticks, order, lookback, sample=sample)
        return _apply_with_lookback(series, calculate, schema, lookback, sample.total)

    def calculate_full_series(frames: Frames) -> Frames:
        yield calculate(pd.concat(frames, ignore_index=True))

    rows = _repartition_and_sort(ticks, ["symbol"], order, sample.total)
    return _apply_per_group(
        rows, ["symbol"], calculate if in_batches else calculate_full_series, schema
    )


def _repartition_and_sort(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], total: float = 0
) -> DataFrame:
    """Repartition by `keys` and sort each partition, scaling the partition count to `total` rows if known."""
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism, math.ceil(total / TASK_ROWS)
    )
    partitioned = (
        rows.repartition(num_partitions, *keys) if total else rows.repartition(*keys)
    )
    return partitioned.sortWithinPartitions(*keys, *order)


def _apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    process_group: Callable[[Iterator], Iterable],
    schema,
    convert_batch: Callable[[pa.RecordBatch], Any] = lambda batch: batch.to_pandas(),
) -> DataFrame:
    """Stream each group through `process_group` in bounded batches, converted to pandas by default.

    `rows` must already be partitioned and sorted by `_repartition_and_sort`.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema, keys = to_arrow_schema(schema), list(keys)

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_changed = [
                pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
                    zero_copy_only=False
                )
                for key in keys
            ]
            for start, end in itertools.pairwise(
                [0, *np.flatnonzero(np.any(key_changed, axis=0)) + 1, len(batch)]
            ):
                yield [batch[key][start].as_py() for key in keys], batch[start:end]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in itertools.groupby(split_by_key(batches), itemgetter(0)):
            for result in filter(
                len, process_group(convert_batch(batch) for _, batch in group)
            ):
                yield from pa.Table.from_pandas(
                    result, arrow_schema, preserve_index=False, nthreads=1
                ).to_batches()

    return rows.mapInArrow(process_partition, schema)


def _apply_with_lookback(
    series: Series, calculate, schema, lookback: int, total: float
) -> DataFrame:
    columns = series.table.columns

    def calculate_slice(frames: Frames) -> Frames:
        lookback_buffer = []
        for new_frame in frames:
            frame = pd.concat([*lookback_buffer, new_frame], ignore_index=True)
            result = calculate(frame[columns])
            if len(result) != len(frame):
                raise ValueError(
                    "with a lookback, the calculation must return one row per tick"
                )
            yield result[~frame[CONTEXT].to_numpy()]
            lookback_buffer = (
                [frame.tail(lookback).assign(**{CONTEXT: True})] if lookback else []
            )

    rows = _repartition_and_sort(series.rows(), series.partition, series.order, total)
    return _apply_per_group(rows, series.partition, calculate_slice, schema)


def _apply_with_state(
    series: Series, calculate, schema, state: RunningState, total: float
) -> DataFrame:
    """Summarise slices in parallel, prefix-scan the summaries per symbol, then calculate slices in parallel."""
    _, summarise, advance = state
    columns = series.table.columns
    pickled_initial_state = pickle.dumps(state.initial)
    rows = series.rows()

    def summarise_slice(frames: Frames) -> Frames:
        for step, frame in enumerate(frames):
            yield frame[["symbol", SLICE]][:1].assign(
                step=step, summary=pickle.dumps(summarise(frame[columns]))
            )

    def compute_start_states(frames: Frames) -> Frames:
        current_state = pickle.loads(pickled_initial_state)
        summaries = (
            row for frame in frames for row in frame.itertuples(index=False, name=None)
        )
        for (symbol, slice_index), slice_summaries in itertools.groupby(
            summaries, itemgetter(0, 1)
        ):
            for *_, summary in slice_summaries:
                current_state = advance(current_state, pickle.loads(summary))
            yield pd.DataFrame(
                {
                    "symbol": [symbol],
                    SLICE: slice_index + 1,
                    _STATE: pickle.dumps(current_state),
                }
            )

    def split_state_and_ticks(
        batch: pa.RecordBatch,
    ) -> tuple[bytes | None, pd.DataFrame]:
        # Drop the state row before converting to pandas, since its NULLs would coerce integers to floats.
        pickled_state = batch[_STATE][0].as_py()
        return (
            pickled_state,
            batch.select(columns).slice(0 if pickled_state is None else 1).to_pandas(),
        )

    def calculate_slice(batches: Iterator[tuple[bytes | None, pd.DataFrame]]) -> Frames:
        current_state = pickle.loads(pickled_initial_state)
        previous_frame = None
        for pickled_state, frame in batches:
            if pickled_state is not None:
                current_state = pickle.loads(pickled_state)
            elif previous_frame is not None:
                current_state = advance(current_state, summarise(previous_frame))
            if len(frame):
                yield calculate(frame.copy(), current_state)
                previous_frame = frame.copy()

    keys = series.partition
    order = series.order
    key_ddl = f"symbol string, {SLICE} int"
    rows_with_state = rows.withColumn(_STATE, lit(None).cast("binary")).drop(
        CONTEXT, FINAL
    )
    if series.is_sliced:
        non_final_slices = _repartition_and_sort(
            rows.where(f"NOT {FINAL}"), keys, order, total
        )
        summaries = _apply_per_group(
            non_final_slices,
            keys,
            summarise_slice,
            f"{key_ddl}, step long, summary binary",
        )
        sorted_summaries = _repartition_and_sort(summaries, ["symbol"], [SLICE, "step"])
        start_states = _apply_per_group(
            sorted_summaries,
            ["symbol"],
            compute_start_states,
            f"{key_ddl}, {_STATE} binary",
        )
        # State rows have a NULL timestamp, so the existing sort places each one before its slice's ticks.
        rows_with_state = rows_with_state.unionByName(
            start_states, allowMissingColumns=True
        )
    return _apply_per_group(
        _repartition_and_sort(rows_with_state, keys, order, total),
        keys,
        calculate_slice,
        schema,
        split_state_and_ticks,
    )


def exponential_moving_average(
    ticks: DataFrame, span: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute `row_no` and `ema` for every tick of a series. Also serves as an example of `RunningState`.

    The average starts at the first price, and a missing price leaves it unchanged. The EMA after a batch is
    an affine function of the EMA before it, so each batch is summarised by a slope and an intercept.
    """
    alpha = 2 / (validate_window(span) + 1)

    def compute_ema(initial_ema: float, prices: pd.Series) -> np.ndarray:
        values = pd.Series(
            np.concatenate([[initial_ema], prices.to_numpy(dtype=float)])
        )
        return (
            values.ewm(alpha=alpha, adjust=False, ignore_na=True).mean().to_numpy()[1:]
        )

    def calculate(frame, state):
        row_offset, ema = state
        row_no = np.arange(row_offset + 1, row_offset + len(frame) + 1)
        return frame.drop(columns="price").assign(
            row_no=row_no, ema=compute_ema(ema, frame["price"])
        )

    def summarise(frame):
        prices = frame["price"]
        return (
            len(frame),
            (1 - alpha) ** int(prices.count()),
            compute_ema(0.0, prices)[-1],
            compute_ema(math.nan, prices)[-1],
        )

    def advance(state, summary):
        (row_offset, ema), (row_count, slope, intercept, unseeded_ema) = state, summary
        return row_offset + row_count, (
            unseeded_ema if math.isnan(ema) else slope * ema + intercept
        )

    ticks = ticks.select("seq", "symbol", "ts", "price")
    schema = (
        StructType(ticks.drop("price").schema.fields[:])
        .add("row_no", "long")
        .add("ema", "double")
    )
    return apply_per_symbol(
        ticks, calculate, schema, state=RunningState((0, math.nan), summarise, advance)
    )
