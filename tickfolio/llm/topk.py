"""Exact top-k inner product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned once into shards of bounded size. Each task splits its shard into blocks and sorts
each block once, producing a list of candidates ordered by value for every dimension. All queries are then streamed
through the shard. A block's lists are scanned in lockstep from the top, giving a lower and an upper bound for each
score. A query stops early once no upper bound outside its current top k exceeds the k-th lower bound, or the k-th
score from earlier blocks. Exact scores are computed only for the top candidates, and Spark merges the per-shard
results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    floor,
    forall,
    row_number,
    transform,
    when,
)

from tickfolio.functions.columns import as_column

#: Number of vector components held in memory per task, at about 30 bytes each.
SHARD_COMPONENTS = 1 << 22
_QUERY_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 4096
_INITIAL_SCAN_SIZE = 256
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return floor(scale * x) for each component, or NULL if any component is NULL, NaN or infinite."""
    doubles = as_column(vector).cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_rows: int = 4096,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return each query's `k` highest inner products as query_id, rank (1-based), vec_id and score.

    Both inputs need `vec_id` and `vector`, an array of integers; other columns are ignored. A candidate with
    the same id as the query is excluded, and ties go to the smaller id. Rows with a NULL id, vector or vector
    component are dropped. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are
    zero-padded. Scores are clamped to the range of a long. If either input is empty, no rows are returned.
    Block and shard sizes do not affect the result.
    """
    if min(k, block_rows, shard_components) < 1:
        raise ValueError("k, block_rows and shard_components must be at least 1")
    num_rows, num_dims = candidates.select(
        count("*"), F.max(array_size("vector"))
    ).first()
    parallelism = min(
        candidates.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_rows / block_rows),
    )
    num_shards = max(
        math.ceil(num_rows * (num_dims or 0) / shard_components), parallelism, 1
    )

    sharded_candidates = _prepare_vectors(candidates).selectExpr(
        "*", "false AS asks", f"int(pmod(xxhash64(vec_id), {num_shards})) AS shard"
    )
    replicated_queries = _prepare_vectors(queries).selectExpr(
        "*", "true AS asks", f"explode(sequence(0, {num_shards - 1})) AS shard"
    )
    shard_results = (
        sharded_candidates.union(replicated_queries)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("asks", "vec_id")
        .mapInArrow(
            partial(_search_shard, k=k, block_rows=block_rows),
            "query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id before sharding, since duplicates would all hash to one shard."""
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_vectors = typed_vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _search_shard(
    batches: Iterator[pa.RecordBatch], k: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Buffer the candidates, then stream the queries against them. Candidates must come first, by ascending id."""
    candidate_batches = []
    for batch in batches:
        candidate_batches.append(batch.slice(0, batch["asks"].false_count))
        if batch["asks"].true_count:
            batches = chain([batch.slice(len(candidate_batches[-1]))], batches)
            break
    if not any(map(len, candidate_batches)):
        return
    candidates = pa.concat_batches(candidate_batches)
    candidate_ids = candidates["vec_id"].to_numpy()
    num_dims = max(candidates["vector"].value_lengths().to_numpy().max(), 1)
    shard = Shard(_to_padded_matrix(candidates["vector"], num_dims), block_rows)
    for batch in batches:
        for offset in range(0, len(batch), _QUERY_BATCH_SIZE):
            query_batch = batch.slice(offset, _QUERY_BATCH_SIZE)
            # Fetch one extra result, since the query may match itself.
            rows, scores, _ = shard.search(
                _to_padded_matrix(query_batch["vector"], num_dims), k + 1
            )
            query_ids = np.broadcast_to(
                query_batch["vec_id"].to_numpy()[:, None], rows.shape
            )
            not_self = candidate_ids[rows] != query_ids
            scores = np.clip(scores[not_self], _INT64_INFO.min, _INT64_INFO.max).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids[not_self],
                    "vec_id": candidate_ids[rows][not_self],
                    "score": scores,
                }
            )


def _to_padded_matrix(vectors: pa.Array, num_dims: int) -> np.ndarray:
    """Zero-pad or truncate the vectors to `num_dims`. Truncated components would only be multiplied by zero."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=num_dims)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :num_dims]


def _max_magnitude(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()), 1)


def _select_exact_dtype(largest: int) -> type:
    """Return the fastest dtype that exactly represents every integer up to `largest`."""
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else object


class Shard:
    """The rows of an integer matrix, indexed as consecutive `SortedLists` blocks."""

    def __init__(self, values: np.ndarray, block_rows: int):
        self.values = values
        self._reach = values.shape[1] * _max_magnitude(values)
        starts = range(0, len(values), block_rows)
        self.blocks = {
            start: SortedLists(values[start : start + block_rows]) for start in starts
        }

    def search(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top `k` rows, their scores and the fraction scanned. Ties go to earlier rows."""
        dtype = _select_exact_dtype(self._reach * _max_magnitude(queries))
        queries, total_depths = queries.astype(dtype), np.zeros(len(queries))
        rows, scores = np.empty((len(queries), 0), np.int64), np.empty(
            (len(queries), 0), dtype
        )
        for start, block in self.blocks.items():
            top_rows, depths = block.leaders(
                queries, k, scores[:, -1] if scores.shape[1] == k else None
            )
            block_scores = np.full(top_rows.shape, -np.inf, dtype)
            query_idx, slot_idx = np.nonzero(top_rows >= 0)
            vectors = self.values[start + top_rows[query_idx, slot_idx]].astype(dtype)
            block_scores[query_idx, slot_idx] = (queries[query_idx] * vectors).sum(
                axis=1
            )
            rows, scores = np.hstack([rows, start + top_rows]), np.hstack(
                [scores, block_scores]
            )
            top_idx = np.lexsort((rows, -scores))[:, : min(k, start + len(block.rows))]
            rows, scores = (
                np.take_along_axis(merged, top_idx, axis=1) for merged in (rows, scores)
            )
            total_depths += depths
        return rows, scores, total_depths / len(self.values)


class SortedLists:
    """Two descending lists per dimension: the values, and the negated values used for negative weights."""

    def __init__(self, values: np.ndarray):
        downcast = values.astype(np.min_scalar_type(-_max_magnitude(values) - 1))
        signed = np.hstack([downcast, -downcast])
        self.rows = np.argsort(-signed, axis=0, kind="stable").astype(
            np.min_scalar_type(len(values))
        )
        self.values = np.take_along_axis(signed, self.rows, axis=0)

    def leaders(
        self, queries: np.ndarray, k: int, min_scores: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` rows (unordered) and its scan depth. Ties go to earlier rows.

        Rows that cannot exceed the query's entry in `min_scores` may be pruned. Unfilled slots are set to -1.
        """
        weights = np.maximum(np.hstack([queries, -queries]), 0)
        top_rows = np.full((len(queries), k), -1)
        depths = np.zeros(len(queries), np.int64)
        for depth, lower_bounds, upper_bounds in self._readings(weights.dtype):
            active_idx = np.flatnonzero(depths == 0)
            thresholds = (
                _kth_highest(weights[active_idx] @ lower_bounds.T, k) - 1
                if min_scores is None
                else min_scores[active_idx]
            )
            # If the first few rows alone contain more than k candidates, skip the full check and scan deeper.
            exceeds_k = (
                weights[active_idx] @ upper_bounds[:_INITIAL_SCAN_SIZE].T
                > thresholds[:, None]
            ).sum(axis=1) > k
            should_check = ~exceeds_k | (depth == len(self.rows))
            check_idx = active_idx[should_check]
            top_rows[check_idx], is_final = _select_top_candidates(
                weights[check_idx],
                lower_bounds,
                upper_bounds,
                thresholds[should_check],
                k,
            )
            depths[check_idx[is_final]] = depth
            if depths.all():
                break
        return top_rows, depths

    def _readings(
        self, dtype: np.dtype
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Scan the lists in strides, yielding the depth and each row's lower and upper bound in every list."""
        num_rows, depth = len(self.rows), 0
        seen = np.zeros(self.rows.shape, bool)
        lower_bounds = np.tile(self.values[-1].astype(dtype), (num_rows, 1))
        while depth < num_rows:
            # Strides double up to the middle of the lists and halve after it.
            stride = max(min(depth, (num_rows - depth) // 2), math.ceil(num_rows / 16))
            scan_slice = slice(depth, depth := min(depth + stride, num_rows))
            entries = self.values[scan_slice].astype(dtype)
            np.put_along_axis(seen, self.rows[scan_slice], True, axis=0)
            np.put_along_axis(lower_bounds, self.rows[scan_slice], entries, axis=0)
            yield depth, lower_bounds, np.where(seen, lower_bounds, entries[-1])


def _kth_highest(scores: np.ndarray, k: int) -> np.ndarray:
    kth_idx = max(scores.shape[1] - k, 0)
    return np.partition(scores, kth_idx, axis=1)[:, kth_idx]


def _select_top_candidates(
    weights: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` rows by lower bound, and whether that selection is final.

    Only rows whose upper bound exceeds the query's threshold are considered.
    """
    upper_scores = weights @ upper_bounds.T
    query_idx, row_idx = np.divmod(
        np.flatnonzero(upper_scores > thresholds[:, None]), len(upper_bounds)
    )
    pair_batches = np.array_split(
        np.arange(len(row_idx)), len(row_idx) // _PAIR_BATCH_SIZE + 1
    )
    lower_scores = np.concatenate(
        [
            (weights[query_idx[batch]] * lower_bounds[row_idx[batch]]).sum(axis=1)
            for batch in pair_batches
        ]
    )
    order = np.lexsort((-lower_scores, query_idx))
    row_idx, lower_scores, group_start = (
        row_idx[order],
        lower_scores[order],
        np.searchsorted(query_idx, query_idx),
    )
    rank = np.arange(len(row_idx)) - group_start
    in_top_k = rank < k
    top_rows = np.full((len(weights), k), -1)
    top_rows[query_idx[in_top_k], rank[in_top_k]] = row_idx[in_top_k]

    kth_idx = group_start[~in_top_k] + k - 1
    rest_upper = upper_scores[query_idx[~in_top_k], row_idx[~in_top_k]]
    may_outrank = (rest_upper > lower_scores[kth_idx]) | (
        (rest_upper == lower_scores[kth_idx]) & (row_idx[~in_top_k] < row_idx[kth_idx])
    )
    return (
        top_rows,
        np.bincount(query_idx[~in_top_k][may_outrank], minlength=len(weights)) == 0,
    )
