"""Bin-pack document pieces into as few training sequences as possible.

Pieces are hash-partitioned into shards of bounded size, each with a representative sample of lengths. Each shard
is packed with best-fit decreasing and then improved by local search. An underfull sequence takes a piece from an
emptier one, or swaps pieces one for one, two for one or one for two, whenever that increases its load. Each step
increases the sum of squared loads, which gradually empties and eliminates the least-loaded sequences.

To use spare capacity across shards, the least-loaded sequences of several shards are merged into a new shard and
repacked with the same search. This repeats until a single shard remains.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickfolio.functions.columns import quoted_columns, unique_column_name
from tickfolio.plans import sizes
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_as_parquet,
)

#: The lengths of the pieces in one sequence.
Bin = list[int]
#: A shard larger than this multiple of the target size is considered skewed and is redistributed.
SHARD_OVERFLOW_FACTOR = 2
#: Number of shards whose least-loaded sequences are merged into one new shard.
POOLING_FACTOR = 4


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, shard_pieces: int = 25_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`. Pieces in a sequence are contiguous from offset 0.

    `pieces` must have doc_id, piece and length, as returned by `tokenize_into_pieces`. Existing `sequence_id` and
    `offset` columns are replaced; other columns pass through. Every row is packed, including duplicates and NULL
    IDs, and empty input produces empty output. Raises ValueError if a length is NULL or outside 1 to `capacity`.
    Ties in length are broken by ID and piece, so the result is independent of input partitioning unless enough
    rows share an ID to overflow a shard.
    """
    pieces = pieces.drop("sequence_id", "offset")
    valid_count = count_if(col("length").between(1, capacity))
    materialized, metrics = materialize_with_metrics(
        pieces, pieces=F.count("*"), fitting=valid_count
    )
    if metrics["fitting"] != metrics["pieces"]:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    num_shards = max(1, math.ceil(metrics["pieces"] / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        bin_indices, offsets = assign_bins(shard["length"].to_numpy(), capacity)
        return build_output(
            shard, bin_indices * num_shards + shard["shard"].to_numpy(), offsets
        )

    def repack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        sequence_ids, starts = np.unique(
            shard["sequence_id"].to_numpy(), return_index=True
        )
        lengths = shard["length"].to_numpy()
        bins = improve_packing(
            [items.tolist() for items in np.split(lengths, starts[1:])], capacity
        )
        bin_indices, offsets = _get_bin_placements(
            lengths,
            min(
                bins,
                improve_packing(
                    best_fit_decreasing(lengths.tolist(), capacity), capacity
                ),
                key=len,
            ),
        )
        return build_output(shard, sequence_ids[bin_indices], offsets)

    def build_output(
        shard: pa.Table, sequence_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.Table:
        repack_mask = _emptiest_sequence_mask(
            sequence_ids,
            shard["length"].to_numpy(),
            capacity,
            shard_pieces // POOLING_FACTOR,
        )
        passthrough_cols = {name: shard[name] for name in ("shard", "row", "length")}
        return pa.table(
            {
                **passthrough_cols,
                "sequence_id": sequence_ids,
                "offset": offsets,
                "loose": repack_mask,
            }
        )

    sharded = _assign_shards(materialized, num_shards, shard_pieces)
    schema = StructType([sharded.schema[name] for name in ("shard", "row", "length")])
    schema = (
        schema.add("sequence_id", "long").add("offset", "long").add("loose", "boolean")
    )
    packed = (
        sizes.repartition_for_fanout(sharded, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    finalized, num_pools = [], num_shards
    while num_pools > 1:
        packed = materialize(packed)
        num_pools = math.ceil(num_pools / POOLING_FACTOR)
        finalized.append(packed.filter("NOT loose"))
        pooled = packed.filter("loose").withColumn("shard", col("shard") % num_pools)
        packed = (
            sizes.repartition_for_fanout(pooled, "shard")
            .groupBy("shard")
            .applyInArrow(repack_shard, schema)
        )
    return functools.reduce(DataFrame.union, finalized, packed).select(
        "row.*", "sequence_id", "offset"
    )


def pack_with_ids(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Run `pack_pieces` on pieces with token `ids`, which are staged in Parquet and joined back after packing."""
    join_key = unique_column_name("piece_id", pieces)
    staged = materialize_as_parquet(
        pieces.drop("sequence_id", "offset").withColumn(
            join_key, monotonically_increasing_id()
        )
    )
    placements = pack_pieces(
        staged.select(join_key, "doc_id", "piece", "length"), capacity
    ).select(join_key, "sequence_id", "offset")
    return (
        Lookup(placements, join_key)
        .join(staged)
        .select(
            *quoted_columns(staged, join_key, "ids"), "sequence_id", "offset", "ids"
        )
    )


def _emptiest_sequence_mask(
    sequence_ids: np.ndarray, lengths: np.ndarray, capacity: int, target_pieces: int
) -> np.ndarray:
    """Flag pieces in the least-loaded underfull sequences, adding whole sequences until `target_pieces` is reached."""
    _, bin_indices, counts = np.unique(
        sequence_ids, return_inverse=True, return_counts=True
    )
    loads = np.bincount(bin_indices, lengths)
    order = np.argsort(loads, kind="stable")
    selected = np.empty(len(order), bool)
    selected[order] = np.cumsum(counts[order]) - counts[order] < max(target_pieces, 1)
    return (selected & (loads < capacity))[bin_indices]


def _assign_shards(
    materialized: DataFrame, num_shards: int, shard_pieces: int
) -> DataFrame:
    """Wrap each piece in a `row` struct and assign a `shard` by hashing its key, or its position for skewed shards."""

    def shard_by(*keys: str) -> Column:
        return pmod(xxhash64(*keys), lit(num_shards))

    row = struct(*quoted_columns(materialized)).alias("row")
    sharded = materialized.select(
        shard_by("doc_id", "piece").alias("shard"), row, "doc_id", "piece", "length"
    )
    if num_shards <= SHARD_OVERFLOW_FACTOR:
        return sharded
    counts = sharded.groupBy("shard").agg(F.count("*").alias("pieces"))
    skewed_shards = Lookup(
        counts.filter(col("pieces") > SHARD_OVERFLOW_FACTOR * shard_pieces),
        "shard",
        shards=F.count("*"),
    )
    if not skewed_shards.figures["shards"]:
        return sharded
    # The input is checkpointed, so row positions are stable across task retries.
    flagged = skewed_shards.join(
        sharded.withColumn("place", monotonically_increasing_id())
    )
    shard = when(col("pieces").isNull(), col("shard")).otherwise(shard_by("place"))
    return flagged.withColumn("shard", shard).select(sharded.columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, plus `doc_ids` and `lengths` for attention masks."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def assign_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack `lengths` into bins and return the bin index and offset of each item."""
    return _get_bin_placements(
        lengths,
        improve_packing(best_fit_decreasing(lengths.tolist(), capacity), capacity),
    )


def _get_bin_placements(
    lengths: np.ndarray, bins: list[Bin]
) -> tuple[np.ndarray, np.ndarray]:
    slots = sorted(
        (length, bin_index, end - length)
        for bin_index, items in enumerate(bins)
        for length, end in zip(items, itertools.accumulate(items))
    )
    placements = np.empty((len(lengths), 3), np.int64)
    placements[np.argsort(lengths, kind="stable")] = slots
    return placements[:, 1], placements[:, 2]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the fullest bin with enough remaining capacity."""
    bins: list[Bin] = []
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    residuals: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect.bisect_left(residuals, length)
        if best_fit_index < len(residuals):
            residual = residuals.pop(best_fit_index)
            items = bins_by_residual[residual].pop()
        else:
            residual, items = capacity, []
            bins.append(items)
        items.append(length)
        if residual > length:
            bisect.insort(residuals, residual - length)
            bins_by_residual[residual - length].append(items)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap pieces until no swap increases the sum of squared loads or the bin count reaches its lower bound."""
    lower_bound = math.ceil(sum(map(sum, bins)) / capacity)
    bins = [list(items) for items in bins]
    while len(bins) > lower_bound and _run_exchange_pass(
        [items for items in bins if sum(items) < capacity], capacity
    ):
        bins = [items for items in bins if items]
    return bins


def _run_exchange_pass(underfull_bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, by swapping with later bins. Return whether any piece moved."""
    underfull_bins.sort(key=sum, reverse=True)
    candidates = _SwapCandidates(underfull_bins)
    moved = False
    for bin_index, items in enumerate(underfull_bins):
        candidates.withdraw(bin_index)
        while items and (exchange := candidates.best_exchange(items, capacity)):
            outgoing, donor_index, incoming = exchange
            _exchange(items, outgoing, incoming)
            _exchange(underfull_bins[donor_index], incoming, outgoing)
            candidates.renew(donor_index)
            moved = True
    return moved


def _exchange(items: Bin, outgoing: tuple[int, ...], incoming: tuple[int, ...]) -> None:
    for length in outgoing:
        items.remove(length)
    items.extend(incoming)


def _subsets_by_total(items: Bin) -> dict[int, tuple[int, ...]]:
    """Map each total length reachable with one or two of a bin's pieces to one such subset."""
    if len(items) > 8:
        items = [
            length
            for length, count in Counter(items).items()
            for _ in range(min(count, 2))
        ]
    return {a + b: (a, b) for a, b in itertools.combinations(items, 2)} | {
        length: (length,) for length in items
    }


class _SwapCandidates:
    """Swappable subsets indexed by total length. Each entry is a stack with the least-loaded bin's subset on top."""

    def __init__(self, bins: list[Bin]):
        self.bins = bins
        self.versions = [0] * len(bins)
        self.by_total: dict[int, list[tuple[int, int, tuple[int, ...]]]] = defaultdict(
            list
        )
        self.total_bits = 0
        for bin_index in range(len(bins)):
            self.renew(bin_index)

    def withdraw(self, bin_index: int) -> None:
        self.versions[bin_index] += 1

    def renew(self, bin_index: int) -> None:
        self.withdraw(bin_index)
        for total, subset in _subsets_by_total(self.bins[bin_index]).items():
            self.by_total[total].append((bin_index, self.versions[bin_index], subset))
            self.total_bits |= 1 << total

    def best_exchange(
        self, items: Bin, capacity: int
    ) -> tuple[tuple[int, ...], int, tuple[int, ...]] | None:
        """Return the swap that adds the most load to `items` as (outgoing, donor index, incoming), or None."""
        load, best_gain, best_swap = sum(items), 0, None
        for outgoing_total, outgoing in {0: (), **_subsets_by_total(items)}.items():
            if load + best_gain == capacity:
                break
            incoming_total = self._largest_up_to(outgoing_total + capacity - load)
            if incoming_total - outgoing_total > best_gain:
                donor_index, _, incoming = self.by_total[incoming_total][-1]
                if load + incoming_total - outgoing_total > sum(self.bins[donor_index]):
                    best_gain = incoming_total - outgoing_total
                    best_swap = (outgoing, donor_index, incoming)
        return best_swap

    def _largest_up_to(self, limit: int) -> int:
        """Return the largest available total up to `limit`, or -1. Stale candidates are removed lazily."""
        while (total := (self.total_bits & ((2 << limit) - 1)).bit_length() - 1) > 0:
            candidates = self.by_total[total]
            while candidates and candidates[-1][1] != self.versions[candidates[-1][0]]:
                candidates.pop()
            if candidates:
                break
            self.total_bits ^= 1 << total
        return total
