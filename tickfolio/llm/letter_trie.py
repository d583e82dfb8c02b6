"""Task-local, array-backed operations on a trie of words keyed by letter-group counts.

Letters are grouped by code point. A word's *vector* packs its per-group counts into one integer, with the first
group in the most significant bits. Sorted vectors form the leaves of a trie whose n-th level branches on the n-th
count, and a node is the range of integers that share a prefix.

A single edit decrements at most one count and increments at most one, even when counts saturate at their maximum.
Each search therefore has a budget of one decrement and one increment. A path may only increment after it has
decremented, so each pair of leaves is searched in one direction and found once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickfolio.llm.text import (
    counts_to_offsets,
    concat_ranges,
    mix_hashes,
    to_utf8_bytes,
)

GROUPS, _COUNT_BITS = 21, 3
_MAX_COUNT = 2**_COUNT_BITS - 1
_LETTER_BATCH_SIZE = 1 << 20
_RADIX = np.uint64(0x9E3779B97F4A7C15)

#: Takes each node's lowest and highest vector and returns a descend mask, a terminal mask and the result per node.
Visitor = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class EncodedWords:
    """Words stored as a flat array of code points, with each word's start offset and length."""

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> EncodedWords:
        """Decode an array of strings into code points."""
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        letters = np.frombuffer(
            to_utf8_bytes(words)[0].decode().encode("utf-32-le"), np.uint32
        )
        return cls(letters, counts_to_offsets(lengths)[:-1], lengths)

    def vectors(self) -> np.ndarray:
        """Return each word's packed count vector, which identifies its leaf in the trie."""
        flat_indices = (
            np.repeat(np.arange(len(self.lengths)) * GROUPS, self.lengths)
            + self.letters % GROUPS
        )
        counts = np.bincount(
            flat_indices, minlength=len(self.lengths) * GROUPS
        ).reshape(-1, GROUPS)
        return (
            np.minimum(counts, _MAX_COUNT) << _COUNT_BITS * np.arange(GROUPS)[::-1]
        ).sum(axis=1)

    def one_edit_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check pairs of distinct words for edit distance 1, using their common prefix and suffix lengths."""
        left_lengths = self.lengths[left]
        right_lengths = self.lengths[right]
        max_common = np.where(
            np.abs(left_lengths - right_lengths) <= 1,
            np.minimum(left_lengths, right_lengths),
            0,
        )
        left = self.starts[left]
        right = self.starts[right]
        common_lengths = self._agreement(left, right, max_common, 1)
        common_lengths += self._agreement(
            left + left_lengths - 1,
            right + right_lengths - 1,
            max_common - common_lengths,
            -1,
        )
        return common_lengths == np.maximum(left_lengths, right_lengths) - 1

    def gap_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash each word with a wildcard replacing each letter, inserted before each letter, and appended.

        Returns the hashes and their word indices. Words at edit distance 1 share a hash. All hashes are computed
        from prefix sums in linear time.
        """
        word_ids = np.arange(len(self.lengths))
        letter_word_ids = np.repeat(word_ids, self.lengths)
        powers = np.cumprod(np.full(self.lengths.max(initial=0), _RADIX))
        terms = (
            mix_hashes(self.letters + np.uint64(1))
            * powers[concat_ranges(np.zeros_like(word_ids), self.lengths)]
        )
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))
        word_hashes = sums[self.starts + self.lengths] - sums[self.starts]
        prefix_hashes = sums[:-1] - sums[self.starts[letter_word_ids]]
        hashes = (
            word_hashes[letter_word_ids] - terms,
            prefix_hashes + (word_hashes[letter_word_ids] - prefix_hashes) * _RADIX,
            word_hashes,
        )
        return np.concatenate(hashes).view(np.int64), np.concatenate(
            (letter_word_ids, letter_word_ids, word_ids)
        )

    def _agreement(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray, direction: int
    ) -> np.ndarray:
        """Count consecutive matching letters from these offsets, up to `limit`. The stride doubles as pairs finish."""
        match_lengths = np.zeros_like(limit)
        pending = np.flatnonzero(limit)
        offset = 0
        stride = 1
        while len(pending):
            steps = direction * (offset + np.arange(stride)[:, None])
            matches = self.letters.take(left[pending] + steps, mode="clip")
            matches = matches == self.letters.take(right[pending] + steps, mode="clip")
            pending = pending[matches[0]]
            matches = matches[:, matches[0]]
            match_lengths[pending] = np.minimum(
                offset + np.logical_and.accumulate(matches).sum(axis=0), limit[pending]
            )
            offset += stride
            pending = pending[match_lengths[pending] == offset]
            stride = min(2 * stride, _LETTER_BATCH_SIZE // (len(pending) + 1) + 1)
        return match_lengths


def find_reachable_shards(
    vectors: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Search the upper levels of a trie sharded at `boundaries` and return reachable (query index, shard) pairs."""

    def visit(
        low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first_shard = np.searchsorted(boundaries, low, "right")
        last_shard = np.searchsorted(boundaries, high, "right")
        return first_shard < last_shard, first_shard == last_shard, first_shard

    num_shards = len(boundaries) + 1
    encoded_pairs = [
        query_ids * num_shards + shard
        for query_ids, shard in _search_trie(visit, np.arange(len(vectors)), vectors)
    ]
    return np.divmod(
        np.unique(np.concatenate([np.zeros(0, np.int64), *encoded_pairs])), num_shards
    )


def find_reachable_leaves(
    vectors: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search the trie of sorted `leaves`, yielding (query indices, leaf indices) one branch at a time."""

    def visit(
        low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first_leaf = np.searchsorted(leaves, low)
        exists = (first_leaf < len(leaves)) & (
            leaves.take(first_leaf, mode="clip") <= high
        )
        return exists & (low < high), exists & (low == high), first_leaf

    return (
        _search_trie(visit, np.arange(len(vectors)), vectors)
        if len(leaves)
        else iter(())
    )


def _search_trie(
    visit: Visitor,
    query_ids: np.ndarray,
    paths: np.ndarray,
    depth: int = 0,
    decrements_left: int = 1,
    increments_left: int = 1,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run a vectorized depth-first search for queries with the same budget. `paths` holds their edited vectors."""
    suffix_mask = (1 << _COUNT_BITS * (GROUPS - depth)) - 1
    should_descend, is_terminal, results = visit(
        paths & ~suffix_mask, paths | suffix_mask
    )
    if is_terminal.any():
        yield query_ids[is_terminal], results[is_terminal]
    query_ids = query_ids[should_descend]
    paths = paths[should_descend]
    unit = (suffix_mask + 1) >> _COUNT_BITS
    if not len(query_ids):
        return
    yield from _search_trie(
        visit, query_ids, paths, depth + 1, decrements_left, increments_left
    )
    if decrements_left:
        can_edit = paths & unit * _MAX_COUNT > 0
        yield from _search_trie(
            visit,
            query_ids[can_edit],
            paths[can_edit] - unit,
            depth + 1,
            0,
            increments_left,
        )
    elif increments_left:
        can_edit = paths & unit * _MAX_COUNT < unit * _MAX_COUNT
        yield from _search_trie(
            visit, query_ids[can_edit], paths[can_edit] + unit, depth + 1, 0, 0
        )
