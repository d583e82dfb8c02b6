"""Shingle sets and their MinHash LSH forest (Bawa, Condie and Ganesan, 2005), for the work inside tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tickfolio.llm.text import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    counts_to_offsets,
    ngram_hashes,
    mix_hashes,
)

_TIP_LEVELS, _LEVEL_BITS = 3, 4
#: The low bits of a label. They hold the levels of a trie below its shortest prefix.
TIP_BITS = _TIP_LEVELS * _LEVEL_BITS
_MAX_STEM_LENGTH = 16
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LSHForest:
    """`trees` prefix tries, each over its own string of a set's MinHash values.

    A leaf's path is packed into one 64-bit label, so that sorted labels are the trie's leaves in order and a
    subtree is a range of them. Prefixes are never shortened beyond the length at which the target recall is
    met, so the levels above that length are merged into a stem: the label's high bits.
    """

    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.recall(1) < self.target_recall:
            raise ValueError(
                "the threshold must be in (0, 1], with enough trees to reach the target recall"
            )

    def recall(self, prefix_length: int) -> float:
        """The chance that a pair just at the threshold shares a prefix of this length in some tree."""
        return 1 - (1 - self.threshold**prefix_length) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The prefix length at which shortening ends at the latest."""
        return next(
            length
            for length in range(_MAX_STEM_LENGTH, 0, -1)
            if self.recall(length) >= self.target_recall
        )

    def labels(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """The label of each set in each tree."""
        stem = self.shortest_prefix
        depth = self.shortest_prefix + _TIP_LEVELS
        paths = (
            _compute_minhashes(sets, self.trees * depth)
            .astype(np.uint64)
            .reshape(len(sets), self.trees, depth)
        )
        labels = mix_hashes(np.arange(1, self.trees + 1, dtype=np.uint64))
        for level in range(stem):
            labels = mix_hashes(labels + paths[:, :, level])
        for level in range(stem, depth):
            labels = labels << np.uint64(_LEVEL_BITS) | mix_hashes(
                paths[:, :, level]
            ) >> np.uint64(64 - _LEVEL_BITS)
        return labels.view(np.int64)

    def candidates(
        self, labels: np.ndarray, undecided: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each prefix length, from the longest: the `undecided` pairs of sets that now share a subtree.

        The pairs are drawn from the ranges of the sorted prefixes, and struck from `undecided`. The caller may strike
        more between two lengths. A set's prefixes are shortened only while it has an undecided partner, and only
        while the recall is short of the target.
        """
        length = self.shortest_prefix + _TIP_LEVELS
        while len(searching := np.flatnonzero(undecided.any(axis=1))):
            met = (count_overlaps(labels[searching]) > 0) & undecided[
                np.ix_(searching, searching)
            ]
            left, right = searching[np.array(np.nonzero(np.triu(met)))]
            undecided[left, right] = undecided[right, left] = False
            yield left, right
            if self.recall(length) >= self.target_recall:
                return
            labels, length = labels >> _LEVEL_BITS, length - 1


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The sorted, distinct 64-bit hashes of each text's runs of `shingle_words` words.

    A text with fewer words is one shingle, and so is, letter for letter, a text with none.
    """
    words = Words.split(texts, PUNCTUATION_SPLIT_TABLE)
    missing = np.maximum(shingle_words - words.counts, 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], missing), 0)
    bounds = counts_to_offsets(words.counts + missing)
    for wordless in np.flatnonzero(words.counts == 0):
        padded[bounds[wordless]] = xxhash.xxh3_64_intdigest(
            texts[wordless].as_py().encode()
        )
    shingles = ngram_hashes(padded, shingle_words)
    ordered = (
        np.sort(shingles[start : end - shingle_words + 1])
        for start, end in zip(bounds, bounds[1:])
    )
    return [own[run_start_mask(own)] for own in ordered]


def count_overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """How many shingles, or prefixes, each pair of different sets has in common.

    Sorted, the holders of each lie in one range. Short ranges are counted pair by pair, and long ones by products
    of 0/1 matrices.
    """
    shingles, count = np.concatenate(sets), len(sets)
    order = np.argsort(shingles)
    owners = np.repeat(np.arange(count, dtype=np.int32), [len(own) for own in sets])[
        order
    ]
    shingles = shingles[order]
    holders = np.diff(np.flatnonzero(run_start_mask(shingles)), append=len(shingles))
    is_common = holders > max(count // 32, 1)

    shared = np.zeros((count, count), np.int32)
    rare = np.flatnonzero(np.repeat((holders > 1) & ~is_common, holders))
    step = 1
    while len(rare := rare[rare + step < len(shingles)]):
        rare = rare[shingles[rare] == shingles[rare + step]]
        np.add.at(
            shared.ravel(),
            owners[rare].astype(np.int64) * count + owners[rare + step],
            np.int32(1),
        )
        step += 1
    shared = shared + shared.T

    owners = owners[np.repeat(is_common, holders)]
    holders = holders[is_common]
    bounds = counts_to_offsets(holders)
    for first in range(0, len(holders), _SHINGLE_BATCH_SIZE):
        part = holders[first : first + _SHINGLE_BATCH_SIZE]
        holds = np.zeros((count, len(part)), np.float32)
        holds[
            owners[bounds[first] : bounds[first + len(part)]],
            np.repeat(np.arange(len(part)), part),
        ] = 1
        shared += (holds @ holds.T).astype(np.int32)
    return shared


def run_start_mask(ordered: np.ndarray) -> np.ndarray:
    """Along the last axis, whether each value differs from the one before it."""
    starts = np.ones(ordered.shape, bool)
    np.not_equal(ordered[..., 1:], ordered[..., :-1], out=starts[..., 1:])
    return starts


def _compute_minhashes(sets: Sequence[np.ndarray], count: int) -> np.ndarray:
    """Shingles are already random, so each odd multiplier is a permutation of its own."""
    multipliers = (
        mix_hashes(mix_hashes(np.arange(1, count + 1, dtype=np.uint64))).astype(
            np.uint32
        )[:, None]
        | 1
    )
    minima = np.full((len(sets), count), np.iinfo(np.uint32).max, np.uint32)
    for own, shingles in zip(minima, sets):
        for part in np.array_split(
            shingles.astype(np.uint32), math.ceil(len(shingles) / _SHINGLE_BATCH_SIZE)
        ):
            np.minimum(own, (multipliers * part).min(axis=1), out=own)
    return minima
