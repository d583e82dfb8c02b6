"""Split neighbourhoods of similar documents into bounded-size tiles for pairwise comparison.

A neighbourhood is partitioned into blocks, and a tile compares one block with itself or with another block. In large
neighbourhoods, blocks follow the LSH forest's subtrees, and a document is sent only to tiles where it shares a
subtree with another document. A long chain of overlapping texts therefore has linear cost, and every pair of blocks
is compared in full only when all the documents are candidates for each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, least, pmod, xxhash64

from tickfolio.llm.forest import TIP_BITS, LSHForest, count_overlaps
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize

#: A document takes one extra slot in its block for each multiple of this many shingles.
SHINGLES_PER_SLOT = 2000
# Above this many candidate pairs per set, a tile is treated as dense and computes its full overlap matrix.
_SPARSE_PAIRS_PER_SET = 4


class Links(NamedTuple):
    """A tile's linked pairs, the smallest index in each set's connected component, and the `verified` pair count."""

    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray
    roots: np.ndarray
    verified: int


def block_count(block_rows: int) -> Column:
    """Return an aggregate expression for the number of `blocks` needed, based on each document's `shingles` count."""
    total_slots = F.sum(1 + floor(col("shingles") / SHINGLES_PER_SLOT))
    return least(ceil(total_slots / block_rows), count("*")).alias("blocks")


def assign_blocks_evenly(members: DataFrame) -> DataFrame:
    """Hash each member of a small neighbourhood to a `block`, and list all its `blocks` in `meets` for comparison."""
    return members.selectExpr(
        "*",
        "pmod(xxhash64(doc_id), blocks) AS block",
        "sequence(0L, blocks - 1) AS meets",
    )


def assign_blocks_by_subtree(
    members: DataFrame, labels: DataFrame, block_rows: int
) -> DataFrame:
    """Like `assign_blocks_evenly`, but compare each member only with the blocks it shares a subtree with, if any.

    Each member is assigned to a cell keyed by the smallest document hash across its subtrees. Each cell is then
    partitioned into blocks.
    """
    leaves = materialize(members.select("doc_id", "root").join(labels, "doc_id"))
    leaves = leaves.selectExpr("doc_id", "root", "explode(labels) AS label").selectExpr(
        "doc_id", f"xxhash64(root, shiftright(label, {TIP_BITS})) AS subtree"
    )
    subtrees = leaves.groupBy("subtree").agg(
        F.min(xxhash64("doc_id")).alias("leader"), count("*").alias("size")
    )
    leaves = materialize(
        Lookup(subtrees.filter("size > 1").drop("size"), "subtree").join(
            leaves, "inner"
        )
    )

    with_cells = materialize(
        members.join(
            leaves.groupBy("doc_id").agg(F.min("leader").alias("cell")), "doc_id"
        )
    )
    cells = Lookup(
        with_cells.groupBy("cell").agg(block_count(block_rows).alias("parts")), "cell"
    )
    block = xxhash64("cell", pmod(xxhash64("doc_id"), "parts"))
    with_blocks = (
        cells.join(with_cells).withColumn("block", block).drop("cell", "parts")
    )

    subtree_blocks = leaves.join(
        with_blocks.select("doc_id", "block"), "doc_id"
    ).groupBy("subtree")
    subtree_blocks = Lookup(
        subtree_blocks.agg(expr("sort_array(collect_set(block)) AS present")), "subtree"
    )
    candidate_blocks = expr("array_distinct(flatten(collect_set(present))) AS meets")
    return with_blocks.join(
        subtree_blocks.join(leaves).groupBy("doc_id").agg(candidate_blocks), "doc_id"
    )


def find_links(
    sets: Sequence[np.ndarray],
    pair_mask: np.ndarray,
    forest: LSHForest,
    spanning: bool = False,
) -> Links:
    """Find the shingle set pairs in `pair_mask` that are LSH candidates and meet the forest's Jaccard threshold.

    Candidates are verified incrementally, longest prefix first. If only a `spanning` set of links is needed, pairs
    that are already connected are skipped at shorter prefixes.
    """
    set_sizes = np.array([len(shingles) for shingles in sets])
    roots = np.arange(len(sets))
    passes_size_filter = set_sizes[:, None] / set_sizes >= forest.threshold
    pending = pair_mask & passes_size_filter & passes_size_filter.T
    links = [(roots[:0], roots[:0], np.zeros(0))]
    num_verified = 0
    overlap_matrix = None
    for left, right in forest.candidates(forest.labels(sets), pending):
        if overlap_matrix is None and len(left) > _SPARSE_PAIRS_PER_SET * len(sets):
            overlap_matrix = count_overlaps(sets)
        overlaps = (
            _count_pair_overlaps(sets, left, right)
            if overlap_matrix is None
            else overlap_matrix[left, right]
        )
        similarity = overlaps / (set_sizes[left] + set_sizes[right] - overlaps)
        is_match = similarity >= forest.threshold
        links.append((left[is_match], right[is_match], similarity[is_match]))
        roots = _merge_components(roots, left[is_match], right[is_match])
        num_verified = num_verified + len(left)
        if spanning:
            pending &= roots[:, None] != roots
    return Links(*map(np.concatenate, zip(*links)), roots, num_verified)


def _count_pair_overlaps(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            for a, b in zip(left, right)
        ]
    )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components in `roots` along the given edges and return the smallest member of each node's component."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
