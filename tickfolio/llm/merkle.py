"""Build a Merkle manifest of a dataset: one root hash for all rows, and an inclusion proof for each row.

Each source has a tree over its rows, and a top-level tree combines the sources' subroots. A *superblock* is a subtree
of a few thousand consecutive leaves. Only the nodes above the superblocks are stored. To generate proofs, each
superblock's leaves are cogrouped with the few stored sibling groups on its path to the root. One task then hashes
the superblock, concatenates the inner and outer parts of its proofs and folds them. Proofs, which are far larger
than the leaves, are therefore never shuffled, and a skewed source is spread over as many tasks as it has superblocks.

A manifest can be stored alongside its dataset and used later to audit copies of the data or to diff two releases.
A diff compares only the superblocks whose digests differ.

Digests are SHA-256 in lower-case hex. A parent node is the hash of its children's concatenated hex digests.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)

from tickfolio.functions.columns import quoted
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.numbering import with_rank
from tickfolio.plans.scratch import materialize
from tickfolio.plans.sizes import repartition_for_fanout
from tickfolio.sources import folders

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_SOURCES_TREE_ID = -1
_PROOF_SCHEMA = (
    "doc_id string, leaf string, subroot string, root string, before array<string>, after array<string>,"
    " folded_root string"
)


def compute_leaf_digests(
    documents: DataFrame, columns: Sequence[str] = LEAF_COLUMNS
) -> DataFrame:
    """Return each row's `doc_id`, `source` and `leaf` digest. This small table is enough to rebuild a manifest.

    The digest covers the full values of `columns`, each encoded as its length in UTF-8 bytes, a colon and its text.
    NULL is encoded as `-` to distinguish it from an empty string. Other columns are ignored.
    """

    def encode_column(name: str) -> Column:
        text = col(quoted(name)).cast("string")
        return coalesce(
            concat(octet_length(text).cast("string"), lit(":"), text), lit("-")
        )

    leaf = sha2(concat(*map(encode_column, columns)), 256).alias("leaf")
    return documents.select(
        col("doc_id").cast("long"), col("source").cast("string"), leaf
    )


def fold_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its `proof`. Comparing it with a trusted root is enough to verify a row."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


class Manifest:
    """The Merkle trees of a dataset, built by `MerkleManifest` or loaded by `read_manifest`.

    `sources` maps each source to a tree ID, and `leaves` holds each leaf's tree ID (`tree`) and index (`place`).
    `source_levels` are the source trees' levels above the superblocks, and `top_levels` are the levels of the
    top-level tree.
    """

    def __init__(
        self,
        arity: int,
        superblock_levels: int,
        sources: Lookup,
        leaves: DataFrame,
        source_levels: list[DataFrame],
        top_levels: list[DataFrame],
    ):
        self._arity = arity
        self._inner_levels = superblock_levels
        self._sources = sources
        self._leaves = leaves
        self._source_levels = source_levels
        self._top_levels = top_levels
        self._subroots = source_levels[-1]
        self.root: str | None = top_levels[-1].select(F.max("digest")).first()[0]

    def subroots(self) -> DataFrame:
        """Return the `leaf_count` and `subroot` of each `source`. Compare these to find which sources have changed."""
        source_roots = self._sources.table.join(
            self._subroots.select("tree", "digest"), "tree"
        )
        return source_roots.selectExpr(
            "origin.source", "width AS leaf_count", "digest AS subroot"
        )

    def proofs(self) -> DataFrame:
        """Return one row per leaf with `doc_id`, `leaf`, `subroot`, `root` and the `proof` to pass to `fold_proof`.

        The proof has one step per level up to the root, holding the sibling digests `before` and `after` the
        leaf's ancestor at that level.
        """
        return self._exchange(
            self._leaves.selectExpr("*", "string(NULL) AS presented")
        ).drop("folded_root")

    def audit(self, actual_leaves: DataFrame) -> DataFrame:
        """Verify a copy's `compute_leaf_digests` output and return the `proofs` with `folded_root` and `verified`.

        Each proof is folded from the copy's leaf with the same `doc_id`, and is `verified` if the result equals the
        root. If several leaves share an ID (including NULL), the unchanged one is used, or else the smallest. If the
        ID is missing from the copy, `folded_root` is NULL. See `unlisted` for rows added to the copy.
        """
        join_key = struct("doc_id").alias("key")
        exact_lookup = Lookup(
            actual_leaves.select(
                join_key, "leaf", lit(True).alias("unchanged")
            ).distinct(),
            "key",
            "leaf",
        )
        fallback_lookup = Lookup(
            exact_lookup.table.groupBy("key").agg(F.min("leaf").alias("presented")),
            "key",
        )
        joined = fallback_lookup.shuffled().join(
            exact_lookup.shuffled().join(self._leaves.select("*", join_key))
        )
        return self._exchange(
            joined.withColumn("presented", expr("if(unchanged, leaf, presented)"))
        ).withColumn("verified", col("folded_root").eqNullSafe(lit(self.root)))

    def unlisted(self, actual_leaves: DataFrame) -> DataFrame:
        """Return a copy's distinct leaf digest rows that are not in the manifest, i.e. its new and modified rows."""
        return actual_leaves.distinct().join(
            self._leaves.select("leaf").distinct(), "leaf", "left_anti"
        )

    def changes_since(self, baseline: Manifest) -> DataFrame:
        """Diff against `baseline`, returning the signed row count change (`copies`) per `source`, `doc_id` and `leaf`.

        An updated row appears as a removed leaf and an added leaf. Identical manifests return no rows. Only leaves in
        changed superblocks are shuffled, but an insert or delete shifts all later rows of the same source.
        """
        if (self._arity, self._inner_levels) != (
            baseline._arity,
            baseline._inner_levels,
        ):
            raise ValueError(
                "only manifests with the same arity and superblocks can be compared"
            )
        added = self._leaves_outside(baseline).withColumn("copies", lit(1))
        removed = baseline._leaves_outside(self).withColumn("copies", lit(-1))
        net_changes = (
            added.union(removed)
            .groupBy("source", "doc_id", "leaf")
            .agg(F.sum("copies").alias("copies"))
        )
        return net_changes.where("copies != 0")

    def write(self, folder: str) -> None:
        """Write the trees as Parquet and the root in a JSON header to a new `folder`. Valid only once complete."""
        spark = self._leaves.sparkSession
        if folders.exists(spark, folder):
            raise FileExistsError(f"a manifest is never replaced, and {folder} exists")
        tables = {"sources": self._sources.table, "leaves": self._leaves}
        tables |= {
            f"source_levels/{n}": nodes for n, nodes in enumerate(self._source_levels)
        }
        tables |= {f"top_levels/{n}": nodes for n, nodes in enumerate(self._top_levels)}
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}", compression="zstd")
        header = {
            "root": self.root,
            "arity": self._arity,
            "superblock_levels": self._inner_levels,
        }
        header |= {
            "source_levels": len(self._source_levels),
            "top_levels": len(self._top_levels),
        }
        header["schemas"] = {
            name: df.schema.toNullable().toDDL() for name, df in tables.items()
        }
        spark.range(1, numPartitions=1).select(lit(json.dumps(header))).write.text(
            f"{folder}/header"
        )
        folders.mark_finished(spark, folder)

    def _superblocks(self) -> DataFrame:
        """Return the `digest` of every `superblock`, with its `tree` and `origin`."""
        children_expr = (
            "posexplode(coalesce(children, array(digest))) AS (position, digest)"
        )
        nodes = self._sources.by("tree").join(
            self._source_levels[0].selectExpr("tree", "place", children_expr), "inner"
        )
        return nodes.selectExpr(
            "origin",
            "tree",
            f"place * {self._arity} + position AS superblock",
            "digest",
        )

    def _leaves_outside(self, other: Manifest) -> DataFrame:
        """Return the leaves of superblocks that have no match in `other` on source, position and digest."""
        unmatched = self._superblocks().join(
            other._superblocks().hint("merge"),
            ["origin", "superblock", "digest"],
            "left_anti",
        )
        changed = Lookup(
            unmatched.select("tree", "superblock", "origin.source"),
            "tree",
            "superblock",
        )
        leaves = self._leaves.selectExpr(
            "*", f"place div {self._arity**self._inner_levels} AS superblock"
        )
        return changed.join(leaves, "inner").select("source", "doc_id", "leaf")

    def _outer_runs(self) -> DataFrame:
        """For each superblock and `level` above it, return its ancestor's sibling group (`children`) and `position`."""
        arity = self._arity
        superblock_size = self._arity**self._inner_levels
        ancestors = [
            ("tree", f"superblock div {arity**n}")
            for n in range(len(self._source_levels))
        ]
        ancestors += [
            (f"{_SOURCES_TREE_ID}L", f"tree div {arity**n}")
            for n in range(len(self._top_levels))
        ]
        steps_expr = ", ".join(
            f"struct({level} AS level, {tree_id} AS owner, ({node}) div {arity} AS place, ({node}) % {arity} AS position)"
            for level, (tree_id, node) in enumerate(ancestors)
        )
        superblocks_expr = (
            f"explode(sequence(0L, (width - 1) div {superblock_size})) AS superblock"
        )
        path_steps = self._sources.table.selectExpr(
            "tree", superblocks_expr
        ).selectExpr("*", f"inline(array({steps_expr}))")
        sibling_groups = (
            nodes.where("children IS NOT NULL").selectExpr(
                f"{level} AS level", "tree AS owner", "place", "children"
            )
            for level, nodes in enumerate(self._source_levels + self._top_levels)
        )
        return Lookup(
            reduce(DataFrame.union, sibling_groups), "level", "owner", "place"
        ).join(path_steps, "inner")

    def _exchange(self, leaves: DataFrame) -> DataFrame:
        arity = self._arity
        superblock_levels = self._inner_levels
        group_keys = ("tree", "superblock")
        superblock_expr = f"place div {arity**superblock_levels} AS superblock"
        # Cast IDs to strings because pandas converts integer columns that contain NULLs to floats.
        superblock_leaves = leaves.selectExpr(
            "tree",
            superblock_expr,
            "width",
            "place",
            "string(doc_id)",
            "leaf",
            "presented",
        )
        proofs = (
            repartition_for_fanout(superblock_leaves, *group_keys)
            .groupBy(*group_keys)
            .cogroup(
                repartition_for_fanout(self._outer_runs(), *group_keys).groupBy(
                    *group_keys
                )
            )
            .applyInPandas(
                lambda leaves_pdf, path_pdf: _finish_superblock(
                    leaves_pdf, path_pdf, arity, superblock_levels
                ),
                _PROOF_SCHEMA,
            )
        )
        proof_col = arrays_zip("before", "after").alias("proof")
        return proofs.select(
            col("doc_id").cast("long"),
            "leaf",
            "subroot",
            "root",
            proof_col,
            "folded_root",
        )


class MerkleManifest(Manifest):
    """A manifest built from the output of `compute_leaf_digests`.

    A source's leaves are sorted by `doc_id` and the subroots by the bytes of `source`, both ascending with NULLs
    first. Ties on `doc_id` are broken by leaf digest, and duplicate rows remain separate leaves. Each group of `arity`
    consecutive nodes (the last may have fewer) is hashed into a parent until one node remains, so a single leaf is
    its own subroot. For empty input, `root` is None and all results are empty.

    A superblock has `arity ** superblock_levels` leaves. Its size bounds task memory and does not affect the results.
    """

    def __init__(self, leaves: DataFrame, arity: int = 16, superblock_levels: int = 3):
        if arity < 2 or superblock_levels < 1:
            raise ValueError(
                "a tree needs an arity of at least 2, and a superblock at least one level"
            )
        # The `copy` column is only a tiebreaker that lets the sort spread duplicate rows across range partitions.
        tiebreaker = monotonically_increasing_id().alias("copy")
        leaves = materialize(
            leaves.select(
                struct("source").alias("origin"), "doc_id", "leaf", tiebreaker
            )
        )
        ranked_sources = with_rank(
            leaves.groupBy("origin").agg(count("*").alias("width")),
            (),
            ["origin"],
            "tree",
        )
        sources = Lookup(
            ranked_sources, "origin", trees=count("*"), widest=F.max("width")
        )
        ranked_leaves = with_rank(
            sources.join(leaves).drop("origin"),
            ["tree"],
            ["doc_id", "leaf", "copy"],
            "place",
        ).drop("copy")

        num_trees = sources.figures["trees"]
        max_width = sources.figures["widest"] or 0
        nodes = ranked_leaves.withColumnRenamed("leaf", "digest")
        for _ in range(superblock_levels):
            nodes = _build_parent_level(nodes, arity)
        source_levels = _materialize_levels(
            nodes, arity, _tree_height(max_width, arity) - superblock_levels
        )
        subroots = source_levels[-1].selectExpr(
            f"{_SOURCES_TREE_ID}L AS tree",
            f"{num_trees}L AS width",
            "tree AS place",
            "digest",
        )
        top_levels = _materialize_levels(
            subroots, arity, _tree_height(num_trees, arity)
        )
        super().__init__(
            arity, superblock_levels, sources, ranked_leaves, source_levels, top_levels
        )


def read_manifest(
    spark: SparkSession, folder: str, trusted_root: str | None = None
) -> Manifest:
    """Load the manifest stored in `folder` without rehashing or re-sorting.

    If an independently obtained `trusted_root` is given, a manifest with a different root is rejected. Rows forged
    below the root still fail verification, because `audit` recomputes the root from every proof.
    """
    if not folders.exists(spark, f"{folder}/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no complete manifest")
    header = json.loads(spark.read.text(f"{folder}/header").first()[0])

    def read_table(name: str) -> DataFrame:
        return spark.read.schema(header["schemas"][name]).parquet(f"{folder}/{name}")

    sources = Lookup(read_table("sources"), "origin")
    levels = (
        [read_table(f"{prefix}/{n}") for n in range(header[prefix])]
        for prefix in ("source_levels", "top_levels")
    )
    manifest = Manifest(
        int(header["arity"]),
        int(header["superblock_levels"]),
        sources,
        read_table("leaves"),
        *levels,
    )
    if manifest.root != (
        expected := header["root"] if trusted_root is None else trusted_root
    ):
        raise ValueError(
            f"the manifest in {folder} has the root {manifest.root}, not {expected}"
        )
    return manifest


def _build_parent_level(nodes: DataFrame, arity: int) -> DataFrame:
    """Hash each sibling group into a parent, keeping the digests as `children`. Root nodes pass through unchanged."""
    return (
        nodes.groupBy("tree", "width", expr(f"place div {arity} AS run"))
        .agg(expr("sort_array(collect_list(struct(place, digest))).digest AS members"))
        .selectExpr(
            "tree",
            f"(width + {arity - 1}) div {arity} AS width",
            "run AS place",
            "if(width > 1, sha2(array_join(members, ''), 256), members[0]) AS digest",
            "if(width > 1, members, NULL) AS children",
        )
    )


def _materialize_levels(
    nodes: DataFrame, arity: int, num_levels: int
) -> list[DataFrame]:
    """Build and materialize `num_levels` levels above `nodes`, with a minimum of one."""
    levels = []
    for _ in range(max(num_levels, 1)):
        levels.append(nodes := materialize(_build_parent_level(nodes, arity)))
    return levels


def _tree_height(width: int, arity: int) -> int:
    """Return the number of levels needed to reduce `width` nodes to a single root."""
    return 0 if width <= 1 else 1 + _tree_height(-(-width // arity), arity)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _build_proof_step(run: Sequence[str], position: int) -> tuple[str, str]:
    return "".join(run[:position]), "".join(run[position + 1 :])


def _apply_proof_steps(node: str, steps: Iterable[tuple[str, str]]) -> str:
    for before, after in steps:
        node = _digest(before + node + after)
    return node


def _finish_superblock(
    leaves: pd.DataFrame, outer_path: pd.DataFrame, arity: int, superblock_levels: int
) -> pd.DataFrame:
    """Hash one superblock, append `outer_path` to each leaf's inner proof steps, and fold the `presented` digests."""
    leaves, outer_path = leaves.sort_values("place"), outer_path.sort_values("level")
    nodes, inner_steps = leaves["leaf"].tolist(), []
    for level in range(
        min(superblock_levels, _tree_height(int(leaves["width"].iat[0]), arity))
    ):
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        inner_steps.append(
            (
                arity**level,
                [
                    _build_proof_step(group, position)
                    for group in sibling_groups
                    for position in range(len(group))
                ],
            )
        )
        nodes = [_digest("".join(group)) for group in sibling_groups]

    outer_steps = list(
        map(_build_proof_step, outer_path["children"], outer_path["position"])
    )
    num_source_steps = int((outer_path["owner"] != _SOURCES_TREE_ID).sum())
    proofs = [
        [steps[leaf_idx // span] for span, steps in inner_steps] + outer_steps
        for leaf_idx in range(len(leaves))
    ]
    return leaves[["doc_id", "leaf"]].assign(
        subroot=_apply_proof_steps(nodes[0], outer_steps[:num_source_steps]),
        root=_apply_proof_steps(nodes[0], outer_steps),
        before=[[before for before, _ in proof] for proof in proofs],
        after=[[after for _, after in proof] for proof in proofs],
        folded_root=[
            leaf and _apply_proof_steps(leaf, proof)
            for leaf, proof in zip(leaves["presented"], proofs)
        ],
    )
