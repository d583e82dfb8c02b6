"""Join documents whose word shingles have a Jaccard similarity at or above a threshold.

1. Documents with identical shingle sets are deduplicated to one representative, regardless of the number of copies.
2. Each representative is a leaf in every trie of a MinHash LSH forest. Spark range-partitions the leaves, which
   spreads even the largest subtree evenly. Representatives connected through subtrees form a candidate group.
   Skewed groups are reduced and split by `crowds` without losing any links.
3. Each group is partitioned into `tiles` of bounded size. Within a tile, candidates are generated from the subtrees,
   longest prefix first, and verified against their full shingle sets. Prefixes are shortened until the target recall
   is met, or until a document has no remaining candidates that could change the result.
4. Tiles emit link counts and spanning edges, never all pairs. Classes are the connected components of those edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from tickfolio.functions.columns import quoted_columns, unique_column_name
from tickfolio.llm import crowds
from tickfolio.llm.components import connected_components
from tickfolio.llm.forest import TIP_BITS, LSHForest, run_start_mask, build_shingle_sets
from tickfolio.llm.tables import select_id_and_text, row_join_key
from tickfolio.llm.text import iter_chunks, to_list_array
from tickfolio.llm.tiles import (
    Links,
    block_count,
    assign_blocks_by_subtree,
    assign_blocks_evenly,
    find_links,
)
from tickfolio.plans import sizes
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize

#: Candidate groups with more blocks than this are first split as far as possible without losing links.
SKEW_THRESHOLD_BLOCKS = 4

#: Builds a tile's output from its rows (sorted by ascending id) and their links.
TileSummarizer = Callable[[pa.Table, Links], pa.Table]


class JaccardJoin:
    """Similarity self-join of a table with `doc_id` and `text`. Other columns are ignored.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A text with fewer than
    `shingle_words` words is a single shingle. A text without words links only to identical texts, and NULL is treated
    as empty. Rows with a NULL id are ignored. Rows that share an id count as one document, whose text is chosen
    by hash. The threshold is inclusive. Every link is exact, barring collisions of 64-bit shingle hashes, and each
    true link is found with at least the forest's target recall. Texts are never truncated, and empty input
    produces empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        forest: LSHForest = LSHForest(),
        shingle_words: int = 5,
        block_rows: int = 1024,
    ):
        self.documents = documents
        self.forest = forest
        self.shingle_words = shingle_words
        self.block_rows = block_rows
        self._texts = (
            select_id_and_text(documents)
            .filter("doc_id IS NOT NULL")
            .withColumn("text_hash", xxhash64("text"))
        )
        self._sketches = materialize(self._sketched())
        first_doc = min_by(
            struct("doc_id", "text_hash", "shingles", "labels"), "doc_id"
        ).alias("first")
        grouped = self._sketches.groupBy("fingerprint").agg(
            first_doc, count("*").alias("copies")
        )
        self._representatives = materialize(
            grouped.select("fingerprint", "first.*", "copies")
        )

    def classes(self) -> DataFrame:
        """Return one row per document with doc_id, class_id and n_links.

        A class is a connected component of the links, identified by its smallest id. `n_links` is the number of
        other documents linked to this one, including exact duplicates.
        """
        return self._classes(spanning=False)

    def pairs(self) -> DataFrame:
        """Return linked representatives as left_id, right_id (the larger id) and similarity. See `membership`."""
        members, _ = self._members(merge_twins=False)
        return self._per_tile(
            members, _build_pair_table, "left_id long, right_id long, similarity double"
        )

    def membership(self) -> DataFrame:
        """Map each doc_id to its representative_id, the smallest id with an identical shingle set."""
        duplicate_groups = self._representatives.filter("copies > 1").selectExpr(
            "fingerprint", "doc_id AS first"
        )
        members = Lookup(duplicate_groups, "fingerprint").join(
            self._sketches.select("doc_id", "fingerprint")
        )
        return members.selectExpr(
            "doc_id", "coalesce(first, doc_id) AS representative_id"
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate the input to the row with the smallest id in each class. All rows with a NULL id are kept."""
        columns = quoted_columns(self.documents)
        ids_to_drop = Lookup(
            self._classes(spanning=True).filter("doc_id <> class_id").select("doc_id"),
            "doc_id",
        )
        retained_docs = ids_to_drop.join(self.documents, "left_anti")
        repeated_ids = Lookup(
            self._sketches.filter("rows > 1").select("doc_id"), "doc_id", ids=count("*")
        )
        if not repeated_ids.figures["ids"]:
            return retained_docs.select(columns)
        row = struct(*columns)
        row_alias = unique_column_name("row", retained_docs)
        selected_row = min_by(
            row, struct(row_join_key(), xxhash64(to_json(row)))
        ).alias(row_alias)
        deduplicated_by_id = (
            repeated_ids.join(retained_docs, "left_semi")
            .groupBy("doc_id")
            .agg(selected_row)
            .select(f"{row_alias}.*")
        )
        return (
            repeated_ids.join(retained_docs, "left_anti")
            .select(columns)
            .union(deduplicated_by_id)
        )

    def _classes(self, spanning: bool) -> DataFrame:
        """Compute `classes`. With `spanning`, the classes are the same but link counts are incomplete."""
        members, equivalent_docs = self._members(merge_twins=True)
        summaries = materialize(
            self._per_tile(
                members,
                _summarize_components,
                "doc_id long, local_root long, links long",
                spanning,
            )
        )
        if equivalent_docs is not None:
            summaries = summaries.unionByName(
                _summarize_duplicates(equivalent_docs, summaries)
            )
        roots = connected_components(
            summaries.selectExpr("doc_id AS a", "local_root AS b")
        )
        doc_stats = (
            self._representatives.selectExpr(
                "doc_id", "fingerprint", "doc_id AS root", "copies - 1 AS links"
            )
            .unionByName(summaries.select("doc_id", "links"), allowMissingColumns=True)
            .unionByName(
                roots.withColumnRenamed("node", "doc_id"), allowMissingColumns=True
            )
            .groupBy("doc_id")
            .agg(
                F.max("fingerprint").alias("fingerprint"),
                F.min("root").alias("root"),
                F.sum("links").alias("links"),
            )
        )
        linked = Lookup(doc_stats.filter("links > 0").drop("doc_id"), "fingerprint")
        return linked.join(self._sketches.select("doc_id", "fingerprint")).selectExpr(
            "doc_id",
            "coalesce(root, doc_id) AS class_id",
            "coalesce(links, 0L) AS n_links",
        )

    def _sketched(self) -> DataFrame:
        forest = self.forest
        shingle_words = self.shingle_words

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                shingle_sets = build_shingle_sets(chunk["text"], shingle_words)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text_hash": chunk["text_hash"],
                        "fingerprint": [
                            xxhash.xxh3_128_digest(shingles)
                            for shingles in shingle_sets
                        ],
                        "shingles": [len(shingles) for shingles in shingle_sets],
                        "labels": to_list_array(
                            forest.labels(shingle_sets).ravel(),
                            np.full(len(shingle_sets), forest.trees),
                        ),
                    }
                )

        schema = "doc_id long, text_hash long, fingerprint binary, shingles long, labels array<long>"
        selected_sketch = min_by(
            struct("text_hash", "fingerprint", "shingles", "labels"), "text_hash"
        ).alias("chosen")
        by_id = (
            self._texts.mapInArrow(compute_sketches, schema)
            .groupBy("doc_id")
            .agg(selected_sketch, count("*").alias("rows"))
        )
        return by_id.select("doc_id", "chosen.*", "rows")

    def _subtree_edges(self) -> DataFrame:
        """Build edges connecting each subtree's leaves, first within each sorted batch and then across batches."""
        leaves = self._representatives.select(
            explode("labels").alias("label"), "doc_id"
        )
        sorted_leaves = sizes.range_partition_by_group(
            leaves, "label", "doc_id"
        ).sortWithinPartitions("label")
        batch_edges = materialize(
            sorted_leaves.mapInArrow(
                _connect_subtrees, "a long, b long, open_stem long"
            )
        )
        boundary_edges = batch_edges.filter("open_stem IS NOT NULL").withColumn(
            "b", F.min("a").over(Window.partitionBy("open_stem"))
        )
        return batch_edges.unionByName(boundary_edges)

    def _neighbourhoods(
        self, representatives: DataFrame, edges: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return members of non-singleton components with their `root` and `blocks`, plus the maximum block count."""
        roots = connected_components(edges)
        nodes = roots.union(roots.select("root", "root").distinct()).withColumnRenamed(
            "node", "doc_id"
        )
        members = materialize(
            representatives.select("doc_id", "text_hash", "shingles", "copies").join(
                nodes, "doc_id"
            )
        )
        group_sizes = members.groupBy("root").agg(
            count("*").alias("members"), block_count(self.block_rows)
        )
        block_counts = Lookup(
            group_sizes.filter("members > 1").drop("members"),
            "root",
            most=F.max("blocks"),
        )
        return block_counts.join(members, "inner"), block_counts.figures["most"] or 0

    def _members(self, merge_twins: bool) -> tuple[DataFrame, DataFrame | None]:
        """Return block assignments after splitting skewed groups, plus any equivalent documents and their proxies."""
        members, max_blocks = self._neighbourhoods(
            self._representatives, self._subtree_edges()
        )
        if max_blocks <= SKEW_THRESHOLD_BLOCKS:
            return assign_blocks_evenly(members), None
        is_skewed = col("blocks") > SKEW_THRESHOLD_BLOCKS
        skewed_members = members.filter(is_skewed)
        equivalent_docs = None
        threshold = self.forest.threshold
        shared_shingles = crowds.shared_shingles(
            self._with_text(skewed_members), self.shingle_words
        )
        if merge_twins:
            equivalent_docs = materialize(
                crowds.find_equivalent_documents(
                    skewed_members, shared_shingles, threshold
                )
            )
            skewed_members = skewed_members.join(
                equivalent_docs, "doc_id", "left"
            ).filter("proxy IS NULL OR proxy = doc_id")
            skewed_members = skewed_members.withColumn(
                "copies", coalesce("weight", "copies")
            )
        edges = crowds.rare_shingle_edges(
            shared_shingles.join(skewed_members, "doc_id", "left_semi"), threshold
        )
        regrouped, max_blocks = self._neighbourhoods(skewed_members, edges)
        assignments = assign_blocks_evenly(
            members.unionByName(regrouped).filter(~is_skewed)
        )
        if max_blocks > SKEW_THRESHOLD_BLOCKS:
            labels = self._representatives.select("doc_id", "labels")
            assignments = assignments.unionByName(
                assign_blocks_by_subtree(
                    regrouped.filter(is_skewed), labels, self.block_rows
                )
            )
        return assignments, equivalent_docs

    def _with_text(self, members: DataFrame) -> DataFrame:
        return (
            Lookup(members, "doc_id", "text_hash")
            .join(self._texts, "inner")
            .dropDuplicates(["doc_id"])
        )

    def _per_tile(
        self,
        members: DataFrame,
        summarize: TileSummarizer,
        schema: str,
        spanning: bool = False,
    ) -> DataFrame:
        forest = self.forest
        shingle_words = self.shingle_words

        def process_tile(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("doc_id")
            shingle_sets = [
                shingles
                for chunk in iter_chunks(rows.to_batches())
                for shingles in build_shingle_sets(chunk["text"], shingle_words)
            ]
            block = rows["block"].to_numpy()
            pair_mask = (
                ~np.eye(len(shingle_sets), dtype=bool)
                if rows["diagonal"][0].as_py()
                else block[:, None] != block
            )
            return summarize(
                rows, find_links(shingle_sets, pair_mask, forest, spanning)
            )

        tile_rows = (
            self._with_text(members)
            .withColumn("other", explode("meets"))
            .withColumn(
                "tile",
                struct(
                    "root",
                    "blocks",
                    least("block", "other"),
                    greatest("block", "other"),
                ),
            )
            .selectExpr(
                "tile", "block", "block = other AS diagonal", "doc_id", "copies", "text"
            )
        )
        return (
            sizes.repartition_for_fanout(tile_rows, "tile")
            .groupBy("tile")
            .applyInArrow(process_tile, schema)
        )


def _connect_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each leaf to its subtree's smallest id. A batch's first and last subtrees may span other batches."""
    for batch in filter(len, batches):
        prefixes = batch["label"].to_numpy() >> TIP_BITS
        ids = batch["doc_id"].to_numpy()
        starts = np.flatnonzero(run_start_mask(prefixes))
        min_ids = np.repeat(
            np.minimum.reduceat(ids, starts), np.diff(starts, append=len(ids))
        )
        is_boundary = np.zeros(len(ids), bool)
        is_boundary[[0, -1]] = True
        edges = pa.record_batch(
            {"a": ids, "b": min_ids, "open_stem": pa.array(prefixes, mask=~is_boundary)}
        )
        yield edges.filter(is_boundary | (ids != min_ids))


def _summarize_components(rows: pa.Table, found: Links) -> pa.Table:
    """Return each linked representative's component root (smallest id) and link count within the tile."""
    ids = rows["doc_id"].to_numpy()
    copy_counts = rows["copies"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    np.add.at(link_counts, found.left, copy_counts[found.right])
    np.add.at(link_counts, found.right, copy_counts[found.left])
    return pa.table(
        {"doc_id": ids, "local_root": ids[found.roots], "links": link_counts}
    ).filter(link_counts > 0)


def _summarize_duplicates(
    equivalent_docs: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Count links for equivalent documents, which link to each other and inherit their proxy's links."""
    proxy_links = Lookup(
        summaries.groupBy(col("doc_id").alias("proxy")).agg(
            F.sum("links").alias("outward")
        ),
        "proxy",
    )
    links_expr = "fellows + if(doc_id = proxy, 0, coalesce(outward, 0)) AS links"
    return proxy_links.join(equivalent_docs).selectExpr(
        "doc_id", "proxy AS local_root", links_expr
    )


def _build_pair_table(rows: pa.Table, found: Links) -> pa.Table:
    ids = rows["doc_id"].to_numpy()
    return pa.table(
        {
            "left_id": ids[found.left],
            "right_id": ids[found.right],
            "similarity": found.similarity,
        }
    )
