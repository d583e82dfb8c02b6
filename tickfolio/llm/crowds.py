"""Exact methods for pruning large clusters of near-duplicate candidates before pairwise comparison.

Both methods run in time linear in the cluster's text size. Together they handle the two usual causes of large
clusters: many documents generated from one template, and boilerplate shared by otherwise different documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from tickfolio.llm.forest import build_shingle_sets
from tickfolio.llm.text import iter_chunks
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize


def shared_shingles(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per document and `shingle`, for shingles that occur in more than one document.

    `holders` is the shingle's document frequency, and `shingles` is the document's total shingle count.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles = np.concatenate(
                build_shingle_sets(chunk["text"], shingle_words)
            ).view(np.int64)
            doc_indices = np.repeat(np.arange(len(chunk)), chunk["shingles"].to_numpy())
            yield chunk.select(["doc_id", "shingles"]).take(doc_indices).append_column(
                "shingle", pa.array(shingles)
            )

    doc_shingles = materialize(
        documents.mapInArrow(
            explode_shingles, "doc_id long, shingles long, shingle long"
        )
    )
    doc_frequencies = (
        doc_shingles.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    return Lookup(doc_frequencies, "shingle").join(doc_shingles, "inner")


def find_equivalent_documents(
    candidates: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Group near-duplicates that have equal shingle counts and differ only in shingles unique to each document.

    Group members are equally similar to any other document, so the smallest id can represent them all as `proxy`.
    `weight` is the sum of `copies` over the whole group, and `fellows` is the sum over the other members.
    """
    # Identify each set of shared shingles by two independent 64-bit hashes.
    signature = "struct(count(*) AS size, bit_xor(xxhash64(0, shingle)) AS a, bit_xor(xxhash64(1, shingle)) AS b) AS core"
    similarity = col("core.size") / (2 * col("shingles") - col("core.size"))
    eligible = materialize(
        candidates.join(
            shingles.groupBy("doc_id").agg(expr(signature)), "doc_id"
        ).filter(similarity >= threshold)
    )
    groups = eligible.groupBy("core", "shingles").agg(
        F.min("doc_id").alias("proxy"),
        F.sum("copies").alias("weight"),
        count("*").alias("members"),
    )
    grouped = Lookup(groups.filter("members > 1"), "core", "shingles").join(
        eligible, "inner"
    )
    return grouped.selectExpr("doc_id", "proxy", "weight", "weight - copies AS fellows")


def rare_shingle_edges(shingles: DataFrame, threshold: float) -> DataFrame:
    """Build edges from documents `a` to their rarest shingles `b` (prefix filtering).

    Every true near-duplicate pair stays connected. The pair shares at least `threshold` of each document's shingles,
    so its rarest common shingle ranks at least that far down both lists when ordered by descending frequency.
    """
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    )
    rare_shingles = shingles.withColumn("rank", rank).filter(
        col("rank") / col("shingles") >= threshold
    )
    return rare_shingles.selectExpr("doc_id AS a", "shingle AS b")
