"""Mix corpus sources to target weights, ordered so that any contiguous range preserves those weights.

Each source's documents are shuffled and concatenated once per epoch needed to reach its target, then split into
blocks with a fixed word count. The output is a sequence of slots, one per block. For each slot, the van der Corput
sequence samples a source from the cumulative distribution of the targets. A source's n-th slot is then joined to
its n-th block. In any contiguous range of slots, each source is within a few blocks of its share, whereas random
sampling would deviate by the square root of the range's length.

Only built-in functions are used. Text is scanned once to count words and is shuffled only for `blocks`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    nvl2,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickfolio.llm.tables import repartition_if_small, row_join_key, sanitize_text
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.numbering import with_rank, with_offsets, with_offsets_by_segment
from tickfolio.plans.scratch import materialize, materialize_with_metrics

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Wrap the source in a struct to get a null-safe join key.
_SOURCE_KEY_EXPR = "struct(string(source) AS source) AS origin"


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` by cycling through `weights`, in code point order with NULL last."""
    sources = with_rank(
        documents.select("source").distinct(), (), [asc_nulls_last("source")], "turn"
    )
    weight_col = lit([float(weight) for weight in weights])[
        (col("turn") % len(weights)).cast("int")
    ]
    return sources.select("source", weight_col.alias("weight"))


class SourceMix:
    """A deterministic mix of `documents` (doc_id, source, text) according to `weights` (source, weight).

    A document's size is its word count, split on ASCII whitespace, with no length limit. A budget of `share` times
    the corpus size is allocated by weight. Each target is capped at `max_epochs` times its source's size; the excess
    is redistributed by weight, or dropped once every source is capped. Targets are met to the nearest word, so a
    source's last block may be partial and end mid-document. No document is repeated until its source has completed
    a full epoch.

    NULL is treated as a separate source. Sources without a positive weight contribute nothing, and multiple weights
    for a source are summed. NULL and empty texts have size 0 and appear in no block. IDs may be NULL or duplicated:
    every row counts as a document, and only exact duplicates can tie in the shuffle order. Other columns are
    ignored, and empty input produces empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        share: float = 1.0,
        max_epochs: float = 3,
        block_words: int = 1024,
        seed: int = 0,
    ):
        if min(share, max_epochs) < 0 or block_words < 1:
            raise ValueError(
                "share and max_epochs cannot be negative, and a block needs at least one word"
            )
        self._documents = documents
        self._block_words = block_words
        self._seed = seed
        word_count = (
            regexp_count(sanitize_text(), lit(f"[^{_WHITESPACE_CHARS}]+"))
            .cast("long")
            .alias("size")
        )
        doc_sizes = repartition_if_small(
            documents.select("doc_id", "source", "text")
        ).select(
            monotonically_increasing_id().alias("row"),
            row_join_key().alias("identity"),
            expr(_SOURCE_KEY_EXPR),
            word_count,
        )
        self._rows, metrics = materialize_with_metrics(doc_sizes, words=F.sum("size"))

        quotas = (
            _allocate_budget(
                self._rows, weights, share * (metrics["words"] or 0), max_epochs
            )
            .withColumn("quota", expr("least(bigint(rint(target)), floor(cap))"))
            .withColumn(
                "blocks", expr(f"(quota + {block_words - 1}) div {block_words}")
            )
        )
        source_offsets = with_offsets(
            quotas, (), ["origin"], col("blocks"), "first_point"
        )
        self._sources = Lookup(
            source_offsets, "origin", slots=F.sum("blocks"), sources=F.count("*")
        )

    def targets(self) -> DataFrame:
        """Return one row per source with its `source_size` and `target` in words, and its number of `blocks`."""
        return self._sources.table.select(
            "origin.source", "source_size", "target", "blocks"
        )

    def spans(self) -> DataFrame:
        """Return the `source` and document spans of each `slot`. Slots are numbered consecutively from 0.

        A span covers `words` words of `doc_id`, starting at `first_word`, and is placed at `offset` in the block.
        `epoch` is the number of times the document has already appeared in the mix.
        """
        span_cols = "identity.id AS doc_id", "epoch", "first_word", "words"
        return self._spans().selectExpr("slot", "origin.source", "offset", *span_cols)

    def usage(self) -> DataFrame:
        """Return each document's `size`, `source_size` and `target`, and the total words `taken` by its spans."""
        words_used = self._spans().groupBy("row").agg(F.sum("words").alias("taken"))
        doc_usage = self._sources.join(
            self._rows.join(words_used.hint("merge"), "row", "left")
        )
        return doc_usage.selectExpr(
            "identity.id AS doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        )

    def blocks(self) -> DataFrame:
        """Return one row per `slot` with its `source` and the ordered `doc_ids` and `texts` of its spans."""
        span = struct("slot", "origin", "offset", "first_word", "words")
        spans_by_doc = (
            self._spans()
            .groupBy("row", "identity")
            .agg(collect_list(span).alias("pieces"))
        )
        texts = self._documents.select(
            row_join_key().alias("identity"), sanitize_text().alias("text")
        )
        span_text_expr = "array_join(slice(spelt, int(first_word) + 1, int(words)), '')"
        return (
            Lookup(texts.dropDuplicates(["identity"]), "identity")
            .shuffled()
            .join(spans_by_doc)
            .withColumn(
                "spelt",
                regexp_extract_all(
                    "text", lit(f"[^{_WHITESPACE_CHARS}]+[{_WHITESPACE_CHARS}]*"), 0
                ),
            )
            .selectExpr("identity", "spelt", "inline(pieces)")
            .selectExpr(
                "slot",
                "origin",
                f"struct(offset, identity.id, {span_text_expr} AS text) AS piece",
            )
            .groupBy("slot", "origin")
            .agg(sort_array(collect_list("piece")).alias("pieces"))
            .selectExpr(
                "slot", "origin.source", "pieces.id AS doc_ids", "pieces.text AS texts"
            )
        )

    def _spans(self) -> DataFrame:
        return self._shuffled_blocks().join(
            self._schedule().hint("merge"), ["origin", "block"]
        )

    def _schedule(self) -> DataFrame:
        """Assign each `slot` to the source whose range contains its point. `block` is its rank within that source."""
        num_slots = self._sources.figures["slots"] or 0
        num_sources = self._sources.figures["sources"]
        segment_size = max(math.isqrt(num_slots), 1)
        # Bin the range join. With at least as many bins as sources, a point has two candidate sources on average.
        bin_size = max(min(num_slots // max(num_sources, 1), segment_size), 1)
        bins_expr = f"explode(sequence(first_point div {bin_size}, (first_point + blocks - 1) div {bin_size})) AS cell"
        source_ranges = self._sources.table.filter("blocks > 0").selectExpr(
            "origin", "first_point", "blocks", bins_expr
        )
        points = van_der_corput(self._rows.sparkSession, num_slots).selectExpr(
            "*", f"point div {bin_size} AS cell"
        )
        assignments = (
            Lookup(source_ranges, "cell")
            .join(points, "inner")
            .filter("point >= first_point AND point < first_point + blocks")
            .selectExpr("slot", "origin", f"slot div {segment_size} AS stretch")
        )
        return with_offsets_by_segment(
            assignments, ["origin"], "stretch", "slot", lit(1), "block"
        ).drop("stretch")

    def _shuffled_blocks(self) -> DataFrame:
        """Return the document spans in each source's blocks. Documents are reshuffled for every epoch."""
        block_size = self._block_words
        epochs_expr = "explode(sequence(0, int((quota - 1) div source_size))) AS epoch"
        doc_epochs = (
            self._sources.join(self._rows)
            .filter("size > 0 AND quota > 0")
            .selectExpr("origin", "row", "identity", "size", "quota", epochs_expr)
            .withColumn("lot", xxhash64("identity", "epoch", lit(self._seed)))
        )
        return (
            with_offsets(
                doc_epochs,
                ["origin"],
                ["epoch", "lot", "identity", "row"],
                col("size"),
                "start",
            )
            .filter("start < quota")
            .selectExpr("*", "least(start + size, quota) AS stop")
            .selectExpr(
                "*",
                f"explode(sequence(start div {block_size}, (stop - 1) div {block_size})) AS block",
            )
            .selectExpr("*", f"greatest(start, block * {block_size}) AS cut")
            .selectExpr(
                *("origin", "block", "row", "identity", "epoch"),
                f"cut - block * {block_size} AS offset",
                "cut - start AS first_word",
                f"least(stop, (block + 1) * {block_size}) - cut AS words",
            )
        )


def van_der_corput(spark: SparkSession, count: int) -> DataFrame:
    """Map each `slot` in [0, count) to a unique `point` in [0, count), evenly spread over any range of slots.

    The points are a bit-reversal permutation, filtered to values below `count`.
    """
    num_bits = max(count - 1, 1).bit_length()
    point_expr = " | ".join(
        f"shiftleft(shiftright(id, {bit}) & 1, {num_bits - 1 - bit})"
        for bit in range(num_bits)
    )
    # Each set bit of `count` corresponds to a subrange that is visited at a fixed period, so the number of earlier
    # points that pass the filter can be computed in closed form.
    rank_terms = ["0L"]
    for bit in (bit for bit in range(num_bits + 1) if count >> bit & 1):
        period = 1 << (num_bits - bit)
        range_start = count >> (bit + 1) << (bit + 1)
        first_index = int(f"{range_start:0{num_bits}b}"[::-1], 2)
        rank_terms.append(f"(id + {period - 1 - first_index}) div {period}")
    points = spark.range(1 << num_bits).selectExpr(
        f"{' + '.join(rank_terms)} AS slot", f"{point_expr} AS point"
    )
    return points.filter(col("point") < count)


def _allocate_budget(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, `cap` and `target`, redistributing the excess until no more sources are capped."""
    # Use decimals so that the sum of the weights does not depend on row order.
    valid_weights = weights.selectExpr(
        _SOURCE_KEY_EXPR, "try_cast(weight AS decimal(28, 12)) AS weight"
    ).filter("weight > 0")
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            valid_weights.groupBy("origin").agg(F.sum("weight").alias("weight")),
            "origin",
            "left",
        )
        .withColumn(
            "cap", nvl2("weight", col("source_size") * float(max_epochs), lit(0.0))
        )
    )
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        allocation = coalesce(col("weight").cast("double") * words_per_weight, lit(0.0))
        is_capped = col("cap") <= allocation
        capped_aggs = count_if(is_capped), F.sum(
            when(is_capped & (col("cap") > 0), col("source_size"))
        )
        num_capped, capped_size, uncapped_weight = sources.select(
            *capped_aggs, F.sum(when(~is_capped, col("weight")))
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least("cap", allocation))
        prev_num_capped = num_capped
        words_per_weight = max(
            words_per_weight,
            (budget - max_epochs * (capped_size or 0)) / float(uncapped_weight),
        )
