"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of every word window. A shared window
produces the same fingerprint at the same offset on both sides, so there are no false negatives. Spark joins document
fingerprints to the distinct benchmark fingerprints, expands each hit to the few windows containing it, and verifies
those by exact match against the distinct benchmark windows. Both joins match at most one row, so a phrase common to
many items and documents causes no fan-out. Item ids are looked up only for matched windows.

Documents are scanned once and never shuffled. A Bloom filter of bounded size prefilters their fingerprints, so only
possible benchmark matches enter the join, each with a few words of context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tickfolio.functions.columns import quoted_columns, unique_column_name
from tickfolio.llm.arrays import preceding_max_ends, let
from tickfolio.llm.tables import select_id_and_text, row_join_key, sanitize_text
from tickfolio.llm.text import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    iter_chunks,
    ngram_hashes,
    to_list_array,
    concat_ranges,
    mix_hashes,
)
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize

MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_FINGERPRINT = 1024
_FINGERPRINT_TYPE = (
    "struct<hash long, window int, position long, lead int, around array<string>>"
)


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 6,
) -> DataFrame:
    """Return the benchmark overlap of each row of `documents`: doc_id, n_words, n_hit, `spans` and `item_ids`.

    A window is `window_words` consecutive words of an item in `benchmark` (item_id, text), or the whole item if it
    is shorter. `n_hit` counts the document's words that fall inside a matched window. `spans` holds the ranges of
    those words (zero-based, end exclusive), and `item_ids` holds the sorted ids of the matched items. `gram_words`
    only trades fingerprint count against false-positive candidates and never changes the result.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. In both inputs, NULL and empty
    texts have no words, and long texts are not truncated. Document ids may be NULL or duplicated. Rows that share an
    item id count as one item. An item with a NULL id still matches but is omitted from `item_ids`. Other columns are
    ignored. An empty benchmark produces no matches, and an empty `documents` produces no rows.
    """
    windows = _build_benchmark_windows(benchmark, window_words, gram_words)
    scanned, matches = _find_window_matches(
        documents, windows, window_words, gram_words
    )
    matches = materialize(matches)
    matched_windows = Lookup(matches.select("phrase").distinct(), "phrase").join(
        windows, "left_semi"
    )
    item_lookup = Lookup(
        matched_windows.groupBy("phrase").agg(
            expr("sort_array(collect_set(item_id)) AS items")
        ),
        "phrase",
    )
    item_ids = expr(
        "sort_array(array_distinct(flatten(collect_set(items)))) AS item_ids"
    )
    hits = (
        item_lookup.join(matches)
        .groupBy("row")
        .agg(expr("sort_array(collect_set(span)) AS spans"), item_ids)
    )
    hits = Lookup(hits.withColumn("spans", _merge_spans(col("spans"))), "row")

    spans = coalesce("spans", array())
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return hits.join(scanned.select("row", "n_words")).select(
        col("row.id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 6,
) -> DataFrame:
    """Drop documents that overlap the benchmark, as defined by `benchmark_overlap`. All columns are preserved."""
    _, matches = _find_window_matches(
        documents,
        _build_benchmark_windows(benchmark, window_words, gram_words),
        window_words,
        gram_words,
    )
    join_key = unique_column_name("row", documents)
    contaminated = Lookup(
        matches.select(col("row").alias(join_key)).distinct(), join_key
    )
    return contaminated.join(
        documents.withColumn(join_key, row_join_key()), "left_anti"
    ).select(quoted_columns(documents))


def winnow(
    words: Words, word_hashes: np.ndarray, window: int, gram_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and fingerprints of the minimizers: k-grams with the leftmost minimum hash in a window."""
    gram_hashes, starts, offsets = _find_window_minimizers(
        words, word_hashes, window, gram_words
    )
    is_minimizer = np.zeros(len(gram_hashes), bool)
    is_minimizer[starts + offsets] = True
    positions = np.flatnonzero(is_minimizer)
    return positions, _compute_fingerprints(gram_hashes[positions], window)


def _find_window_minimizers(
    words: Words, word_hashes: np.ndarray, window: int, gram_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all k-gram hashes, the window start positions and the offset of each window's leftmost minimum hash."""
    gram_words = min(gram_words, window)
    gram_hashes = ngram_hashes(word_hashes, gram_words)
    count = max(len(word_hashes) - window + 1, 0)
    min_hashes = gram_hashes[:count].copy()
    offsets = np.zeros(count, np.min_scalar_type(window))
    for offset in range(1, window - gram_words + 1):
        candidate_hashes = gram_hashes[offset : offset + count]
        np.maximum(
            offsets,
            (candidate_hashes < min_hashes) * offsets.dtype.type(offset),
            out=offsets,
        )
        np.minimum(min_hashes, candidate_hashes, out=min_hashes)
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    return gram_hashes, starts, offsets[starts]


def _compute_fingerprints(gram_hashes: np.ndarray, window: int) -> np.ndarray:
    return mix_hashes(gram_hashes + np.uint64(window)).view(np.int64)


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return one row per item window, with its `phrase`, word count (`window`) and fingerprint `hash` and `offset`."""
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and grams need at least one word")

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.split(chunk["text"], PUNCTUATION_SPLIT_TABLE)
            word_hashes = words.hashes()
            item_widths = np.minimum(words.counts, window_words)
            for window in np.unique(item_widths[item_widths > 0]).tolist():
                gram_hashes, starts, offsets = _find_window_minimizers(
                    words, word_hashes, window, gram_words
                )
                mask = item_widths[words.text_of(starts)] == window
                starts = starts[mask]
                offsets = offsets[mask]
                widths = np.full(mask.sum(), window, np.int32)
                yield pa.record_batch(
                    {
                        "item_id": chunk["item_id"].take(words.text_of(starts)),
                        "phrase": pc.binary_join(
                            _extract_word_spans(words, starts, widths), " "
                        ),
                        "window": widths,
                        "hash": _compute_fingerprints(
                            gram_hashes[starts + offsets], window
                        ),
                        "offset": offsets.astype(np.int32),
                    }
                )

    items = benchmark.select("item_id", sanitize_text().alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    return materialize(
        items.mapInArrow(
            extract_windows,
            f"item_id {id_type}, phrase string, window int, hash long, offset int",
        )
    )


def _find_window_matches(
    documents: DataFrame, windows: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents, with `row` key and n_words, and the window matches (`row`, `phrase`, `span`)."""
    fingerprints = windows.groupBy("hash", "window").agg(
        collect_set("offset").alias("offsets")
    )
    fingerprint_lookup = Lookup(
        fingerprints, "hash", "window", count=F.count("*"), widths=collect_set("window")
    )
    widths = sorted({window_words, *fingerprint_lookup.figures["widths"]})
    bitset = _build_bloom_filter(
        fingerprint_lookup.table, fingerprint_lookup.figures["count"]
    )

    def probe_bloom_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.split(chunk["text"], PUNCTUATION_SPLIT_TABLE)
            word_hashes, candidates = words.hashes(), []
            for window in widths:
                positions, hashes = winnow(words, word_hashes, window, gram_words)
                may_match = (
                    bitset[(hashes >> 6) & (len(bitset) - 1)] >> (hashes & 63) & 1
                ).astype(bool)
                candidates.append(
                    _attach_context(
                        words,
                        positions[may_match],
                        hashes[may_match],
                        window,
                        gram_words,
                    )
                )
            doc_indices = np.concatenate([indices for indices, _ in candidates])
            sorted_probes = pa.concat_arrays(
                [structs for _, structs in candidates]
            ).take(np.argsort(doc_indices, kind="stable"))
            probes = to_list_array(
                sorted_probes, np.bincount(doc_indices, minlength=len(chunk))
            )
            yield pa.record_batch(
                {"row": chunk["row"], "n_words": words.counts, "probes": probes}
            )

    texts = select_id_and_text(documents).select(row_join_key().alias("row"), "text")
    row_type = texts.schema["row"].dataType.simpleString()
    scanned = materialize(
        texts.mapInArrow(
            probe_bloom_filter,
            f"row {row_type}, n_words long, probes array<{_FINGERPRINT_TYPE}>",
        )
    )
    hits = fingerprint_lookup.join(scanned.select("row", inline("probes")), "inner")
    return scanned, Lookup(windows.select("phrase").distinct(), "phrase").join(
        _extended(hits), "left_semi"
    )


def _extended(hits: DataFrame) -> DataFrame:
    """Expand each hit to the document windows that contain its fingerprint at the same offset as a benchmark window."""
    return (
        hits.withColumn("offset", explode("offsets"))
        .filter("offset <= lead AND lead - offset + window <= size(around)")
        .selectExpr(
            "row",
            "array_join(slice(around, lead - offset + 1, window), ' ') AS phrase",
            "named_struct('start', position - offset, 'end', position - offset + window) AS span",
        )
    )


def _attach_context(
    words: Words,
    positions: np.ndarray,
    hashes: np.ndarray,
    window: int,
    gram_words: int,
) -> tuple[np.ndarray, pa.StructArray]:
    """Return each fingerprint's document index and a struct holding the fingerprint with its context.

    `around` holds the words of all windows containing the fingerprint, and `lead` is how many of them precede it.
    """
    doc_indices = words.text_of(positions)
    relative_positions = positions - words.bounds[doc_indices]
    lookbehind = np.minimum(relative_positions, max(window - gram_words, 0))
    lookahead = np.minimum(words.bounds[doc_indices + 1] - positions, window)
    fields = {
        "hash": hashes,
        "window": np.full(len(positions), window, np.int32),
        "position": relative_positions,
        "lead": lookbehind.astype(np.int32),
        "around": _extract_word_spans(
            words, positions - lookbehind, lookbehind + lookahead
        ),
    }
    return doc_indices, pa.record_batch(fields).to_struct_array()


def _extract_word_spans(
    words: Words, starts: np.ndarray, counts: np.ndarray
) -> pa.Array:
    return to_list_array(
        words.spelt(concat_ranges(starts, counts)).cast(pa.string()), counts
    )


def _build_bloom_filter(fingerprints: DataFrame, count: int) -> np.ndarray:
    """Build a bitset of 64-bit blocks with one bit set per fingerprint. Saturation only adds rows to the join input."""
    num_blocks = (
        min(
            1 << (max(count, 1) * _FILTER_BITS_PER_FINGERPRINT).bit_length(),
            MAX_FILTER_BITS,
        )
        // 64
    )
    block_expr = f"shiftright(hash, 6) & {num_blocks - 1} AS cell"
    bit_expr = "shiftleft(1L, int(hash & 63)) AS bit"
    bit_masks = fingerprints.selectExpr(block_expr, bit_expr)
    blocks = bit_masks.groupBy("cell").agg(bit_or("bit").alias("bits")).toArrow()
    bitset = np.zeros(num_blocks, np.int64)
    bitset[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bitset


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or touch. Each merged span ends at the maximum `end` seen before the next one."""

    def mark_boundary(span: Column, prev_max_end: Column) -> Column:
        is_boundary = (
            span.isNull() | (prev_max_end == 0) | (span["start"] > prev_max_end)
        )
        return when(is_boundary, struct(span["start"], prev_max_end.alias("covered")))

    def build_merged_spans(boundaries: Column) -> Column:
        return transform(
            F.slice(boundaries, 1, size(boundaries) - 1),
            lambda boundary, i: struct(
                boundary["start"], boundaries[i + 1]["covered"].alias("end")
            ),
        )

    return let(
        array_compact(zip_with(spans, preceding_max_ends(spans), mark_boundary)),
        build_merged_spans,
    )
