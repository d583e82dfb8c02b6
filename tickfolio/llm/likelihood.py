"""Train a probabilistic suffix tree on a corpus, and score texts with it.

Counts are computed over all training texts. N-grams are counted one order at a time, and all that occur at least
`min_count` times are kept, regardless of corpus size. Each level is a DataFrame, and contexts are pruned only by
the divergence test. The most frequent n-grams are also shipped with the tasks; see `tail` for the rest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log,
    log10,
    rint,
    when,
)

from tickfolio.llm.sieve import BloomFilter
from tickfolio.llm.suffix_tree import END, Level, SuffixTree, Tokens, ngram_keys
from tickfolio.llm.tables import select_id_and_text, repartition_if_small, sanitize_text
from tickfolio.llm.tail import Tail, assign_buckets, compute_scores
from tickfolio.llm.text import iter_chunks, pack_binary, unpack_binary
from tickfolio.plans.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_as_parquet,
    short_lived_pins,
    short_lived_shuffles,
)

_KEY_BATCH_SIZE = 1 << 20
_TOKENS_PER_BUCKET = 1 << 19
# Probabilities are summed in fixed point at this resolution, so the model does not depend on summation order.
_PROBABILITY_RESOLUTION = 2.0**-62


@dataclass(frozen=True)
class TextModel:
    """Trained model: a suffix tree of frequent n-grams, score terms for rarer ones, and the training token count."""

    tree: SuffixTree
    tail: Tail
    train_tokens: int


def train_text_model(
    documents: DataFrame,
    max_context: int = 3,
    min_share: float = 1e-6,
    min_count: int = 3,
    smoothing: float = 4.0,
    divergence: float = 1.0,
) -> TextModel:
    """Train a model on the full `text` of every row. Rows are not deduplicated, and NULL is treated as empty text.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end token appended. Words and n-grams are
    identified by 64-bit hashes. Contexts have up to `max_context` tokens, and an n-gram must occur at least
    `min_count` times. N-grams whose count reaches `min_share` of all tokens are shipped with the tasks instead of
    being joined, which does not change the model. See `_build_next_level` for `smoothing` and `divergence`.
    With empty input, the vocabulary is empty and every token has probability 1.
    """
    if min(min_share, smoothing) <= 0:
        raise ValueError("min_share and smoothing must be above 0")
    texts = repartition_if_small(documents.select(sanitize_text().alias("text")))
    with short_lived_shuffles(), short_lived_pins(texts.sparkSession):
        terms, num_levels, total_tokens, root_total = _compute_terms(
            texts, max_context, min_count, smoothing, divergence
        )
        return _build_model(
            terms,
            num_levels,
            max(min_count, math.ceil(min_share * total_tokens)),
            total_tokens,
            root_total,
        )


def score_texts(documents: DataFrame, model: TextModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for each input row.

    `score` is the log10 probability of the full text, including the end token. `base_score` uses only the root
    (unigram) model, where a token has probability (count + 1) / (tokens + distinct tokens + 1). A NULL or empty
    text has only the end token. IDs are passed through, so they may be NULL or duplicated. Other columns are
    ignored, and empty input returns no rows.
    """
    return compute_scores(select_id_and_text(documents), model.tree, model.tail)


def _compute_terms(
    texts: DataFrame,
    max_context: int,
    min_count: int,
    smoothing: float,
    divergence: float,
) -> tuple[DataFrame, int, int, int]:
    """Compute the score terms: the lift of each n-gram and the backoff weight of each retained context.

    Returns the terms, the number of levels, the total token count and the denominator of the root probabilities.
    """

    def select_terms(df: DataFrame, depth: int, term_col: str) -> DataFrame:
        is_backoff_expr = f"{term_col == 'log_backoff'} AS is_backoff"
        return df.selectExpr(
            "key", "count", f"{depth} AS depth", is_backoff_expr, f"{term_col} AS term"
        )

    is_symbol = (col("count") >= min_count) | (col("key") == END)
    word_counts, word_metrics = materialize_with_metrics(
        _count_words(texts),
        distinct=F.count("*"),
        tokens=F.sum("count"),
        symbols=count_if(is_symbol),
    )
    total_tokens = word_metrics["tokens"] or 0
    root_total = total_tokens + word_metrics["distinct"] + 1
    unigram_prob = (col("count") + 1) / root_total
    level = word_counts.select(
        "key",
        "count",
        unigram_prob.alias("probability"),
        log10(unigram_prob).alias("lift"),
    )

    terms = select_terms(level, 0, "lift")
    num_levels = 1
    num_frequent = word_metrics["symbols"]
    for context_length in range(1, max_context + 1):
        prev_level = level.where(is_symbol)
        with short_lived_pins(texts.sparkSession):
            ngrams = _count_ngrams(
                texts,
                context_length,
                BloomFilter.of(prev_level, num_frequent),
                min_count,
                total_tokens,
            )
            ngrams, ngram_metrics = materialize_with_metrics(ngrams, runs=F.count("*"))
            if not (num_frequent := ngram_metrics["runs"]):
                break
            level_dfs = _build_next_level(
                prev_level, ngrams, word_metrics["symbols"], smoothing, divergence
            )
            backoffs, level = (
                materialize_as_parquet(df, outlives=1) for df in level_dfs
            )
        terms = terms.union(
            select_terms(backoffs, context_length - 1, "log_backoff")
        ).union(select_terms(level, context_length, "lift"))
        num_levels += 1
    return terms, num_levels, total_tokens, root_total


def _build_next_level(
    prev_level: DataFrame,
    ngrams: DataFrame,
    num_symbols: int,
    smoothing: float,
    divergence: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the `log_backoff` of each context retained from `prev_level`, and the next level built from `ngrams`.

    Each n-gram's last word has probability `(count + smoothing * p) / (context count + smoothing)`, where p is its
    probability under the suffix context. A context is retained if its count times its Kullback-Leibler divergence
    from the suffix exceeds `divergence` times the description length of its next words and their counts.
    """
    count = col("count")
    context_count = col("seen")
    suffix_prob = col("inherited")
    ngrams = materialize(
        ngrams.join(
            prev_level.selectExpr("key AS suffix", "probability AS inherited").hint(
                "merge"
            ),
            "suffix",
        )
    )
    context_stats = ngrams.groupBy("context").agg(
        F.count("*").alias("words"),
        F.sum(count).alias("listed"),
        _exact_sum("inherited", _PROBABILITY_RESOLUTION).alias("inherited"),
        F.sum(count * log(count / suffix_prob)).alias("gain"),
    )
    contexts = context_stats.join(
        prev_level.selectExpr("key AS context", "count AS seen").hint("merge"),
        "context",
    )
    residual_count = context_count - col("listed")
    residual_suffix_prob = greatest(1 - suffix_prob, lit(math.ulp(1)))
    gain = col("gain") - col("listed") * log(context_count)
    gain += residual_count * log(
        greatest(residual_count, lit(1)) / (context_count * residual_suffix_prob)
    )
    residual_prob = (residual_count + smoothing * residual_suffix_prob) / (
        context_count + smoothing
    )
    retained = contexts.where(
        gain
        > divergence * col("words") * (math.log(num_symbols) + log(context_count) / 2)
    )
    retained = materialize(
        retained.select(
            "context",
            "seen",
            log10(residual_prob / residual_suffix_prob).alias("log_backoff"),
        )
    )

    smoothed_prob = (count + smoothing * suffix_prob) / (context_count + smoothing)
    level = ngrams.join(retained.hint("merge"), "context", "left").select(
        "key",
        "count",
        coalesce(smoothed_prob, suffix_prob).alias("probability"),
        coalesce(
            log10(smoothed_prob / suffix_prob) - col("log_backoff"), lit(0.0)
        ).alias("lift"),
    )
    return retained.selectExpr("context AS key", "seen AS count", "log_backoff"), level


def _build_model(
    terms: DataFrame,
    num_levels: int,
    min_head_count: int,
    total_tokens: int,
    root_total: int,
) -> TextModel:
    """Collect terms with a count of at least `min_head_count`, and store the other contributing terms as Parquet."""
    in_head = (col("count") >= min_head_count) | (col("key") == END)
    is_backoff = col("is_backoff")
    head_terms = (
        terms.where(in_head).toArrow().sort_by("key").to_pandas().set_index("key")
    )
    head_levels = []
    context_arrays = (np.zeros(0), np.zeros(0, bool))
    for depth in range(num_levels):
        level_terms = head_terms[head_terms["depth"] == depth]
        lifts = level_terms["term"][~level_terms["is_backoff"].to_numpy()]
        head_levels.append(Level(lifts.index, lifts.to_numpy(), *context_arrays))
        backoffs = level_terms["term"][level_terms["is_backoff"].to_numpy()].reindex(
            lifts.index
        )
        context_arrays = backoffs.fillna(0).to_numpy(), backoffs.notna().to_numpy()

    is_word = (col("depth") == 0) & ~is_backoff
    tail_terms = terms.where(~in_head & (is_word | (col("term") != 0))).select(
        "key",
        is_word.alias("is_word"),
        when(is_word, log10(col("count") + 1)).otherwise(col("term")),
    )
    materialized_tail = materialize_as_parquet(
        tail_terms.toDF("key", "is_word", "term"), outlives=1
    )
    return TextModel(
        SuffixTree(tuple(head_levels), root_total),
        Tail.of(materialized_tail),
        total_tokens,
    )


def _exact_sum(col_name: str, resolution: float) -> Column:
    return F.sum(rint(col(col_name) / resolution).cast("long")) * resolution


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each token's `key` and `count` over all texts, pre-aggregating within tasks before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (hashes,) in _iter_key_batches(batches, lambda tokens: (tokens.hashes,)):
            keys, counts = np.unique(hashes, return_counts=True)
            yield from pa.table({"key": keys, "count": counts}).to_batches(1 << 18)

    partial_counts = texts.mapInArrow(count_partition, "key long, count long")
    return (
        partial_counts.repartition("key")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def _count_ngrams(
    texts: DataFrame,
    context_length: int,
    bloom_filter: BloomFilter,
    min_count: int,
    total_tokens: int,
) -> DataFrame:
    """Return the key, context, suffix and count of each (`context_length` + 1)-gram seen at least `min_count` times.

    Most n-grams occur only once, so partial counts are shuffled as packed arrays, one per key range, instead of
    as individual rows. The number of ranges (buckets) scales with `total_tokens`.
    """
    num_buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_tokens / _TOKENS_PER_BUCKET),
    )
    packed_dtypes = {"context": np.int64, "suffix": np.int64, "count": np.int32}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for contexts, suffixes in _iter_key_batches(
            batches, lambda tokens: tokens.candidates(context_length, bloom_filter)
        ):
            ngrams = _sum_ngram_counts(
                contexts, suffixes, np.ones(len(contexts), np.int8)
            )
            bucket_ids, sizes = np.unique(
                assign_buckets(ngrams["key"], num_buckets), return_counts=True
            )
            arrays = {
                name: pack_binary(ngrams[name].astype(dtype, copy=False), sizes)
                for name, dtype in packed_dtypes.items()
            }
            yield pa.record_batch({"bucket": bucket_ids, **arrays})

    def merge_counts(bucket: pa.Table) -> pa.Table:
        ngrams = _sum_ngram_counts(
            *(
                unpack_binary(bucket[name], dtype)[0]
                for name, dtype in packed_dtypes.items()
            )
        )
        return pa.table(ngrams).filter(ngrams["count"] >= min_count)

    partial_counts = texts.mapInArrow(
        count_partition, "bucket long, context binary, suffix binary, count binary"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "key long, context long, suffix long, count long"
    )


def _sum_ngram_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum the counts of each distinct n-gram and return the results sorted by key."""
    keys = ngram_keys(contexts, suffixes)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    first_idx = order[starts]
    sums = np.add.reduceat(counts[order], starts, dtype=np.int64)
    return {
        "key": keys[starts],
        "context": contexts[first_idx],
        "suffix": suffixes[first_idx],
        "count": sums,
    }


def _iter_key_batches(
    batches: Iterator[pa.RecordBatch],
    extract_keys: Callable[[Tokens], tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Tokenize the texts and yield their key columns in batches of about `_KEY_BATCH_SIZE` rows."""
    buffer, num_rows = [], 0
    for chunk in iter_chunks(batches):
        buffer.append(extract_keys(Tokens.split(chunk["text"])))
        num_rows += len(buffer[-1][0])
        if num_rows >= _KEY_BATCH_SIZE:
            columns, buffer, num_rows = (
                [np.concatenate(parts) for parts in zip(*buffer)],
                [],
                0,
            )
            yield columns
    if num_rows:
        yield [np.concatenate(parts) for parts in zip(*buffer)]
