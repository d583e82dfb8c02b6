"""Score texts with a suffix tree whose rare n-grams (the tail) do not fit in a single task.

Texts are scored locally against the head, in batches of several thousand identified by `sheet`. Each batch sends one
array of distinct missing keys to each tail bucket and receives an array with one sum per text. Texts are never
shuffled, and each key adds eight bytes to the shuffle plus two per occurrence. A join row would cost several times that.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, monotonically_increasing_id

from tickfolio.llm.sieve import BloomFilter
from tickfolio.llm.suffix_tree import SuffixTree, Tokens
from tickfolio.llm.text import iter_chunks, to_list_array, pack_binary, unpack_binary
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize
from tickfolio.plans.sizes import repartition_for_fanout

_TERMS_PER_BUCKET = 1 << 18
_USES_PER_SHEET = 1 << 20
_TEXTS_PER_SHEET = 1 << 15
_REQUEST_BYTES_PER_LANE = 24 << 20
# Terms are summed in fixed point at this resolution, so scores do not depend on summation order.
_RESOLUTION = 2.0**-32
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_SCORE_BATCH_SCHEMA = f"texts array<struct<{_SCORE_SCHEMA}>>, requests array<struct<bucket long, keys binary, uses binary>>"


@dataclass(frozen=True)
class Tail:
    """A table of `count` score `terms`: each `key`'s context term or, if `is_word`, its root gain over an unseen word."""

    terms: DataFrame
    count: int
    sieve: BloomFilter

    @classmethod
    def of(cls, terms: DataFrame) -> Tail:
        """Build a tail from materialized terms."""
        count = terms.count()
        return cls(terms, count, BloomFilter.of(terms, count))


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Assign keys to equal-width range buckets."""
    return (keys >> 32) * buckets >> 32


def compute_scores(texts: DataFrame, head: SuffixTree, tail: Tail) -> DataFrame:
    """Score a table of `doc_id` and `text`. Hot buckets are salted by `lane` to spread their requests across tasks."""
    buckets = max(math.ceil(tail.count / _TERMS_PER_BUCKET), 1)
    bloom_filter = tail.sieve
    score_batches = texts.mapInArrow(
        lambda batches: _iter_score_batches(batches, head, bloom_filter, buckets),
        _SCORE_BATCH_SCHEMA,
    )
    score_batches = materialize(
        score_batches.withColumn("sheet", monotonically_increasing_id())
    )

    requests = score_batches.selectExpr("sheet", "inline(requests)")
    salt_count_expr = expr(
        f"ceil(sum(length(keys) + length(uses)) / {_REQUEST_BYTES_PER_LANE}) AS lanes"
    )
    salt_counts = Lookup(requests.groupBy("bucket").agg(salt_count_expr), "bucket")
    salted_requests = salt_counts.join(requests).selectExpr(
        "* EXCEPT (lanes)", "pmod(xxhash64(sheet), lanes) AS lane"
    )
    bucket_expr = f"shiftright(shiftright(key, 32) * {buckets}, 32) AS bucket"
    terms = tail.terms.selectExpr(
        bucket_expr, "key", "is_word", f"bigint(rint(term / {_RESOLUTION!r}d)) AS term"
    )
    replicated_terms = salt_counts.join(terms, "inner").selectExpr(
        "* EXCEPT (lanes)", "explode(sequence(0L, lanes - 1)) AS lane"
    )

    by_bucket = _repartition_and_group(salted_requests, "bucket", "lane").cogroup(
        _repartition_and_group(replicated_terms, "bucket", "lane")
    )
    responses = by_bucket.applyInArrow(
        _lookup_tail_terms, "sheet long, texts binary, sums binary"
    )
    by_batch = _repartition_and_group(
        score_batches.select("sheet", "texts"), "sheet"
    ).cogroup(_repartition_and_group(responses, "sheet"))
    return by_batch.applyInArrow(_finalize_scores, _SCORE_SCHEMA)


def _repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    return repartition_for_fanout(rows, *keys).groupBy(*keys)


def _iter_score_batches(
    batches: Iterator[pa.RecordBatch],
    head: SuffixTree,
    bloom_filter: BloomFilter,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    scores, keys, counts = [], [], []
    for chunk in iter_chunks(batches, max_rows=_TEXTS_PER_SHEET // 2):
        for buffer, part in zip(
            (scores, keys, counts), _score_with_head(chunk, head, bloom_filter)
        ):
            buffer.append(part)
        if (
            sum(map(len, keys)) >= _USES_PER_SHEET
            or sum(map(len, scores)) >= _TEXTS_PER_SHEET // 2
        ):
            yield _build_score_batch(
                pa.concat_batches(scores),
                np.concatenate(keys),
                np.concatenate(counts),
                buckets,
            )
            scores, keys, counts = [], [], []
    if scores:
        yield _build_score_batch(
            pa.concat_batches(scores),
            np.concatenate(keys),
            np.concatenate(counts),
            buckets,
        )


def _score_with_head(
    chunk: pa.RecordBatch, head: SuffixTree, bloom_filter: BloomFilter
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return partial scores that treat rare words as unseen, the candidate tail keys, and the key count per text."""
    tokens = Tokens.split(chunk["text"])
    keys, missing, unigram_log_probs, log_probs = head.walk(tokens)
    rare_word_counts = np.add.reduceat(missing[0], tokens.bounds[:-1], dtype=np.int64)
    unseen_log_probs = -rare_word_counts * math.log10(head.root_total)
    scores = {
        "doc_id": chunk["doc_id"],
        "n_tokens": np.diff(tokens.bounds),
        "n_known": np.diff(tokens.bounds) - rare_word_counts,
        "base_score": np.add.reduceat(unigram_log_probs, tokens.bounds[:-1])
        + unseen_log_probs,
        "score": np.add.reduceat(log_probs, tokens.bounds[:-1]) + unseen_log_probs,
    }
    lookup_indices = np.flatnonzero(
        np.column_stack(
            [
                is_missing & bloom_filter.may_hold(level_keys)
                for level_keys, is_missing in zip(keys, missing)
            ]
        )
    )
    counts = np.diff(np.searchsorted(lookup_indices, tokens.bounds * len(keys)))
    return (
        pa.record_batch(scores),
        np.column_stack(keys).ravel()[lookup_indices],
        counts,
    )


def _build_score_batch(
    scores: pa.RecordBatch, keys: np.ndarray, counts: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack scores and requests into one row. `uses` lists text indices by key, with each key's first bit-inverted."""
    order = np.argsort(keys)
    keys = keys[order]
    text_indices = np.repeat(np.arange(len(counts), dtype=np.int16), counts)[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    bucket_ids, starts, occurrence_counts = np.unique(
        assign_buckets(keys, buckets), return_index=True, return_counts=True
    )
    requests = {
        "bucket": bucket_ids,
        "keys": pack_binary(
            keys[is_first], np.add.reduceat(is_first, starts, dtype=np.int64)
        ),
        "uses": pack_binary(
            np.where(is_first, ~text_indices, text_indices), occurrence_counts
        ),
    }
    tables = {"texts": scores, "requests": pa.record_batch(requests)}
    return pa.record_batch(
        {
            name: to_list_array(rows.to_struct_array(), [len(rows)])
            for name, rows in tables.items()
        }
    )


def _lookup_tail_terms(requests: pa.Table, terms: pa.Table) -> pa.Table:
    """Return each request's matching `texts` in this bucket, with three `sums` each: known words, root terms, all terms."""
    is_word = terms["is_word"].to_numpy().astype(np.int64)
    term = terms["term"].to_numpy()
    tail_keys, sums_by_key = _sum_by_label(
        terms["key"].to_numpy(), (is_word, is_word * term, term)
    )
    (keys, _), (occurrences, counts) = unpack_binary(
        requests["keys"], np.int64
    ), unpack_binary(requests["uses"], np.int16)
    key_indices = pd.Index(tail_keys).get_indexer(keys)[np.cumsum(occurrences < 0) - 1]
    group_ids = np.repeat(
        np.arange(len(requests)) * _TEXTS_PER_SHEET, counts
    ) + np.maximum(occurrences, ~occurrences)
    group_ids, key_indices = group_ids[key_indices >= 0], key_indices[key_indices >= 0]
    group_ids, sums = _sum_by_label(
        group_ids, (column[key_indices] for column in sums_by_key)
    )
    request_indices, text_indices = np.divmod(group_ids, _TEXTS_PER_SHEET)
    counts = np.bincount(request_indices, minlength=len(requests))
    responses = {
        "texts": pack_binary(text_indices.astype(np.int16), counts),
        "sums": pack_binary(np.column_stack(sums), counts),
    }
    return pa.table({"sheet": requests["sheet"], **responses})


def _sum_by_label(
    labels: np.ndarray, columns: Iterable[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct labels in order of appearance, and each column's exact sum per label."""
    codes, unique_labels = pd.factorize(labels)
    sums = []
    for column in columns:
        sums.append(np.zeros(len(unique_labels), np.int64))
        np.add.at(sums[-1], codes, column)
    return unique_labels, sums


def _finalize_scores(sheet: pa.Table, answers: pa.Table) -> pa.Table:
    scores = pa.Table.from_struct_array(sheet["texts"][0].values)
    sums = np.zeros((len(scores), 3), np.int64)
    np.add.at(
        sums,
        unpack_binary(answers["texts"], np.int16)[0],
        unpack_binary(answers["sums"], np.int64)[0].reshape(-1, 3),
    )
    tail_sums = {
        "n_known": sums[:, 0],
        "base_score": sums[:, 1] * _RESOLUTION,
        "score": sums[:, 2] * _RESOLUTION,
    }
    final_scores = {
        name: scores[name].to_numpy() + terms for name, terms in tail_sums.items()
    }
    return pa.table(
        {"doc_id": scores["doc_id"], "n_tokens": scores["n_tokens"], **final_scores}
    )
