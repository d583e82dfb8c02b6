"""Language identification with string kernels.

Two texts are compared by the blended-spectrum presence kernel: the number of byte n-grams, of every length from
1 to `longest_gram`, that occur in both, normalized so that a text scores 1 against itself. A few training texts act
as Nystroem landmarks. One-versus-rest kernel ridge regression then needs only a text's kernel values against
the landmarks, so training and prediction are matrix products over batches of texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    col,
    collect_set,
    inline,
    row_number,
    xxhash64,
)

from tickfolio.functions.columns import quoted_columns
from tickfolio.llm.tables import repartition_if_small, sanitize_text
from tickfolio.llm.text import pad_with_spaces, iter_chunks, to_utf8_bytes
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize_with_metrics

UNDETERMINED = "und"
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_BATCH_TEXTS, _BATCH_BYTES = 64, 256 << 10
_TRAINING_TASKS = 16
_WINDOW_CHARACTERS = 1024
_ROUNDING_TOLERANCE = 1e-12
_LETTER_PATTERN = r"\p{L}"
_LETTERS_ONLY = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Landmarks:
    """Bitmap of landmark n-grams, with one row per hash bucket and one bit per landmark (a fixed 32 KB each)."""

    bits: np.ndarray
    gram_counts: np.ndarray
    longest_gram: int

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        buckets, presence = build_ngram_presence(texts, self.longest_gram)
        landmark_presence = np.unpackbits(
            self.bits[buckets], axis=1, count=len(self.gram_counts)
        ).astype(np.float32)
        text_ngram_counts = np.maximum(presence.sum(axis=1, dtype=np.float64), 1)
        return (presence @ landmark_presence) / np.sqrt(
            np.outer(text_ngram_counts, self.gram_counts)
        )

    def cover(self, text: str) -> bool:
        """Return whether the landmarks contain most of the text's n-grams, correcting for hash collisions.

        The full text is counted in fixed-size windows so that rare n-grams do not dominate in long texts.
        """
        windows = [
            text[start : start + _WINDOW_CHARACTERS]
            for start in range(0, len(text), _WINDOW_CHARACTERS)
        ]
        known_ngrams = total_ngrams = 0
        for batch_start in range(0, len(windows), _BATCH_TEXTS):
            buckets, presence = build_ngram_presence(
                pa.array(windows[batch_start : batch_start + _BATCH_TEXTS]),
                self.longest_gram,
            )
            known_ngrams += np.count_nonzero(presence[:, self._used[buckets]])
            total_ngrams += np.count_nonzero(presence)
        return known_ngrams > total_ngrams * (1 + self._used.mean()) / 2

    @cached_property
    def _used(self) -> np.ndarray:
        return self.bits.any(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """Regression weights for each landmark and language. A model trained on no examples has no landmarks."""

    languages: list[str]
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the top-scoring language for each text and its regression output, clipped to [0, 1]."""
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.landmarks:
            outputs = self.landmarks.kernel(texts) @ self.weights
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            # A matrix product may round identical columns differently, so detect ties with a tolerance.
            is_max = outputs >= outputs.max(axis=1, keepdims=True) - _ROUNDING_TOLERANCE
            lang_indices[has_letter] = is_max.argmax(axis=1)[has_letter]
            scores[has_letter] = outputs.max(axis=1).clip(0, 1)[has_letter]
        predictions = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    labeled_docs: DataFrame,
    examples_per_language: int = 4000,
    landmarks: int = 256,
    longest_gram: int = 4,
    ridge: float = 0.05,
) -> LanguageModel:
    """Train a language classifier using only the `text` and `lang` columns.

    Up to `examples_per_language` distinct texts are sampled per language, based on a hash of the text.
    Rows with no language or no letters are skipped, and duplicate rows count once.
    """
    examples, metrics = materialize_with_metrics(
        _sample_training_examples(labeled_docs, examples_per_language),
        names=collect_set("lang"),
    )
    languages = sorted(metrics["names"])
    if not languages:
        return LanguageModel([])
    basis = _build_landmarks(
        examples.filter(col("draw") <= math.ceil(landmarks / len(languages))),
        longest_gram,
    )
    num_landmarks = len(basis.gram_counts)

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for chunk in iter_chunks(batches, _BATCH_BYTES, _BATCH_TEXTS):
            kernel = basis.kernel(chunk["text"])
            targets = np.eye(len(languages))[
                pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
            ]
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    # Each task returns one matrix to the driver, so cap the task count regardless of how the sample is partitioned.
    partial_sums = (
        examples.coalesce(_TRAINING_TASKS)
        .mapInArrow(accumulate_normal_equations, "sums binary")
        .collect()
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        num_landmarks, -1
    )
    penalty = ridge * _compute_landmark_kernel(basis) + 1e-8 * np.eye(num_landmarks)
    return LanguageModel(
        languages,
        basis,
        np.linalg.solve(sums[:, :num_landmarks] + penalty, sums[:, num_landmarks:]),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: Column | str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1), predicted only from `text`, without truncation.

    Texts that are NULL or have no letters get `und` with score 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Rows are scored independently and all are kept, so empty
    input produces empty output. Existing `lang_pred` and `score` columns are replaced.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = iter_chunks(
            [pa.record_batch({"text": texts})], _BATCH_BYTES, _BATCH_TEXTS
        )
        return pa.concat_arrays([model.predict(batch["text"]) for batch in batches])

    df = repartition_if_small(documents.drop("lang_pred", "score"))
    # A generator keeps Spark from evaluating the model a second time for a filter on its output.
    return df.select(*quoted_columns(df), inline(array(predict(sanitize_text(text)))))


def filter_known_languages(
    documents: DataFrame, model: LanguageModel, score_threshold: float
) -> DataFrame:
    """Keep rows whose `text` has a letter and either meets `score_threshold` or consists mostly of known n-grams.

    A low score alone is inconclusive, because kernel values are small for texts much shorter or longer than the
    landmarks. Rows are evaluated independently and the schema is unchanged. A model with no languages drops all rows.
    """

    def compute_known_mask(texts: pa.Array) -> pa.Array:
        predictions, scores = (
            field.to_numpy(zero_copy_only=False)
            for field in model.predict(texts).flatten()
        )
        known_mask = predictions != UNDETERMINED
        for row in np.flatnonzero(known_mask & (scores < score_threshold)):
            known_mask[row] = model.landmarks.cover(texts[row].as_py())
        return pa.array(known_mask)

    @arrow_udf("boolean")
    def is_known(texts: pa.Array) -> pa.Array:
        batches = iter_chunks(
            [pa.record_batch({"text": texts})], _BATCH_BYTES, _BATCH_TEXTS
        )
        return pa.concat_arrays(
            [compute_known_mask(batch["text"]) for batch in batches]
        )

    # Mark the UDF as nondeterministic so Spark does not push the filter below the repartition.
    return repartition_if_small(documents).filter(
        is_known.asNondeterministic()(sanitize_text())
    )


def build_ngram_presence(
    texts: pa.Array, longest_gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram buckets that occur in a batch and a binary text-by-bucket presence matrix.

    Texts are lowercased and padded with a space at each end. Non-letter ASCII characters are treated as spaces.
    """
    data, offsets = to_utf8_bytes(pad_with_spaces(pc.utf8_lower(texts)))
    codes = np.frombuffer(data.translate(_LETTERS_ONLY), np.uint8)
    is_active = np.zeros(_NUM_BUCKETS + 1, bool)
    hashes = np.ones(len(codes), np.uint32)
    buckets_by_length = []
    for shift in range(min(longest_gram, len(codes))):
        hashes = (hashes[: len(codes) - shift] + codes[shift:]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        buckets = (hashes * _HASH_MULTIPLIER) >> (32 - _BUCKET_BITS)
        # Assign n-grams that cross a text boundary to a sentinel bucket.
        crossing_starts = (offsets[1:-1, None] - np.arange(1, shift + 1)).ravel()
        buckets[
            crossing_starts[(crossing_starts >= 0) & (crossing_starts < len(buckets))]
        ] = _NUM_BUCKETS
        is_active[buckets] = True
        buckets_by_length.append(buckets)

    active_buckets = np.flatnonzero(is_active[:_NUM_BUCKETS])
    bucket_to_column = np.full(_NUM_BUCKETS + 1, len(active_buckets), np.int32)
    bucket_to_column[active_buckets] = np.arange(len(active_buckets))
    presence = np.zeros((len(texts), len(active_buckets) + 1), bool)
    row_starts = np.repeat(
        np.arange(len(texts), dtype=np.int32) * presence.shape[1], np.diff(offsets)
    )
    for buckets in buckets_by_length:
        presence.ravel()[
            row_starts[: len(buckets)] + bucket_to_column.take(buckets)
        ] = True
    return active_buckets, presence[:, :-1].astype(np.float32)


def _sample_training_examples(labeled_docs: DataFrame, per_language: int) -> DataFrame:
    """Sample training examples, numbered per language by `draw`. Only about twice the sample size is shuffled."""
    valid_docs = labeled_docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    valid_docs = valid_docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    valid_docs = valid_docs.withColumn("lot", xxhash64("text") / 2.0**64 + 0.5)
    lang_counts = Lookup(
        valid_docs.groupBy("lang").agg(approx_count_distinct("lot").alias("texts")),
        "lang",
    )
    sampled = (
        lang_counts.join(valid_docs)
        .filter(col("lot") * col("texts") <= 2 * per_language)
        .distinct()
    )
    sample_rank = row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    ranked = sampled.select("lang", "text", sample_rank.alias("draw")).filter(
        col("draw") <= per_language
    )
    return ranked.repartition(_TRAINING_TASKS, "draw").sortWithinPartitions(
        "draw", "lang"
    )


def _build_landmarks(examples: DataFrame, longest_gram: int) -> Landmarks:
    @arrow_udf("binary")
    def build_bitmaps(texts: pa.Array) -> pa.Array:
        buckets_per_text = (
            build_ngram_presence(texts[row : row + 1], longest_gram)[0]
            for row in range(len(texts))
        )
        return pa.array(
            [
                np.packbits(np.bincount(buckets, minlength=_NUM_BUCKETS)).tobytes()
                for buckets in buckets_per_text
            ],
            pa.binary(),
        )

    rows = sorted(
        examples.select("lang", "draw", build_bitmaps("text").alias("bitmap")).collect()
    )
    bits = np.zeros((_NUM_BUCKETS, math.ceil(len(rows) / 8)), np.uint8)
    counts = np.zeros(len(rows))
    for index, row in enumerate(rows):
        buckets = np.flatnonzero(np.unpackbits(np.frombuffer(row.bitmap, np.uint8)))
        bits[buckets, index // 8] |= 0x80 >> index % 8
        counts[index] = len(buckets)
    return Landmarks(bits, counts, longest_gram)


def _compute_landmark_kernel(landmarks: Landmarks) -> np.ndarray:
    counts = landmarks.gram_counts
    nonzero_rows = landmarks.bits[landmarks.bits.any(axis=1)]
    shared_counts = np.zeros((len(counts), len(counts)))
    for chunk in np.array_split(nonzero_rows, 16):
        presence = np.unpackbits(chunk, axis=1, count=len(counts)).astype(np.float32)
        shared_counts += presence.T @ presence
    return shared_counts / np.sqrt(np.outer(counts, counts))
