"""Detect licence notices using a positional inverted index of rare words.

One pass over the corpus computes the inverse document frequency (IDF) of every template word. Each template is indexed
by its highest-IDF words and their offsets. It gets one more posting than the number of words a match may miss, so
every match contains at least one indexed word. Looking up a document's rare words yields candidate templates and
start positions. Only these candidates are checked by positional intersection with the document's words and by exact
matching of key phrases. The cost therefore scales with the number of rare words found rather than the number of
templates, and the IDF weights affect only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfolio.llm.license_templates import TEMPLATES, Template
from tickfolio.llm.tables import select_id_and_text
from tickfolio.llm.text import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    counts_to_offsets,
    iter_chunks,
    to_list_array,
    concat_ranges,
)

_SCHEMA = "doc_id long, n_words long, matches array<struct<label string, template int, start long, score double>>"
# Packs a word or template ID and a position into one integer key, so a single sorted array covers all IDs.
_TEXT_STRIDE = 1 << 40
_WORD_BATCH_SIZE = 1 << 20


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Scan documents for licence notices and return `doc_id`, `n_words` and `matches` for each input row.

    Matches are sorted by start position, then by template. Each has the template's label and index, the zero-based
    start position in words, and a score equal to the fraction of template words found. Words are sequences of
    digits, letters and non-ASCII characters, with A-Z lower-cased. A NULL or empty text has no words.
    IDs are passed through, so they may be NULL or duplicated. Texts are never truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(documents)
    index = TemplateIndex(
        templates, inverse_document_frequencies(texts, build_vocabulary(templates))
    )
    labels = pa.array([template.label for template in templates])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.split(chunk["text"], PUNCTUATION_SPLIT_TABLE)
            text_idx, starts, template_ids, scores = index.matches(words)
            fields = {
                "label": labels.take(template_ids),
                "template": template_ids.astype(np.int32),
                "start": starts,
            }
            flat_matches = pa.record_batch(
                {**fields, "score": scores}
            ).to_struct_array()
            matches = to_list_array(
                flat_matches.take(np.lexsort((starts, text_idx))),
                np.bincount(text_idx, minlength=len(chunk)),
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_words": words.counts, "matches": matches}
            )

    return texts.mapInArrow(scan_partition, _SCHEMA)


def inverse_document_frequencies(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each vocabulary word's IDF over all texts: ln((1 + document count) / (1 + document frequency))."""
    vocab_size = len(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(vocab_size + 1, np.int64)
        for chunk in iter_chunks(batches):
            words = Words.split(chunk["text"], PUNCTUATION_SPLIT_TABLE)
            positions, word_ids = _lookup_words(words, vocabulary)
            doc_freqs += np.bincount(
                np.unique(words.text_of(positions) * vocab_size + word_ids)
                % vocab_size,
                minlength=vocab_size + 1,
            )
            doc_freqs[vocab_size] += len(chunk)
        yield pa.record_batch(
            {"word": np.arange(vocab_size + 1), "holders": doc_freqs}
        ).filter(doc_freqs > 0)

    counts = np.zeros(vocab_size + 1)
    partial_counts = texts.mapInArrow(count_partition, "word long, holders long")
    for word_id, doc_freq in (
        partial_counts.groupBy("word").agg(F.sum("holders")).collect()
    ):
        counts[word_id] = doc_freq
    return np.log((1 + counts[vocab_size]) / (1 + counts[:vocab_size]))


class TemplateIndex:
    """Positional inverted index from rare words to templates, which are stored as one flat array of word IDs.

    `idf` holds one weight for each word in `build_vocabulary(templates)`.
    """

    def __init__(self, templates: Sequence[Template], idf: np.ndarray):
        self._vocabulary = build_vocabulary(templates)
        tokenized = [_words(template.text) for template in templates]
        if not all(
            words and 0 < template.coverage <= 1
            for words, template in zip(tokenized, templates)
        ):
            raise ValueError("a template needs words, and a coverage in (0, 1]")
        encoded = [
            pc.index_in(pa.array(words, pa.large_string()), self._vocabulary).to_numpy()
            for words in tokenized
        ]
        self._words = np.concatenate(encoded).astype(np.int64)
        self._lengths = np.array([*map(len, tokenized)])
        self._firsts = counts_to_offsets(self._lengths)
        self._slack = np.array([template.slack for template in templates])
        min_hits = self._lengths * [template.coverage for template in templates]
        self._needed = np.ceil(min_hits.round(9)).astype(np.int64)

        postings = sorted(
            (word_ids[offset], template_id, offset)
            for template_id, word_ids in enumerate(encoded)
            for offset in np.argsort(-idf[word_ids], kind="stable")[
                : len(word_ids) - self._needed[template_id] + 1
            ]
        )
        rare_words, self._posted_template, self._posted_offset = np.array(
            postings, np.int64
        ).T
        self._posting_counts = np.bincount(rare_words, minlength=len(self._vocabulary))
        phrase_spans = [
            _locate_phrase(phrase, words)
            for words, template in zip(tokenized, templates)
            for phrase in template.key_phrases
        ]
        self._phrase_offset, self._phrase_length = (
            np.array(phrase_spans, np.int64).reshape(-1, 2).T
        )
        self._phrase_counts = np.array(
            [len(template.key_phrases) for template in templates]
        )

    def matches(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start position, template ID and score of each match, sorted by template.

        A match may be aligned before the beginning of its text, in which case its start is reported as 0.
        """
        matched_words = _MatchedWords(
            words, self._vocabulary, margin=int((self._lengths + 2 * self._slack).max())
        )
        template_ids, starts = self.proposals(
            matched_words.numbers, matched_words.places
        )
        hits = matched_words.count(
            self._words,
            self._firsts[template_ids],
            self._lengths[template_ids],
            starts,
            self._slack[template_ids],
        )
        valid_idx = np.flatnonzero(hits >= self._needed[template_ids])
        valid_idx = valid_idx[
            self._has_key_phrases(
                matched_words, template_ids[valid_idx], starts[valid_idx]
            )
        ]
        template_ids = template_ids[valid_idx]
        starts = starts[valid_idx]
        hits = hits[valid_idx]

        # Deduplicate candidates: starts within the slack of each other refer to the same notice. Keep the one with
        # the most hits, breaking ties by the most exact-position hits and then by the earliest start.
        notice_ids = np.cumsum(
            np.diff(template_ids * _TEXT_STRIDE + starts, prepend=0)
            > self._slack[template_ids]
        )
        exact_hits = matched_words.count(
            self._words,
            self._firsts[template_ids],
            self._lengths[template_ids],
            starts,
            0 * starts,
        )
        order = np.lexsort((-exact_hits, -hits, notice_ids))
        best_idx = order[np.unique(notice_ids[order], return_index=True)[1]]
        return (
            *matched_words.in_texts(starts[best_idx]),
            template_ids[best_idx],
            hits[best_idx] / self._lengths[template_ids[best_idx]],
        )

    def proposals(
        self, word_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up words in the index and return all distinct (template ID, start) candidates within the slack."""
        word_idx, posting_idx = _members(word_ids, self._posting_counts)
        start_keys = np.unique(
            self._posted_template[posting_idx] * _TEXT_STRIDE
            + positions[word_idx]
            - self._posted_offset[posting_idx]
        )
        slack = self._slack[start_keys // _TEXT_STRIDE]
        return np.divmod(
            np.unique(concat_ranges(start_keys - slack, 2 * slack + 1)), _TEXT_STRIDE
        )

    def _has_key_phrases(
        self, matched_words: _MatchedWords, template_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        candidate_idx, phrase_idx = _members(template_ids, self._phrase_counts)
        slack = self._slack[template_ids[candidate_idx]]
        offsets = self._phrase_offset[phrase_idx]
        pair_idx = np.repeat(np.arange(len(phrase_idx)), 2 * slack + 1)
        flat_offsets = (self._firsts[template_ids[candidate_idx]] + offsets)[pair_idx]
        lengths = self._phrase_length[phrase_idx][pair_idx]
        positions = concat_ranges(
            starts[candidate_idx] + offsets - slack, 2 * slack + 1
        )
        matched_pairs = np.unique(
            pair_idx[
                matched_words.count(
                    self._words, flat_offsets, lengths, positions, 0 * positions
                )
                == lengths
            ]
        )
        return (
            np.bincount(candidate_idx[matched_pairs], minlength=len(starts))
            == self._phrase_counts[template_ids]
        )


class _MatchedWords:
    """IDs (`numbers`) and positions (`places`) of a batch's vocabulary words, padded so no match spans two texts."""

    def __init__(self, words: Words, vocabulary: pa.Array, margin: int):
        positions, self.numbers = _lookup_words(words, vocabulary)
        padding = margin * (1 + 2 * np.arange(len(words.counts)))
        self._margin = margin
        self._text_starts = words.bounds[:-1] + padding
        self.places = positions + padding[words.text_of(positions)]
        self._by_word = np.sort(
            self.numbers.astype(np.int64) * _TEXT_STRIDE + self.places
        )

    def count(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        starts: np.ndarray,
        slack: np.ndarray,
    ) -> np.ndarray:
        """For each span of `words` aligned at `starts`, count words found within `slack` of their expected position."""
        counts = np.zeros(len(starts), np.int64)
        for batch in np.array_split(
            np.arange(len(starts)), lengths.sum() // _WORD_BATCH_SIZE + 1
        ):
            span_idx = np.repeat(np.arange(len(batch)), lengths[batch])
            search_keys = words[
                concat_ranges(offsets[batch], lengths[batch])
            ] * _TEXT_STRIDE + concat_ranges(starts[batch], lengths[batch])
            counts[batch] = np.bincount(
                span_idx[
                    _is_within_tolerance(
                        self._by_word, search_keys, slack[batch][span_idx]
                    )
                ],
                minlength=len(batch),
            )
        return counts

    def in_texts(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map padded positions to text indices and word offsets. Positions just before a text are clamped to 0."""
        text_idx = (
            np.searchsorted(self._text_starts - self._margin, positions, "right") - 1
        )
        return text_idx, np.maximum(positions - self._text_starts[text_idx], 0)


def build_vocabulary(templates: Sequence[Template]) -> pa.Array:
    """Return the sorted, distinct words of the templates."""
    return pa.array(
        sorted({word for template in templates for word in _words(template.text)}),
        pa.large_string(),
    )


def _members(group_ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Explode `group_ids` into (input index, item index) pairs, for items stored contiguously by group."""
    return np.repeat(np.arange(len(group_ids)), sizes[group_ids]), concat_ranges(
        counts_to_offsets(sizes)[group_ids], sizes[group_ids]
    )


def _words(text: str) -> list[str]:
    return Words.split(pa.array([text]), PUNCTUATION_SPLIT_TABLE).spelt().to_pylist()


def _locate_phrase(phrase: str, template_words: list[str]) -> tuple[int, int]:
    words = _words(phrase)
    for start in range(len(template_words)):
        if words and template_words[start : start + len(words)] == words:
            return start, len(words)
    raise ValueError(f"the key phrase {phrase!r} is not part of its template")


def _lookup_words(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and vocabulary IDs of the in-vocabulary words."""
    word_ids = pc.index_in(words.spelt(), vocabulary).fill_null(-1).to_numpy()
    positions = np.flatnonzero(word_ids >= 0)
    return positions, word_ids[positions]


def _is_within_tolerance(
    sorted_values: np.ndarray, targets: np.ndarray, tolerance: np.ndarray
) -> np.ndarray:
    """Return a mask of the targets that are within `tolerance` of any of `sorted_values`."""
    return np.searchsorted(
        sorted_values, targets + tolerance, "right"
    ) > np.searchsorted(sorted_values, targets - tolerance, "left")
