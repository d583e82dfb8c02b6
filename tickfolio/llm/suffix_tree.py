"""The in-memory, array-backed part of a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A context of n words is a node at depth n. It stores smoothed probabilities for the words that frequently follow it;
all other words share the remaining probability mass in proportion to the prediction of the context's suffix. A
context is retained only if its distribution diverges from its suffix's. Otherwise it inherits that distribution, so
traversing the tree yields the prediction of the longest retained suffix.

In log space the traversal is a sum of the root term, the back-off weight of each context preceding a token, and the
lift of each n-gram ending at it. Tasks sum the terms of frequent n-grams locally and emit the other keys for a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tickfolio.llm.sieve import BloomFilter
from tickfolio.llm.text import WHITESPACE_SPLIT_TABLE, Words, mix_hashes

#: End-of-text token, also used as the start-of-text token in a context.
END = 0
NOT_FOUND = -1


@dataclass(frozen=True)
class Tokens:
    """Tokenized texts: 64-bit word `hashes` with an END_TOKEN after each text, and per-text offsets in `bounds`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Tokens:
        """Tokenize on ASCII whitespace, with A-Z lower-cased."""
        words = Words.split(texts, WHITESPACE_SPLIT_TABLE)
        hashes = np.insert(words.hashes().view(np.int64), words.bounds[1:], END)
        return cls(hashes, words.bounds + np.arange(len(words.bounds)))

    def runs(self, max_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1, yield the key of the n-gram ending at each token and whether it is within one text."""
        keys = self.hashes
        within_text = np.ones(len(self.hashes), bool)
        yield keys, within_text
        for length in range(1, max_length):
            keys = ngram_keys(np.roll(keys, 1), keys)
            within_text = within_text & self.before(within_text, length, False)
            yield keys, within_text

    def before(
        self, values: np.ndarray, length: int, fill_value: int | bool
    ) -> np.ndarray:
        """Return the value of the `length`-gram preceding each token. Only END_TOKEN precedes a text's first token."""
        shifted = np.roll(values, 1)
        if length > 1:
            shifted[self.bounds[:-1]] = fill_value
        return shifted

    def candidates(
        self, length: int, bloom_filter: BloomFilter
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context and suffix keys (`length` tokens each) of n-grams where both pass `bloom_filter`."""
        *_, (keys, within_text) = self.runs(length)
        is_candidate = within_text & bloom_filter.may_hold(keys)
        ends = np.flatnonzero(is_candidate & self.before(is_candidate, length, False))
        return keys[ends - 1], keys[ends]


def ngram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute 64-bit n-gram keys from the keys of the context (last word dropped) and suffix (first word dropped)."""
    return mix_hashes(
        mix_hashes(contexts.view(np.uint64) + np.uint64(1)) + suffixes.view(np.uint64)
    ).view(np.int64)


@dataclass(frozen=True)
class Level:
    """The frequent n-grams of one length, and the `lift` each adds to the log10 probability of its last token.

    `log_backoff` and `retained` are indexed by context, aligned with the previous level's keys.
    """

    keys: pd.Index
    lift: np.ndarray
    log_backoff: np.ndarray
    retained: np.ndarray


@dataclass(frozen=True)
class SuffixTree:
    """`levels[n]` holds the contexts of n words. The root is the add-one estimate `(count + 1) / root_total`."""

    levels: tuple[Level, ...]
    root_total: int

    def log_probabilities(
        self, tokens: Tokens
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return whether each token is in the root level, and its unigram and conditional log10 probabilities.

        Both probabilities omit the terms of words and n-grams that are not stored in this tree.
        """
        _, missing, unigram_log_probs, log_probs = self.walk(tokens)
        return ~missing[0], unigram_log_probs, log_probs

    def walk(
        self, tokens: Tokens
    ) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray, np.ndarray]:
        """Return each token's n-gram key and missing flag per level, then its unigram and conditional log10 sums."""
        keys, within_text = zip(*tokens.runs(len(self.levels)))
        ngram_indices = self.levels[0].keys.get_indexer(keys[0])
        log_probs = unigram_log_probs = _take_or_zero(
            self.levels[0].lift, ngram_indices
        )
        missing = [ngram_indices == NOT_FOUND]
        for length, level in enumerate(self.levels[1:], 1):
            context_indices = tokens.before(ngram_indices, length, NOT_FOUND)
            candidates = np.flatnonzero(
                (context_indices != NOT_FOUND) & (ngram_indices != NOT_FOUND)
            )
            ngram_indices = np.full(len(ngram_indices), NOT_FOUND)
            ngram_indices[candidates] = level.keys.get_indexer(keys[length][candidates])
            log_probs = (
                log_probs
                + _take_or_zero(level.log_backoff, context_indices)
                + _take_or_zero(level.lift, ngram_indices)
            )
            missing.append(within_text[length] & (ngram_indices == NOT_FOUND))
        return list(keys), missing, unigram_log_probs, log_probs


def _take_or_zero(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return (
        np.where(indices != NOT_FOUND, values[indices], 0)
        if len(values)
        else np.zeros(len(indices))
    )
