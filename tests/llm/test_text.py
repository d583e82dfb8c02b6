"""Test tokenization and word hashing against regex-based reference implementations."""

import itertools
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import ascii_lower, words_of
from tickfolio.llm.text import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    Words,
    iter_chunks,
)

TEXTS = st.lists(
    st.text(" \t\x00\x0b\x1c\x7f_aB7É😀", max_size=60) | st.text("ab", max_size=70),
    min_size=1,
    max_size=5,
)


@pytest.mark.parametrize(
    ("translation", "split"),
    [
        (PUNCTUATION_SPLIT_TABLE, words_of),
        (
            WHITESPACE_SPLIT_TABLE,
            lambda text: re.findall(r"[^ \t-\r]+", ascii_lower(text)),
        ),
    ],
    ids=["punctuation", "white space"],
)
@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_tokens_match_reference_and_map_one_to_one_to_hashes(translation, split, texts):
    words = Words.split(pa.array(["sliced off", *texts, *texts])[1:], translation)
    tokens = words.spelt().to_pylist()
    assert [tokens[start:end] for start, end in itertools.pairwise(words.bounds)] == [
        *map(split, texts)
    ] * 2
    assert (
        len(set(tokens))
        == len(set(words.hashes()))
        == len(set(zip(tokens, words.hashes())))
    )


def test_no_hash_collisions_for_words_differing_in_two_positions():
    variants = {
        "x" * first + a + "x" * (second - first - 1) + b + "x" * (35 - second)
        for first, second in itertools.combinations(range(36), 2)
        for a, b in itertools.product("\x00ahpqy", repeat=2)
    }
    tokens = {word[:length] for word in variants for length in (7, 8, 16, 32, 36)}
    assert len(
        set(Words.split(pa.array(tokens), WHITESPACE_SPLIT_TABLE).hashes())
    ) == len(tokens)


def test_iter_chunks_preserves_rows_and_isolates_oversized_text():
    texts = ["ab", "cd", "", "far too long", "e", "f", "g", "h"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks(
            [pa.record_batch({"text": texts})], max_bytes=4, max_rows=3
        )
    ]
    assert chunks == [["ab", "cd", ""], ["far too long"], ["e", "f", "g"], ["h"]]
