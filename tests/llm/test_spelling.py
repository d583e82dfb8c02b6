"""Test spelling variant detection against a brute-force search over all single-character edits."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    ascii_lower,
    documents,
    read_arrow_table,
    with_extra_columns,
)
from tests.support import assert_same_table, table
from tickfolio.llm import jobs
from tickfolio.llm.letter_trie import (
    EncodedWords,
    find_reachable_leaves,
    find_reachable_shards,
)
from tickfolio.llm.spelling import (
    count_words,
    group_variants,
    find_near_pairs,
    normalize_spelling,
    extract_words,
)


def single_edit_variants(word, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {
        prefix + char + suffix[skip:]
        for prefix, suffix in splits
        for char in ["", *alphabet]
        for skip in (0, 1)
    } - {word}


def reference_variants(counts):
    alphabet = set("".join(counts))
    neighbors = {
        word: single_edit_variants(word, alphabet) & counts.keys() for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def extract_letter_runs(text):
    return re.findall("[A-Za-zÀ-ÿ]+", ascii_lower(text))


def make_vocabulary(spark, rows):
    return with_extra_columns(
        table(spark, "word string, n long", list(rows)), "id", "vector", "form", "a.b"
    )


def generate_word_counts():
    """Generate counts for small-alphabet words (`a` and `v` share a letter group), anagrams and repeated letters."""
    rng = random.Random(1)
    words = {"".join(rng.choices("avbé😀", k=rng.randint(1, 7))) for _ in range(1500)}
    words |= {
        *map("".join, itertools.permutations("stream")),
        "streams",
        "strea",
        "streak",
    }
    words |= {"z" * n + suffix for n in range(5, 12) for suffix in ("", "e", "ee")}
    return {word: rng.choice([1, 2, 4, 8, 16, 32]) for word in sorted(words)}


def test_spelling_variants_job_matches_brute_force(spark, sample):
    counts = Counter(
        token
        for text in read_arrow_table(sample, "documents")["text"].to_pylist()
        for token in extract_letter_runs(text)
    )
    expected = reference_variants(
        {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    )
    assert_same_table(jobs.spelling_variants(spark, sample.folder), expected)


@pytest.mark.parametrize(("shard_words", "leaf_words"), [(50_000, 1000), (40, 256)])
def test_finds_all_pairs_across_shards_and_oversized_leaves(
    spark, shard_words, leaf_words
):
    counts = generate_word_counts()
    variants_df = group_variants(
        make_vocabulary(spark, counts.items()),
        shard_words=shard_words,
        leaf_words=leaf_words,
    )
    assert_same_table(variants_df, reference_variants(counts))


def test_pairs_are_unique_when_most_leaves_are_oversized(spark_at_scale):
    counts = generate_word_counts()
    pairs_df = find_near_pairs(
        make_vocabulary(spark_at_scale, counts.items()), shard_words=3, leaf_words=3
    )
    expected = [
        (a, b)
        for a in counts
        for b in single_edit_variants(a, set("".join(counts)))
        if a < b and b in counts
    ]
    assert_same_table(
        pairs_df.selectExpr(
            "least(a.word, b.word) AS a", "greatest(a.word, b.word) AS b"
        ),
        expected,
    )


def test_group_variants_handles_ties_thresholds_and_long_chains(spark):
    chain = [("x" * length, 2**length) for length in range(5, 45)]
    rows = [
        ("colour", 3),
        ("colours", 6),
        ("coloúr", 6),
        ("flavor", 4),
        ("flavour", 7),
        ("flavuor", 1),
        *chain,
    ]
    variants = {
        row.word: row[1:]
        for row in group_variants(make_vocabulary(spark, rows)).collect()
    }
    assert variants["colour"] == ("colours", "colours", 3, 2, 6)
    assert variants["flavor"] == (None, "flavor", 4, 2, None) and variants[
        "flavuor"
    ] == ("flavor", "flavor", 1, 1, 4)
    assert {variants[word][1] for word, _ in chain} == {"x" * 44}


def test_handles_edge_case_texts_and_very_long_words(spark):
    long_word = "Ab" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (None, "ÉCOLE école, École×2 short tiny"),
        (3, f"{long_word} {long_word[1:]}"),
    ]
    rows += [(4, long_word)] * 2
    counts_df = count_words(
        extract_words(documents(spark, rows, "word", "run")), min_count=1
    )
    a, b = long_word.lower(), long_word.lower()[1:]
    expected = [
        ("École", None, "École", 1, 2, None),
        ("école", None, "école", 1, 1, None),
    ]
    expected += [
        ("École×", None, "École×", 1, 1, None),
        ("short", None, "short", 1, 0, None),
    ]
    assert_same_table(
        group_variants(counts_df),
        [*expected, (a, None, a, 3, 1, None), (b, a, a, 1, 1, 3)],
    )


def test_handles_edge_case_and_empty_vocabularies(spark):
    rows = [
        (None, 5),
        ("", 5),
        ("word", 1),
        ("word", 1),
        ("ward", None),
        ("wart", None),
    ]
    expected = [("word", None, "word", 2, 1, None), ("ward", "word", "word", 0, 2, 2)]
    assert_same_table(
        group_variants(make_vocabulary(spark, rows)),
        [*expected, ("wart", None, "wart", 0, 1, None)],
    )
    assert group_variants(count_words(extract_words(documents(spark, [])))).isEmpty()


@settings(deadline=None)
@given(
    st.lists(
        st.text("av\0é", min_size=1, max_size=12), min_size=2, max_size=30, unique=True
    ),
    st.data(),
)
def test_trie_finds_all_single_edit_pairs_and_verification_is_exact(words, data):
    words = sorted(
        {
            *words,
            *(
                data.draw(
                    st.sampled_from(sorted(single_edit_variants(word, "avb") - {""}))
                )
                for word in words
            ),
        }
    )
    expected_pairs = {
        (i, j)
        for i, j in itertools.permutations(range(len(words)), 2)
        if words[j] in single_edit_variants(words[i], "avb\0é")
    }
    encoded = EncodedWords.of(pa.array(words))
    left, right = np.array(list(itertools.permutations(range(len(words)), 2))).T
    is_match = encoded.one_edit_apart(left, right)
    assert set(zip(left[is_match], right[is_match])) == expected_pairs

    vectors = encoded.vectors()
    leaves = np.unique(vectors)
    leaf_pairs = [
        pair
        for batch in find_reachable_leaves(leaves, leaves)
        for pair in zip(*(leaves[indices] for indices in batch))
    ]
    assert len(leaf_pairs) == len(set(leaf_pairs)) and {
        (max(vectors[[i, j]]), min(vectors[[i, j]])) for i, j in expected_pairs
    } <= set(leaf_pairs)
    query_indices, shards = find_reachable_shards(leaves, leaves[::3])
    required_shards = {
        (query, np.searchsorted(leaves[::3], candidate, "right"))
        for query, candidate in leaf_pairs
    }
    assert required_shards <= set(zip(leaves[query_indices], shards))
    hashes, word_indices = encoded.gap_hashes()
    assert all(
        set(hashes[word_indices == i]) & set(hashes[word_indices == j])
        for i, j in expected_pairs
    )


def test_edit_budget_prunes_most_leaves():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(5000)]
    leaves = np.unique(EncodedWords.of(pa.array(words)).vectors())
    assert (
        sum(
            len(query_indices)
            for query_indices, _ in find_reachable_leaves(leaves, leaves)
        )
        < len(leaves) ** 2 / 500
    )


def test_normalize_spelling_replaces_only_whole_words(either_spark):
    # Synthetic texts with intentional misspellings.
    cases = [
        (1, "Colr, COLR-colr2 colrs écolr\n", "Color, COLOR-color2 colrs écolr\n"),
        (1, "Écle ÉCLE 📈 cOLr", "École ÉCOLE 📈 color"),
        *[(None, "a colr", "a color")] * 100,
        (2, "colr " * 200_000, "color " * 200_000),
        *[(3, text, text) for text in (None, "", "color blank unknown")],
    ]
    roots = [
        ("colr", "colour"),
        ("colr", "color"),
        ("color", "color"),
        ("Écle", "École"),
    ]
    roots += [("blank", ""), ("unknown", None), (None, "a")]
    variants_df = table(either_spark, "word string, root string", roots)
    extra_columns = ("_identity", "_changes", "root", "a.b")
    input_df, expected_df = (
        documents(either_spark, [(row[0], row[i]) for row in cases], *extra_columns)
        for i in (1, 2)
    )
    assert_same_table(normalize_spelling(input_df, variants_df), expected_df)


def test_normalize_spelling_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, "colr")])
    variants_df = table(spark, "word string, root string", [("colr", "color")])
    assert_same_table(normalize_spelling(docs_df, variants_df.limit(0)), docs_df)
    assert normalize_spelling(docs_df.limit(0), variants_df).isEmpty()


def test_normalize_spelling_maps_sample_words_to_roots(spark, sample):
    corpus = read_arrow_table(sample, "documents").select(["doc_id", "text"])
    tokens_by_doc = {
        row["doc_id"]: extract_letter_runs(row["text"]) for row in corpus.to_pylist()
    }
    counts = Counter(
        token
        for tokens in tokens_by_doc.values()
        for token in tokens
        if len(token) >= 5
    )
    roots = {
        row[0]: row[2]
        for row in reference_variants({word: n for word, n in counts.items() if n >= 3})
    }
    expected = {
        doc_id: [roots.get(token, token) for token in tokens]
        for doc_id, tokens in tokens_by_doc.items()
    }
    actual = normalize_spelling(
        spark.createDataFrame(corpus), jobs.spelling_variants(spark, sample.folder)
    ).collect()
    assert (
        {doc_id: extract_letter_runs(text) for doc_id, text in actual}
        == expected
        != tokens_by_doc
    )
