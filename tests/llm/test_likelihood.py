"""Tests for suffix-tree scoring against a recursive reference implementation."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest

from tests.llm.corpus import ascii_lower, documents, read_arrow_table
from tests.support import assert_same_table
from tickfolio.llm import jobs, sieve, tail
from tickfolio.llm.likelihood import score_texts, train_text_model
from tickfolio.llm.suffix_tree import Tokens

END = " "
PHRASES = [
    "the cat sat down",
    "a cat ran off",
    "one dog sat up",
    "The\tdog ran home",
    "and",
    "then",
    "so",
]


def tokens_of(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), END]


def story(seed, phrases=6):
    rng = random.Random(seed)
    return " ".join(
        rng.choice([*PHRASES, f"name{rng.randrange(300)}"]) for _ in range(phrases)
    )


TRAINING_TEXTS = [*map(story, range(400)), None, ""]


def reference_model(texts, max_context=3, min_count=3, smoothing=4.0):
    """Return a function computing P(token | context), along with the unigram counts."""
    counts_by_context = defaultdict(Counter)
    for tokens in map(tokens_of, texts):
        history = (END, *tokens)
        for position, token in enumerate(tokens, 1):
            for length in range(min(position, max_context) + 1):
                counts_by_context[history[position - length : position]][token] += 1
    counts = counts_by_context[()]
    vocab_size = sum(n >= min_count or token == END for token, n in counts.items())

    @cache
    def probability(token, context):
        if not context:
            return (counts[token] + 1) / (counts.total() + len(counts) + 1)
        context_count = counts_by_context[context].total()
        backoff_prob = probability(token, context[1:])
        frequent = {
            word: (n, probability(word, context[1:]))
            for word, n in counts_by_context[context].items()
            if n >= min_count
        }
        remainder = context_count - sum(n for n, _ in frequent.values()), 1 - sum(
            p for _, p in frequent.values()
        )
        gain = sum(
            n * math.log(n / (context_count * p))
            for n, p in [*frequent.values(), remainder]
            if n
        )
        if not frequent or gain <= len(frequent) * (
            math.log(vocab_size) + math.log(context_count) / 2
        ):
            return backoff_prob
        n, p = frequent.get(token, remainder)
        return (n + smoothing * p) / (context_count + smoothing) * backoff_prob / p

    return probability, counts


def reference_scores(rows, training_texts):
    probability, counts = reference_model(training_texts)
    for doc_id, text in rows:
        tokens = tokens_of(text)
        history = (END, *tokens)
        unigram_score = sum(math.log10(probability(token, ())) for token in tokens)
        score = sum(
            math.log10(probability(t, history[max(i - 3, 0) : i]))
            for i, t in enumerate(tokens, 1)
        )
        yield doc_id, len(tokens), sum(
            counts[token] > 0 for token in tokens
        ), unigram_score, score


@pytest.fixture(scope="module")
def model(spark_at_scale):
    return train_text_model(
        documents(spark_at_scale, list(enumerate(TRAINING_TEXTS)), "key", "count")
    )


def test_likelihood_job_matches_reference(spark, sample):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_arrow_table(sample, "documents").to_pylist()
    ]
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows
    }
    training_texts = [text for doc_id, text in rows if not is_held_out[doc_id]]
    total_tokens = sum(len(tokens_of(text)) for text in training_texts)
    expected = [
        (i, is_held_out[i], n, known_count, total_tokens, *scores)
        for i, n, known_count, *scores in reference_scores(rows, training_texts)
    ]
    assert_same_table(jobs.document_likelihoods(spark, sample.folder), expected)


def test_edge_case_scores_match_reference(spark_at_scale, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "never\xa0seen É"),
        (None, story(1)),
        (5, story(7)),
        (5, story(7)),
    ]
    rows += [(6, story(999, 30_000)), *((n, story(n)) for n in range(1000, 1050))]
    scored_df = score_texts(
        documents(spark_at_scale, rows, "score", "row", "rare"), model
    )
    assert_same_table(scored_df, list(reference_scores(rows, TRAINING_TEXTS)))


def test_variable_length_contexts_improve_held_out_likelihood(model):
    retained = [level.retained for level in model.tree.levels[1:]]
    assert (
        retained[0].any()
        and 0 < retained[1].mean() < 0.5
        and retained[2].mean() < retained[1].mean()
    )

    def mean_log_prob_gain(text):
        _, root_log_probs, context_log_probs = model.tree.log_probabilities(
            Tokens.split(pa.array([text]))
        )
        return (context_log_probs - root_log_probs).mean()

    words = story(5000, 200).split()
    assert (
        mean_log_prob_gain(" ".join(words)) > 0.5
        and mean_log_prob_gain(" ".join(random.Random(0).sample(words, len(words)))) < 0
    )


@pytest.mark.parametrize(
    "context", ["", "the", "the cat", "and a cat", "dog dog", "unknown"]
)
def test_next_token_probabilities_sum_to_one(model, context):
    _, counts = reference_model(TRAINING_TEXTS)
    candidates = [*counts, "unseen"]
    tokens = Tokens.split(pa.array([f"{context} {token}" for token in candidates]))
    is_symbol, _, context_log_probs = model.tree.log_probabilities(tokens)
    total = 0
    for token, position in zip(candidates, tokens.bounds[:-1] + len(context.split())):
        total += 10 ** context_log_probs[position] * (
            1 if is_symbol[position] else (counts[token] + 1) / model.tree.root_total
        )
    assert total == pytest.approx(1)


def test_min_share_bounds_size_of_each_tree_level(spark):
    pruned_model = train_text_model(
        documents(spark, list(enumerate(TRAINING_TEXTS))), min_share=0.03
    )
    assert len(pruned_model.tree.levels) > 1 and all(
        len(level.keys) <= 1 + 1 / 0.03 for level in pruned_model.tree.levels
    )


@pytest.mark.parametrize("min_share, full_sieve", [(0.03, False), (1, True)])
def test_ngrams_below_min_share_are_counted_exactly(
    spark, monkeypatch, min_share, full_sieve
):
    if full_sieve:
        monkeypatch.setattr(sieve, "_MAX_SLOTS", 1)
        for name, limit in {
            "_TERMS_PER_BUCKET": 50,
            "_TEXTS_PER_SHEET": 8,
            "_REQUEST_BYTES_PER_LANE": 1000,
        }.items():
            monkeypatch.setattr(tail, name, limit)
    texts = [
        *TRAINING_TEXTS,
        *["seldom but always together", "one cat sat here", "a dog sat there"] * 9,
    ]
    rows = [
        *enumerate(texts[-40:]),
        (None, "never seen but always the cat"),
        (99, story(999, 300)),
    ]
    trained_model = train_text_model(
        documents(spark, list(enumerate(texts))), min_share=min_share
    )
    assert_same_table(
        score_texts(documents(spark, rows), trained_model),
        list(reference_scores(rows, texts)),
    )


def test_empty_tables(spark_at_scale, model):
    empty_df = documents(spark_at_scale, [])
    assert score_texts(empty_df, model).isEmpty()
    assert score_texts(
        documents(spark_at_scale, [(1, "a b")]), train_text_model(empty_df)
    ).first() == (1, 3, 0, 0, 0)
