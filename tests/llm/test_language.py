"""Test language identification for kernel correctness and accuracy on held-out texts."""

import math
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, generate_text, read_arrow_table
from tests.support import table
from tickfolio.llm import jobs
from tickfolio.llm.language import (
    build_ngram_presence,
    identify_languages,
    train_language_model,
)

LABELLED_SCHEMA = "lang string, text string"
EXAMPLES = [
    (lang, generate_text(n, 3 + 2 * n, lang))
    for lang in ("de", "en", "fi")
    for n in range(40)
]


def grams(text):
    padded = f" {text.lower()} ".encode()
    return {
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
    }


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "no label"), ("xx", None), ("xx", "12 34")]
    train_df = table(
        spark, LABELLED_SCHEMA, EXAMPLES + EXAMPLES[:1] * 50 + invalid_rows
    )
    return train_language_model(train_df, examples_per_language=30, landmarks=30)


def test_accuracy_on_held_out_documents(spark, larger_sample):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_arrow_table(larger_sample, "documents").to_pylist()
    }
    rows = jobs.document_languages(spark, larger_sample.folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_edge_case_texts(spark, model):
    mostly_finnish = generate_text(1, 12, "en") + " " + generate_text(2, 80_000, "fi")
    texts = [
        None,
        "",
        "12 + 7 = ?",
        generate_text(900, 20, "de").upper(),
        mostly_finnish,
        "совсем другой алфавит",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, generate_text(901, 20, "en"))]
    predictions_df = identify_languages(
        documents(spark, rows, "score", "lang_pred", "lang"), model
    )
    assert predictions_df.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    predictions = predictions_df.drop("text").collect()
    by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert len(predictions) == len(rows)
    assert by_id[0] == by_id[1] == by_id[2] == ("und", 0)
    assert [by_id[doc_id][0] for doc_id in (3, 4, None)] == ["de", "fi", "en"]
    assert by_id[5][1] < 0.2 < 0.7 < by_id[3][1]


def test_training_ignores_order_duplicates_and_invalid_rows(spark, model):
    retrained = train_language_model(
        table(spark, LABELLED_SCHEMA, EXAMPLES[::-1]),
        examples_per_language=30,
        landmarks=30,
    )
    assert model.languages == retrained.languages == ["de", "en", "fi"]
    assert model.weights == pytest.approx(retrained.weights)


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    untrained = train_language_model(table(spark, LABELLED_SCHEMA, []))
    assert identify_languages(documents(spark, [(1, "text")]), untrained).first()[
        2:
    ] == ("und", 0)


def test_kernel_counts_shared_ngrams(spark):
    texts = ["Banana", "", "a", "bandana band", "ÄÖ"]
    _, presence = build_ngram_presence(pa.array(texts), 4)
    assert (presence @ presence.T).tolist() == [
        [len(grams(a) & grams(b)) for b in texts] for a in texts
    ]

    single_landmark = train_language_model(
        table(spark, LABELLED_SCHEMA, [("xx", "cabana")])
    ).landmarks
    expected = [
        len(grams(t) & grams("cabana"))
        / math.sqrt(len(grams(t)) * len(grams("cabana")))
        for t in texts
    ]
    assert single_landmark.kernel(pa.array(texts)).ravel() == pytest.approx(expected)


def test_scores_match_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark,
):
    def compute_kernel(left_texts, right_texts):
        left_ngrams = [*map(grams, left_texts)]
        right_ngrams = [*map(grams, right_texts)]
        return np.array(
            [
                [len(a & b) / math.sqrt(len(a) * len(b)) for b in right_ngrams]
                for a in left_ngrams
            ]
        )

    languages = ["de", "en", "fi"]
    examples = [
        (lang, generate_text(n, 2, lang)) for lang in languages for n in range(3)
    ]
    train_texts = [text for _, text in examples]
    test_texts = [
        generate_text(50 + n, 2, lang) for lang in languages for n in range(2)
    ]
    targets = np.eye(3)[[languages.index(lang) for lang, _ in examples]]
    expected_scores = compute_kernel(test_texts, train_texts) @ np.linalg.solve(
        compute_kernel(train_texts, train_texts) + 0.05 * np.eye(9), targets
    )
    predictions = train_language_model(
        table(spark, LABELLED_SCHEMA, examples), landmarks=9
    ).predict(pa.array(test_texts))
    assert predictions.field("lang_pred").to_pylist() == [
        languages[i] for i in expected_scores.argmax(axis=1)
    ]
    assert predictions.field("score").to_pylist() == pytest.approx(
        expected_scores.max(axis=1).clip(0, 1), abs=1e-6
    )


def test_breaks_language_ties_alphabetically(model):
    tied_model = replace(model, weights=model.weights[:, [0, 2, 2]])
    assert tied_model.predict(pa.array([generate_text(7, 20, "fi")])).field(
        "lang_pred"
    ).to_pylist() == ["en"]
