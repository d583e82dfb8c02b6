"""Test license scanning with synthetic notices based on the wording of public licenses."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    sorted_rows,
    generate_text,
    read_arrow_table,
    words_of,
)
from tickfolio.llm import jobs
from tickfolio.llm.license_templates import FAMILY_PHRASES, NOTICES, TEMPLATES, Template
from tickfolio.llm.licenses import (
    TemplateIndex,
    inverse_document_frequencies,
    scan_licenses,
    build_vocabulary,
)
from tickfolio.llm.text import PUNCTUATION_SPLIT_TABLE, Words

PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}


def reference_phrase_matches(text):
    words = words_of(text)
    candidates = ((start, phrase) for start in range(len(words)) for phrase in PHRASES)
    return [
        (PHRASES[phrase], start)
        for start, phrase in candidates
        if tuple(words[start : start + len(phrase)]) == phrase
    ]


def reference_template_matches(text, template):
    """Return (start, score) for each notice by brute-force matching the template at every offset."""
    words = dict(enumerate(words_of(text)))
    template_words = words_of(template.text)
    slack = template.slack
    match_groups = []

    def occurs_near(phrase, position, tolerance):
        phrase_starts = range(position - tolerance, position + tolerance + 1)
        return any(
            all(words.get(pos) == word for pos, word in enumerate(phrase, phrase_start))
            for phrase_start in phrase_starts
        )

    phrases = [*map(words_of, template.key_phrases)]
    offsets = [
        next(
            n
            for n in range(len(template_words))
            if template_words[n:][: len(phrase)] == phrase
        )
        for phrase in phrases
    ]
    for start in (
        range(-len(template_words) - slack, len(words) + slack)
        if {*phrases[0]} <= {*words.values()}
        else ()
    ):
        if all(
            occurs_near(phrase, start + offset, slack)
            for phrase, offset in zip(phrases, offsets)
        ):
            fuzzy_count, exact_count = (
                sum(
                    occurs_near([w], pos, tolerance)
                    for pos, w in enumerate(template_words, start)
                )
                for tolerance in (slack, 0)
            )
            if fuzzy_count >= round(template.coverage * len(template_words), 9):
                if not match_groups or start + match_groups[-1][-1][2] > slack:
                    match_groups.append([])
                match_groups[-1].append((fuzzy_count, exact_count, -start))
    return [
        (max(-start, 0), fuzzy_count / len(template_words))
        for fuzzy_count, _, start in map(max, match_groups)
    ]


def scan_license_matches(spark, texts):
    return [
        row.matches
        for row in sorted(
            scan_licenses(documents(spark, list(enumerate(texts)))).collect()
        )
    ]


def test_job_finds_all_family_phrases_and_adds_labels(spark, larger_sample):
    results_by_id = {
        row.doc_id: row
        for row in jobs.document_licenses(spark, larger_sample.folder).collect()
    }
    for row in read_arrow_table(larger_sample, "documents").to_pylist():
        actual, expected_matches = results_by_id[
            row["doc_id"]
        ], reference_phrase_matches(row["text"])
        starts = [start for _, start in expected_matches]
        labels = sorted({label for label, _ in expected_matches})
        assert actual[1:3] == (len(words_of(row["text"])), len(expected_matches))
        assert actual[3:5] == (min(starts, default=None), max(starts, default=None))
        assert actual.base_labels == ",".join(labels) and set(labels) <= set(
            actual.labels.split(",")
        )
        assert ("mit" in actual.labels) == (
            "mit license" in " ".join(words_of(row["text"]))
        )
        assert (0 < actual.score <= 1) if actual.labels else actual.score == 0


def test_phrase_matching_on_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "All rights",
        "reserved",
        "general public",
        "LICENSE",
        "é",
        "ccby",
    ]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(" -\n_") for _ in range(n % 20))
        for n in range(300)
    ]
    rows = [
        *enumerate([None, "", generate_text(0, 400_000) + " cc by", *texts]),
        (None, "cc by"),
        (None, "cc by"),
    ]
    actual = scan_licenses(
        documents(spark, rows, "matches", "n_words"), FAMILY_PHRASES
    ).collect()
    assert sorted_rows(
        (i, n, [(m.label, m.start) for m in matches]) for i, n, matches in actual
    ) == sorted_rows(
        (i, len(words_of(text)), reference_phrase_matches(text)) for i, text in rows
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_detects_every_notice_at_correct_offset(spark):
    actual = scan_license_matches(
        spark,
        [
            f"{generate_text(n, 30)}. {notice.text}. {generate_text(n, 9)}"
            for n, notice in enumerate(NOTICES)
        ],
    )
    for notice, matches in zip(NOTICES, actual):
        assert [
            (m.start, m.score) for m in matches if TEMPLATES[m.template] is notice
        ] == [(30, 1.0)]


def test_tolerates_edits_but_requires_key_phrases_and_word_order(spark):
    mit_notice = NOTICES[0].text
    reworded = mit_notice.replace("Permission is hereby ", "").replace(
        "any person", "any natural or legal person"
    )
    edited_matches, missing_phrase_matches, reordered_matches = scan_license_matches(
        spark,
        [
            reworded,
            mit_notice.replace("free of charge", "for a charge"),
            " ".join(sorted(mit_notice.split())),
        ],
    )
    assert [(m.label, m.start) for m in edited_matches] == [
        ("mit", 0)
    ] and 0.85 < edited_matches[0].score < 1
    assert missing_phrase_matches == reordered_matches == []


def test_edited_notices_match_brute_force_regardless_of_weights():
    rng, texts = random.Random(1), []
    for notice in NOTICES[:13] * 40:
        words = words_of(notice.text) * rng.choice([1, 1, 2])
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = rng.choices(
                [*words, "body", "anywhere"], k=rng.randrange(9)
            )
        texts.append(" ".join(words))
    expected = [
        (row_idx, start, template_idx, score)
        for template_idx, template in enumerate(TEMPLATES)
        for row_idx, text in enumerate(texts)
        for start, score in reference_template_matches(text, template)
    ]
    assert len(expected) > len(texts) / 2
    for seed in range(4):
        index = TemplateIndex(
            TEMPLATES,
            np.random.default_rng(seed).random(len(build_vocabulary(TEMPLATES))),
        )
        assert (
            list(
                zip(
                    *index.matches(
                        Words.split(pa.array(texts), PUNCTUATION_SPLIT_TABLE)
                    )
                )
            )
            == expected
        )


def test_only_rare_words_generate_template_candidates():
    templates = [
        Template.phrase(f"l{n}", f"licensed under name{n}") for n in range(500)
    ]
    vocabulary = build_vocabulary(templates).to_pylist()
    index = TemplateIndex(
        templates, np.array([float(word.startswith("name")) for word in vocabulary])
    )
    word_ids = np.array(
        [vocabulary.index(word) for word in ("licensed", "under", "name77")]
    )
    assert list(zip(*index.proposals(word_ids, np.arange(10, 13)))) == [(77, 10)]


def test_detects_spdx_tags_and_license_titles(spark):
    texts = [
        "// SPDX-License-Identifier: MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later",
    ]
    texts.append("Apache License\n  Version 2.0, January 2004\nTERMS AND CONDITIONS")
    assert [
        {m.label for m in matches} for matches in scan_license_matches(spark, texts)
    ] == [{"mit"}, {"gpl-2.0"}, {"apache-2.0"}]


def test_document_frequencies_count_each_text_once(spark):
    docs_df = documents(spark, [(1, "the the license"), (2, "The end"), (3, "")])
    idf = inverse_document_frequencies(
        docs_df, pa.array(["gnu", "license", "the"], pa.large_string())
    )
    assert idf == pytest.approx([math.log(4), math.log(2), math.log(4 / 3)])


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(documents(spark, []), [Template("x", "some words", ("others",))])
