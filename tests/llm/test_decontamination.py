"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    sorted_rows,
    generate_text,
    with_extra_columns,
    words_of,
)
from tests.support import assert_same_table, table
from tickfolio.llm import decontamination, jobs, jobs_sql
from tickfolio.llm.decontamination import benchmark_overlap, decontaminate, winnow
from tickfolio.llm.text import PUNCTUATION_SPLIT_TABLE, Words

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_overlap(rows, items):
    item_ids_by_window = {}
    for item_id, text in items:
        width = min(len(words := words_of(text)), 10)
        for start in range(len(words) - width + 1 if words else 0):
            item_ids_by_window.setdefault(
                tuple(words[start : start + width]), set()
            ).add(item_id)
    widths = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = words_of(text), set(), set()
        for start, width in (
            (start, width)
            for width in widths
            for start in range(len(words) - width + 1)
        ):
            if item_ids := item_ids_by_window.get(tuple(words[start : start + width])):
                matched_positions.update(range(start, start + width))
                matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_positions
        ), sorted(matched_item_ids - {None})


def random_binary_text(seed, num_words):
    return " ".join(random.Random(seed).choices(["Heads,", "tails"], k=num_words))


def test_job_matches_reference_sql(spark, larger_sample):
    expected = larger_sample.query(jobs_sql.DOCUMENT_CONTAMINATION)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(
        jobs.document_contamination(spark, larger_sample.folder), expected
    )


@pytest.mark.parametrize(
    "session, gram_words", [("spark", 6), ("spark_at_scale", 3), ("spark", 12)]
)
def test_overlap_matches_brute_force_on_repetitive_and_edge_case_texts(
    request, session, gram_words
):
    spark = request.getfixturevalue(session)
    passage = generate_text(1, 25)
    items = [(n, random_binary_text(n, 7 + n)) for n in range(9)]
    items += [
        (20, passage),
        (21, passage),
        (21, "Été"),
        (22, None),
        (23, "?"),
        (None, "x y z"),
        (24, "la " * 30),
    ]
    words = passage.split()
    rows = [(n, random_binary_text(100 + n, n)) for n in range(90)]
    rows += [
        (100, None),
        (101, ""),
        (102, " ".join(words[:9])),
        (103, " ".join(words[9:19]).upper()),
    ]
    rows += [
        (104, "été Été"),
        (None, "w x-y-z"),
        (None, "clean"),
        (105, "la " * 200),
        (105, "la " * 200),
    ]
    rows.append((106, f"{generate_text(2, 60_000)} {passage}"))

    docs_df = documents(spark, rows, "row", "spans", "hash")
    benchmark_df = with_extra_columns(table(spark, BENCHMARK_SCHEMA, items), "hash")
    actual = benchmark_overlap(docs_df, benchmark_df, gram_words=gram_words).collect()
    assert all(
        a.end < b.start for row in actual for a, b in zip(row.spans, row.spans[1:])
    )
    expanded_rows = [
        (*row[:3], [i for span in row.spans for i in range(*span)], row.item_ids)
        for row in actual
    ]
    assert sorted_rows(expanded_rows) == sorted_rows(reference_overlap(rows, items))


def test_shared_prefix_does_not_cause_join_explosion(spark, monkeypatch):
    original_extended = decontamination._extended
    row_counts = []

    def spy_extended(hits_df):
        row_counts.extend([hits_df.count(), original_extended(hits_df).count()])
        return original_extended(hits_df)

    monkeypatch.setattr(decontamination, "_extended", spy_extended)
    # Synthetic questions share a nine-word prefix, one word short of the match window.
    prefix = "which of the following statements is true about the"
    count = 2000
    items = [(n, f"{prefix} topic{n} {generate_text(n, 5)}") for n in range(count)]
    rows = [
        (n, f"{generate_text(-n, 5)} {prefix} theme{n} at last") for n in range(count)
    ] + [(count, f"So: {prefix} topic7?")]
    contaminated_df = benchmark_overlap(
        documents(spark, rows), table(spark, BENCHMARK_SCHEMA, items)
    ).filter("n_hit > 0")
    assert contaminated_df.select("doc_id", "n_hit", "item_ids").collect() == [
        (count, 10, [7])
    ]
    fingerprint_hits, candidate_windows = row_counts
    assert count / 2 <= fingerprint_hits <= 3 * count and candidate_windows <= 3 * count


def test_only_contaminated_rows_are_dropped(either_spark):
    rows = [
        (1, "a Leaked line"),
        (1, "a clean line"),
        (None, "leaked line!"),
        (None, None),
        (2, "ok"),
        (2, "ok"),
    ]
    clean_df = decontaminate(
        documents(either_spark, rows, "row"),
        table(either_spark, BENCHMARK_SCHEMA, [(1, "leaked line")]),
    )
    assert sorted_rows(clean_df.collect()) == sorted_rows(
        (*row, "extra") for row in [rows[1], *rows[3:]]
    )


def test_empty_tables(spark):
    assert benchmark_overlap(
        documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "a")])
    ).isEmpty()
    assert benchmark_overlap(
        documents(spark, [(1, "a b")]), table(spark, BENCHMARK_SCHEMA, [])
    ).first() == (1, 2, 0, [], [])


def test_winnow_covers_every_window_and_keeps_about_a_third_of_ngrams():
    words = Words.split(pa.array([generate_text(0, 20_000)]), PUNCTUATION_SPLIT_TABLE)
    positions, _ = winnow(words, words.hashes(), window=10, gram_words=6)
    assert np.diff(positions, prepend=-1, append=19_995).max() <= 5
    assert len(positions) / 20_000 == pytest.approx(1 / 3, abs=0.02)
