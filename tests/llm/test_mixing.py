"""Tests for source mixing: targets match a water-filling reference and sources are interleaved evenly."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from tests.llm.corpus import (
    sorted_rows,
    generate_text,
    read_arrow_table,
    with_extra_columns,
)
from tests.support import table
from tickfolio.llm import jobs
from tickfolio.llm.mixing import SourceMix, assign_cyclic_weights, van_der_corput

EDGE_CASE_ROWS = [
    (1, "b", None),
    (2, "b", ""),
    (3, "b", " \t\n"),
    (4, "é", "no\xa0break  here"),
    (None, "Z", generate_text(1, 30)),
]
EDGE_CASE_ROWS += [
    (5, None, generate_text(2, 70)),
    (6, "", generate_text(3, 9)),
    (7, "empty", None),
    (8, "b", generate_text(4, 4000)),
]
EDGE_CASE_ROWS += [(9, "😀", "twice over")] * 3 + [(9, "ｚ", "same id\r\nother text")]
EDGE_CASE_ROWS += [(n, "hot", generate_text(n, n % 17)) for n in range(100, 200)]


def make_corpus(spark, rows):
    return with_extra_columns(
        table(spark, "doc_id long, source string, text string", rows),
        "size",
        "row",
        "origin",
        "a.b",
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_targets(sizes, weights, budget, max_epochs=3):
    targets, active_sources = {}, {source for source in sizes if weights.get(source)}
    while active_sources:
        total_weight = sum(weights[source] for source in active_sources)
        allocations = {
            source: (budget - sum(targets.values())) * weights[source] / total_weight
            for source in active_sources
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in active_sources
            if allocations[source] > max_epochs * sizes[source]
        }
        targets |= capped or allocations
        active_sources -= set(targets)
    return {source: targets.get(source, 0) for source in sizes}


def assert_usage_matches_targets(usage, rows, weights=None, share=1.0, max_epochs=3):
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(words_of(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        weights or dict(zip(sorted_sources, cycle([5, 2, 1]))),
        share * sizes.total(),
        max_epochs,
    )
    expected = [
        (doc_id, len(words_of(text)), sizes[source]) for doc_id, source, text in rows
    ]
    assert sorted_rows(row[:3] for row in usage) == sorted_rows(expected)

    source_by_key = {key: source for key, (_, source, _) in zip(expected, rows)}
    sampled_words = Counter()
    for row in usage:
        assert row.target == pytest.approx(targets[source_by_key[row[:3]]])
        epochs = row.target / (row.source_size or 1)
        assert int(epochs) * row.size <= row.taken <= -(-epochs // 1) * row.size
        sampled_words[source_by_key[row[:3]]] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def mix(spark):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS)
    return SourceMix(docs_df, assign_cyclic_weights(docs_df, [5, 2, 1]), block_words=8)


@pytest.fixture(scope="module")
def spans(mix):
    return sorted(mix.spans().collect(), key=lambda span: (span.slot, span.offset))


def test_mixing_job_meets_targets_without_python_udfs(spark, sample):
    usage_df = jobs.mixed_documents(spark, sample.folder)
    rows = [
        tuple(row.values())
        for row in read_arrow_table(sample, "documents")
        .select(["doc_id", "source", "text"])
        .to_pylist()
    ]
    assert_usage_matches_targets(usage_df.collect(), rows)
    assert not re.search(
        "Python|Pandas|Arrow", usage_df._jdf.queryExecution().executedPlan().toString()
    )


def test_edge_case_usage_matches_targets(mix):
    assert_usage_matches_targets(mix.usage().collect(), EDGE_CASE_ROWS)


def test_mix_is_independent_of_query_plan_and_varies_by_seed(
    spark_at_scale, spark, spans
):
    def collect_spans(session, seed):
        docs_df = make_corpus(session, EDGE_CASE_ROWS[::-1])
        return (
            SourceMix(
                docs_df,
                assign_cyclic_weights(docs_df, [5, 2, 1]),
                block_words=8,
                seed=seed,
            )
            .spans()
            .collect()
        )

    assert (
        sorted_rows(collect_spans(spark_at_scale, 0))
        == sorted_rows(spans)
        != sorted_rows(collect_spans(spark, 1))
    )


def test_blocks_are_full_and_match_their_spans(mix, spans):
    words_by_doc = {
        (doc_id, source): words_of(text) for doc_id, source, text in EDGE_CASE_ROWS
    }
    expected = defaultdict(list)
    for span in spans:
        assert span.offset == sum(len(words) for _, words in expected[span.slot])
        expected[span.slot].append(
            (
                span.doc_id,
                words_by_doc[span.doc_id, span.source][span.first_word :][: span.words],
            )
        )
    blocks = sorted(mix.blocks().collect(), key=lambda block: block.slot)
    assert [
        list(zip(block.doc_ids, map(words_of, block.texts))) for block in blocks
    ] == list(expected.values())
    assert list(expected) == list(
        range(sum(row.blocks for row in mix.targets().collect()))
    )
    last_slot_by_source = {block.source: block.slot for block in blocks}
    assert all(
        len(words_of(" ".join(block.texts))) == 8
        for block in blocks
        if block.slot != last_slot_by_source[block.source]
    )


def test_every_prefix_preserves_source_proportions_and_epoch_order(spans):
    schedule = list({span.slot: span.source for span in spans}.values())
    for source, block_count in Counter(schedule).items():
        cumulative_counts = accumulate(
            slot_source == source for slot_source in schedule
        )
        assert (
            max(
                abs(count - n * block_count / len(schedule))
                for n, count in enumerate(cumulative_counts, 1)
            )
            < 3
        )
        epochs = [span.epoch for span in spans if span.source == source]
        assert epochs == sorted(epochs)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 64, 100, 1023])
def test_van_der_corput_assigns_bit_reversed_values_to_contiguous_slots(spark, count):
    num_bits = max(count - 1, 1).bit_length()
    bit_reversed = [int(f"{n:0{num_bits}b}"[::-1], 2) for n in range(2**num_bits)]
    assert sorted(van_der_corput(spark, count).collect()) == list(
        enumerate(n for n in bit_reversed if n < count)
    )


@pytest.mark.parametrize(("share", "max_epochs"), [(0.3, 0.5), (9, 2)])
def test_handles_missing_duplicate_and_unsatisfiable_weights(spark, share, max_epochs):
    weight_rows = [
        ("hot", 0.25),
        ("hot", 0.5),
        (None, 4),
        ("b", 0.1),
        ("Z", -1),
        ("é", float("nan")),
        ("absent", 9),
    ]
    weights_df = table(spark, "source string, weight double", weight_rows)
    usage = (
        SourceMix(make_corpus(spark, EDGE_CASE_ROWS), weights_df, share, max_epochs)
        .usage()
        .collect()
    )
    assert_usage_matches_targets(
        usage, EDGE_CASE_ROWS, {"hot": 0.75, None: 4, "b": 0.1}, share, max_epochs
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = SourceMix(
        make_corpus(spark, rows), assign_cyclic_weights(make_corpus(spark, rows), [1])
    )
    assert (
        mix.usage().collect() == [(1, 0, 0, 0.0, 0)] * len(rows)
        and mix.blocks().isEmpty()
    )
