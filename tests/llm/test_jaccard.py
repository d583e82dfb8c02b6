"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import math
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    sorted_rows,
    generate_text,
    read_arrow_table,
    words_of,
)
from tests.support import assert_same_table, table
from tickfolio.llm import jobs
from tickfolio.llm.components import connected_components
from tickfolio.llm.forest import TIP_BITS, LSHForest, count_overlaps
from tickfolio.llm.jaccard import JaccardJoin
from tickfolio.llm.tiles import find_links


def shingles(text):
    words = words_of(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else {text or ""}
    )


def reference_similar_pairs(rows):
    shingle_sets = sorted((doc_id, shingles(text)) for doc_id, text in rows)
    scored_pairs = (
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in itertools.combinations(shingle_sets, 2)
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def reference_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def reference_clusters(rows):
    edges = reference_similar_pairs(rows)
    return [
        (i, root, sum(i in edge[:2] for edge in edges))
        for i, root in reference_components(dict(rows), edges).items()
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(50)}"
    return " ".join(words)


def candidate_counts_by_length(forest, labels):
    return [
        len(left)
        for left, _ in forest.candidates(labels, ~np.eye(len(labels), dtype=bool))
    ]


def make_overlapping_sets(count, size, step):
    hashes = np.random.default_rng(3).integers(0, 2**64, count * step + size, np.uint64)
    return [np.sort(hashes[n * step : n * step + size]) for n in range(count)]


def test_job_matches_all_pairs_comparison(spark, sample):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_arrow_table(sample, "documents").to_pylist()
    ]
    assert_same_table(
        jobs.similar_documents(spark, sample.folder), reference_clusters(rows)
    )


def test_clusters_duplicates_near_duplicates_chains_and_boilerplate(spark):
    chain_words = generate_text(2, 400).split()
    boilerplate = generate_text(3, 90)
    texts = [generate_text(0, 50)] * 60
    texts += [
        apply_random_edits(generate_text(1, 120), n, 1 + n % 3) for n in range(70)
    ] + [generate_text(1, 120)] * 3
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{boilerplate} {generate_text(100 + n, 8 + n)}" for n in range(50)]
    texts += [
        f"{generate_text(5, 60)} serial{n // 2}" + " more" * (n > 100)
        for n in range(120)
    ] + [generate_text(5, 60)]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -40))
    join = JaccardJoin(documents(spark, rows), block_rows=10)
    expected = reference_clusters(rows)
    assert_same_table(join.classes(), expected)
    assert_same_table(
        join.deduplicated().select("doc_id"),
        [(i,) for i, root, _ in expected if i == root],
    )


def test_templated_and_boilerplate_texts_skip_pairwise_comparison(spark, monkeypatch):
    original_per_tile = JaccardJoin._per_tile
    member_counts = []

    def spy_per_tile(join, members_df, *args):
        member_counts.append(members_df.count())
        return original_per_tile(join, members_df, *args)

    monkeypatch.setattr(JaccardJoin, "_per_tile", spy_per_tile)
    unique_words_expr = (
        "array_join(transform(sequence(1, 20), n -> concat('w', id, 'x', n)), ' ')"
    )
    text_expr = f"if(id < 10000, concat('{generate_text(6, 40)} no', id), concat('{generate_text(7, 60)} ', {unique_words_expr})) AS text"
    clusters_df = JaccardJoin(
        spark.range(20_000).selectExpr("id AS doc_id", text_expr)
    ).classes()
    assert_same_table(
        clusters_df, [(n, 0, 9_999) if n < 10_000 else (n, n, 0) for n in range(20_000)]
    )
    assert member_counts == [0]


def test_row_replication_is_bounded_for_chain_spanning_many_blocks(spark, monkeypatch):
    original_per_tile = JaccardJoin._per_tile
    replica_counts = []
    num_docs = 1500

    def spy_per_tile(join, members_df, *args):
        replica_counts.append(members_df.selectExpr("sum(size(meets))").first()[0])
        return original_per_tile(join, members_df, *args)

    monkeypatch.setattr(JaccardJoin, "_per_tile", spy_per_tile)
    text_expr = "array_join(transform(sequence(8 * id, 8 * id + 99), n -> concat('w', n)), ' ') AS text"
    clusters_df = JaccardJoin(
        spark.range(num_docs).selectExpr("id AS doc_id", text_expr), block_rows=20
    ).classes()
    assert_same_table(
        clusters_df,
        [(n, 0, 1 if n in (0, num_docs - 1) else 2) for n in range(num_docs)],
    )
    assert replica_counts[0] < 4 * num_docs


def test_prefix_length_adapts_to_input_sets_and_target_recall():
    forest = LSHForest()
    low_recall_forest = LSHForest(target_recall=0.9)
    assert candidate_counts_by_length(
        forest, forest.labels(make_overlapping_sets(10, 1000, 1))
    ) == [45]
    chain = make_overlapping_sets(200, 100, 4)
    candidate_counts = candidate_counts_by_length(forest, forest.labels(chain))
    assert len(candidate_counts) == 4 and min(candidate_counts) > 0
    assert (
        sum(
            candidate_counts_by_length(
                low_recall_forest, low_recall_forest.labels(chain)
            )
        )
        < 0.7 * sum(candidate_counts)
        < 0.1 * math.comb(200, 2)
    )


@pytest.mark.parametrize("step", [2, 9])
def test_spanning_links_produce_same_clusters_with_fewer_candidates(step):
    shingle_sets = make_overlapping_sets(150, 100, step)
    del shingle_sets[60:90]
    pair_mask = ~np.eye(len(shingle_sets), dtype=bool)
    all_links, spanning_links = (
        find_links(shingle_sets, pair_mask, LSHForest(), spanning)
        for spanning in (False, True)
    )
    pairs = itertools.combinations(enumerate(map(set, shingle_sets)), 2)
    expected = [(i, j) for (i, a), (j, b) in pairs if len(a & b) >= 0.8 * len(a | b)]
    assert sorted(zip(all_links.left, all_links.right)) == expected
    assert (
        all_links.roots.tolist()
        == spanning_links.roots.tolist()
        == [0] * 60 + [60] * 60
    )
    assert spanning_links.verified < 0.8 * all_links.verified


def test_pairs_and_deduplication_on_edge_case_rows(spark_at_scale):
    nine_words = "a b c d e f g h i"
    long_text = generate_text(4, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "?!"),
        (5, "!?"),
        (6, "Two words"),
        (7, "two, WORDS"),
        (8, "two"),
    ]
    rows += [
        (9, nine_words),
        (10, nine_words[:-2]),
        (11, nine_words[:-4]),
        (12, long_text),
        (13, apply_random_edits(long_text, 1, 300)),
        (14, long_text[:90_000]),
    ]
    docs_df = documents(
        spark_at_scale,
        [*rows, (9, nine_words), (10, nine_words[:-2]), (None, nine_words)],
        "row",
        "root",
        "fingerprint",
    )
    join = JaccardJoin(docs_df, block_rows=20)
    assert_same_table(join.classes(), reference_clusters(rows))
    assert_same_table(
        join.pairs(), [pair for pair in reference_similar_pairs(rows) if pair[2] < 1]
    )
    assert {
        i: canonical_id
        for i, canonical_id in join.membership().collect()
        if i != canonical_id
    } == {2: 1, 4: 3, 7: 6}
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id").collect()) == sorted_rows(
        zip([1, 3, 5, 6, 8, 9, 11, 12, 14, None])
    )


def test_empty_table_has_no_clusters(spark):
    assert JaccardJoin(documents(spark, [])).classes().isEmpty()


def test_connected_components_on_long_paths_and_hubs(either_spark):
    path = random.Random(0).sample(range(100), 60)
    edges = [
        *itertools.pairwise(path),
        *((300, n) for n in range(200, 240)),
        (7, 7),
        (400, 401),
        (401, 400),
    ]
    roots = reference_components(set(itertools.chain(*edges)), edges)
    components_df = connected_components(table(either_spark, "a long, b long", edges))
    assert_same_table(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize(
    "forest", [LSHForest(), LSHForest(target_recall=0.9, trees=16)]
)
def test_meets_target_recall_at_similarity_threshold(forest):
    rng, num_pairs = np.random.default_rng(0), 8000

    def measure_collision_rate(num_shared, num_unique):
        hashes = rng.integers(
            0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64
        )
        labels = np.stack(
            [
                forest.labels(hashes[:, num_unique:]),
                forest.labels(hashes[:, :-num_unique]),
            ],
            axis=1,
        )
        shares_prefix = (labels[:, 0] >> TIP_BITS == labels[:, 1] >> TIP_BITS).any(
            axis=1
        )
        assert [
            sum(candidate_counts_by_length(forest, pair)) for pair in labels[:300]
        ] == shares_prefix[:300].tolist()
        return shares_prefix.mean()

    sampling_error = math.sqrt(
        forest.target_recall * (1 - forest.target_recall) / num_pairs
    )
    assert (
        min(measure_collision_rate(8 * size, size) for size in (1, 20))
        >= forest.target_recall - 4 * sampling_error
    )
    assert measure_collision_rate(20, 40) < 0.005


def test_counts_overlaps_of_rare_and_common_shingles():
    rng = np.random.default_rng(1)
    shingle_sets = [
        np.unique((rng.random(400) ** 3 * 20_000).astype(np.uint64)) for _ in range(130)
    ]
    overlaps = count_overlaps(shingle_sets)
    assert all(
        overlaps[i, j] == len(np.intersect1d(shingle_sets[i], shingle_sets[j]))
        for i, j in itertools.permutations(range(130), 2)
    )
