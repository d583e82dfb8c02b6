"""Test top-k search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import with_extra_columns
from tests.support import assert_same_table, table
from tickfolio.llm import jobs, jobs_sql, topk
from tickfolio.llm.topk import Shard, SortedLists, quantize, top_k_search

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        )


def test_top_inner_products_job_matches_sql(spark, sample):
    expected = sample.query(jobs_sql.TOP_INNER_PRODUCTS)
    assert_same_table(jobs.top_inner_products(spark, sample.folder), expected)


def test_handles_ties_and_duplicate_vectors_across_blocks(spark):
    rng = np.random.default_rng(1)
    rows = [
        (i, [2, -2, 1, 0] if i % 3 == 0 else rng.integers(-2, 3, 4).tolist())
        for i in range(-20, 130)
    ]
    rows.append((500, [0, 0, 0, 0]))
    result_df = top_k_search(
        table(spark, VECTOR_SCHEMA, rows[::5]),
        table(spark, VECTOR_SCHEMA, rows),
        k=7,
        block_rows=16,
    )
    assert_same_table(result_df, list(brute_force_top_k(rows[::5], rows, 7)))


def test_duplicate_ids_do_not_cause_shard_skew(spark, monkeypatch):
    original_search_shard = topk._search_shard
    rows = [(i, [i % 7, -i % 5]) for i in range(60)]

    def search_with_size_check(batches, **kwargs):
        batches = list(batches)
        if sum(batch["asks"].false_count for batch in batches) > 32:
            raise ValueError("the shard is too large")
        return original_search_shard(iter(batches), **kwargs)

    monkeypatch.setattr(topk, "_search_shard", search_with_size_check)
    vectors_df = table(
        spark, VECTOR_SCHEMA, rows + [(3, [9, repeat]) for repeat in range(40)]
    )
    result_df = top_k_search(vectors_df, vectors_df, block_rows=16, shard_components=32)
    assert_same_table(result_df, list(brute_force_top_k(rows, rows, 5)))


def test_each_block_is_sorted_once_regardless_of_query_count(monkeypatch):
    sorted_block_sizes = []
    monkeypatch.setattr(
        topk,
        "SortedLists",
        lambda values: sorted_block_sizes.append(len(values)) or SortedLists(values),
    )
    rows = list(enumerate(np.random.default_rng(2).integers(-3, 4, (1500, 3)).tolist()))
    records = [
        {"vec_id": i, "vector": vector, "asks": False} for i, vector in rows[:100]
    ]
    records += [{"vec_id": i, "vector": vector, "asks": True} for i, vector in rows]
    result_batches = topk._search_shard(
        iter(pa.Table.from_pylist(records).to_batches(70)), k=2, block_rows=40
    )
    actual = {
        tuple(row.values()) for batch in result_batches for row in batch.to_pylist()
    }
    assert actual >= {
        (query_id, i, score)
        for query_id, _, i, score in brute_force_top_k(rows, rows[:100], 2)
    }
    assert sorted_block_sizes == [40, 40, 20]


@pytest.mark.parametrize("seed", range(30))
def test_search_is_exact_with_score_threshold_shared_across_blocks(seed):
    rng = np.random.default_rng(seed)
    num_vectors = rng.integers(1, 600)
    bound = [2, 50, 2**20, 2**62][seed % 4]
    vectors, queries = (rng.integers(-bound, bound, (n, 4)) for n in (num_vectors, 9))
    indices, scores, _ = Shard(vectors, block_rows=[3, 40, 300][seed % 3]).search(
        queries, 6
    )
    products = queries.astype(object) @ vectors.astype(object).T
    assert (indices == np.argsort(-products, kind="stable")[:, :6]).all()
    assert (scores == np.take_along_axis(products, indices, axis=1)).all()


def test_blocks_below_score_threshold_are_pruned_after_one_stride():
    vectors = np.random.default_rng(0).integers(0, 10, (1600, 6))
    vectors[[7, 50, 90]] += 100
    indices, _, scanned_fraction = Shard(vectors, block_rows=160).search(
        np.ones((1, 6), np.int64), 3
    )
    assert sorted(indices[0]) == [7, 50, 90]
    assert scanned_fraction[0] == 1 / 16


@pytest.mark.parametrize("big", [2**13, 2**31 - 1])
def test_handles_edge_case_rows_and_scores_beyond_float_precision(spark, big):
    valid_rows = [(1, [big, 1]), (2, [big, 2]), (3, [big, 3]), (4, [5]), (5, [])]
    null_or_duplicate_rows = [
        (None, [1, 1]),
        (6, None),
        (7, [1, None]),
        (2, [big, 2]),
        (3, [big, 9]),
    ]
    vectors_df = with_extra_columns(
        table(spark, VECTOR_SCHEMA, valid_rows + null_or_duplicate_rows),
        "rank",
        "score",
        "row_block",
    )
    assert_same_table(
        top_k_search(vectors_df, vectors_df),
        list(brute_force_top_k(valid_rows, valid_rows, 5)),
    )
    assert top_k_search(vectors_df, vectors_df.limit(0)).isEmpty()
    assert top_k_search(vectors_df.limit(0), vectors_df).isEmpty()


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [math.nan, 1.0], [math.inf], [None, 1.0], None]
    quantized_df = table(
        spark, "n int, v array<float>", list(enumerate(vectors))
    ).select("n", quantize("v"))
    assert [vector for _, vector in sorted(quantized_df.collect())] == [
        [128, -1],
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("seed", range(20))
def test_sorted_lists_top_k_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    num_vectors = rng.integers(1, 200)
    bound = rng.choice([2, 50])
    vectors, queries = (
        rng.integers(-bound, bound, (n, 5)).astype(float) for n in (num_vectors, 9)
    )
    top_indices, _ = SortedLists(vectors).leaders(queries, min(4, num_vectors))
    assert (
        np.sort(top_indices)
        == np.sort(np.argsort(-queries @ vectors.T, kind="stable")[:, :4])
    ).all()


def test_scan_stops_early_when_no_remaining_vector_can_enter_top_k():
    vectors = np.random.default_rng(0).integers(0, 10, (1600, 6)).astype(float)
    vectors[[7, 900, 1500]] += 100
    top_indices, depths = SortedLists(vectors).leaders(np.ones((1, 6)), 3)
    assert sorted(top_indices[0]) == [7, 900, 1500]
    assert depths[0] == 100
