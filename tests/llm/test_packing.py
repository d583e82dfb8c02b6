"""Tests for tokenization, chunking and sequence packing."""

import itertools
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    sorted_rows,
    generate_text,
    read_arrow_table,
    with_extra_columns,
)
from tests.support import table
from tickfolio.llm import jobs, tokens
from tickfolio.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    improve_packing,
    pack_pieces,
)
from tickfolio.llm.tokens import DEFAULT_TOKENIZER, Encoder, tokenize_into_pieces

TOKENIZER_JSON = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text("utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = Encoder(TOKENIZER_JSON)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "'s",
    "'",
    "ll",
    "a",
    "é",
    "語",
    "7",
    "!",
    "\x00",
    "<|endoftext|>",
]
FRAGMENTS += ["×", "÷", "à", "í", "Word", "я", "ω", ",", "\r", "\x1c", "\x85"]


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]
        bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for chunk_index, (start, end) in enumerate(itertools.pairwise(bounds)):
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def collect_sequences(packed_rows, capacity):
    """Group chunks by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(chunk.length for chunk in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


def test_packing_job_matches_reference_chunks_and_is_no_worse_than_best_fit(
    spark, sample
):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_arrow_table(sample, "documents").to_pylist()
    ]
    packed_rows = jobs.packed_documents(spark, sample.folder).collect()
    expected = [
        (*chunk, zlib.crc32(ids)) for *chunk, ids in reference_chunks(rows, 1024)
    ]
    assert sorted_rows(row[:5] for row in packed_rows) == sorted_rows(expected)
    lengths = [row.length for row in packed_rows]
    assert len(collect_sequences(packed_rows, 1024)) <= len(
        best_fit_decreasing(lengths, 1024)
    )


def test_edge_case_documents_round_trip_through_packing(either_spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, " a" * 15),
        (5, " a" * 16),
    ]
    rows += [
        (6, generate_text(0, 5000)),
        *((10 + n, generate_text(n, n % 7)) for n in range(40)),
    ]
    chunks_df = with_extra_columns(
        tokenize_into_pieces(documents(either_spark, rows, "ids", "length"), 16),
        "offset",
        "shard",
        "row",
    )
    packed_df = pack_pieces(chunks_df, 16, shard_pieces=200)
    packed_rows = packed_df.collect()
    assert sorted_rows(row[:5] for row in packed_rows) == sorted_rows(
        reference_chunks(rows, 16)
    )
    assert {(row.shard, row.row) for row in packed_rows} == {("extra", "extra")}
    expected = {
        sequence_id: b"".join(row.ids for row in chunks)
        for sequence_id, chunks in collect_sequences(packed_rows, 16).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected
    assert sorted_rows(
        pack_pieces(chunks_df.repartition(5), 16, shard_pieces=200).collect()
    ) == sorted_rows(packed_rows)


def test_accepts_empty_input_and_rejects_oversized_chunks(spark):
    assert jobs.build_packing_plan(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(table(spark, "doc_id long, piece int, length long", [(1, 0, 9)]), 8)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(texts):
    ids, bounds = ENCODER.encode(pa.array(texts))
    expected = [TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in itertools.pairwise(bounds)
    ] == expected


def test_special_token_literal_encodes_to_its_token_id():
    ids, bounds = ENCODER.encode(pa.array(["a b", "a <|endoftext|> b"]))
    assert ids[bounds[1] :].tolist() == [64, 220, 50256, 275]


def optimal_bin_count(lengths, capacity):
    """Return the minimum bin count by dynamic programming, tracking (bin count, last bin fill) per subset."""
    best = [(1, 0)] * 2 ** len(lengths)
    for subset in range(1, len(best)):
        candidates = (
            (*best[subset ^ 1 << n], length)
            for n, length in enumerate(lengths)
            if subset >> n & 1
        )
        best[subset] = min(
            (bins, fill + n) if fill + n <= capacity else (bins + 1, n)
            for bins, fill, n in candidates
        )
    return best[-1][0]


def test_small_packings_are_usually_optimal_and_within_one_bin_of_optimum():
    rng = random.Random(0)
    excess_counts = Counter()
    best_fit_excess = 0
    for _ in range(300):
        lengths = [rng.randint(15, 55) for _ in range(10)]
        initial_bins = best_fit_decreasing(lengths, 100)
        optimum = optimal_bin_count(lengths, 100)
        best_fit_excess += len(initial_bins) - optimum
        excess_counts[len(improve_packing(initial_bins, 100)) - optimum] += 1
    assert set(excess_counts) <= {0, 1} and excess_counts[1] <= 6 < best_fit_excess / 3


def test_other_tokenizers_encode_whole_texts_with_bounded_cache(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 10)
    encoder = Encoder(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")
    )
    for text in ("One  text. Two", "Another one"):
        ids, _ = encoder.encode(pa.array([text]))
        assert (
            ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert encoder.segments.to_pylist() == [text]


def test_swaps_reduce_best_fit_bin_count():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert len(initial_bins) == 3
    assert sorted(map(sorted, improve_packing(initial_bins, 10))) == [
        [3, 3, 4],
        [3, 3, 4],
    ]


@pytest.mark.parametrize("seed", range(8))
def test_local_search_preserves_chunks_and_increases_squared_fill(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(150, 500) for _ in range(1500)]
    initial_bins = best_fit_decreasing(lengths, 1024)
    bins = improve_packing(initial_bins, 1024)
    assert sorted(itertools.chain(*bins)) == sorted(lengths)
    assert max(map(sum, bins)) <= 1024
    assert sum(sum(items) ** 2 for items in bins) > sum(
        sum(items) ** 2 for items in initial_bins
    )
    assert math.ceil(sum(lengths) / 1024) <= len(bins) < len(initial_bins)


@pytest.mark.parametrize("shared_id", ["NULL", "7"])
def test_duplicate_ids_do_not_cause_shard_skew(either_spark, shared_id):
    doc_id_expr = f"if(id % 3 = 0, {shared_id}, id) AS doc_id"
    num_shards = 30
    chunks_df = either_spark.range(3000).selectExpr(
        doc_id_expr, "0 AS piece", "if(id % 3 = 0, 5, 1 + id % 16) AS length"
    )
    packed_rows = pack_pieces(
        chunks_df, capacity=16, shard_pieces=3000 // num_shards
    ).collect()
    assert Counter(row[:3] for row in packed_rows) == Counter(
        map(tuple, chunks_df.collect())
    )
    token_positions = [
        (row.sequence_id, row.offset + i)
        for row in packed_rows
        for i in range(row.length)
    ]
    assert (
        len(set(token_positions)) == len(token_positions)
        and max(offset for _, offset in token_positions) < 16
    )
    assert (
        max(Counter(row.sequence_id % num_shards for row in packed_rows).values()) < 300
    )


def test_underfilled_sequences_are_merged_across_shards(either_spark):
    chunks_df = either_spark.range(400).selectExpr(
        "id AS doc_id", "0 AS piece", "4 AS length"
    )
    packed_rows = pack_pieces(chunks_df, capacity=16, shard_pieces=25).collect()
    assert sorted(row.doc_id for row in packed_rows) == list(range(400))
    assert len(collect_sequences(packed_rows, 16)) == 100
