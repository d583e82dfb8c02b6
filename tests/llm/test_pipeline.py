"""End-to-end tests for the corpus pipeline, using synthetic documents and a fake credential."""

import itertools
import random
import string
import zlib
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import sorted_rows, generate_text, with_extra_columns
from tests.support import table
from tickfolio.llm.tables import SCHEMAS, read_table

QUESTION = generate_text(500, 20)
CLEAN_ROWS = [
    (n, generate_text(n, 40 + n, lang), lang)
    for n, lang in enumerate(["en", "de"] * 15)
]
EDGE_CASE_ROWS = [
    (100, None, "en"),
    (101, "", None),
    (102, "1234 5678", "en"),
    (103, "совсем другой алфавит", None),
    (110, CLEAN_ROWS[0][1], "en"),
    (111, CLEAN_ROWS[29][1] + " zu", "de"),
    (120, f"{generate_text(501, 50)} {QUESTION.upper()}", "en"),
    (130, f"{generate_text(502, 50)} password = hunter2hunter2", "en"),
    (140, generate_text(503, 3000), None),
    (None, generate_text(504, 50), "en"),
    CLEAN_ROWS[5],
]
ROWS = [
    (doc_id, text, lang, None, text and len(text) or 0)
    for doc_id, text, lang in CLEAN_ROWS + EDGE_CASE_ROWS
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        table(spark, SCHEMAS["documents"], ROWS).toArrow(),
        input_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), input_dir / "benchmark.parquet"
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def finished(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("run")
    return output_dir, corpus_pipeline.run(spark, data_dir, str(output_dir)).collect()


def test_each_stage_processes_previous_stage_output(finished):
    output_dir, packed_rows = finished
    stage_outputs = [
        pq.read_table(output_dir / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
        for output in stage_outputs
    )

    ids = [
        {doc_id for doc_id, *_ in ROWS},
        *(set(output["doc_id"].to_pylist()) for output in stage_outputs),
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {100, 101, 102, 103},
        {110, 111},
        {120},
        set(),
    ]
    assert len(stage_outputs[1]) == len(ids[2])

    (redacted_row,) = (
        row
        for row in stage_outputs[3].to_pylist()
        if row not in stage_outputs[2].to_pylist()
    )
    assert redacted_row["text"].endswith("password = [REDACTED]") and redacted_row[
        "n_chars"
    ] == len(redacted_row["text"])
    assert {row.doc_id for row in packed_rows} == ids[-1] and max(
        row.piece for row in packed_rows
    ) > 1


def test_written_sequences_match_packing_plan(finished):
    output_dir, packed_rows = finished
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in pq.read_table(output_dir / "sequences").to_pylist()
    }
    assert sum(map(len, sequences.values())) == 4 * sum(
        row.length for row in packed_rows
    )
    for row in packed_rows:
        assert (
            zlib.crc32(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
            == row.ids_crc32
        )


def test_resuming_after_failure_in_each_stage_gives_same_result(
    spark, data_dir, finished, tmp_path, monkeypatch
):
    attempts = []

    def make_stage_fail_once(name, stage):
        def wrapper(*args):
            attempts.append(name)
            if attempts.count(name) == 1:
                raise OSError("stopped for the test")
            return stage(*args)

        return name, wrapper

    def list_checkpoints():
        return set(Path(urlsplit(spark.sparkContext.getCheckpointDir()).path).iterdir())

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage_fail_once(*stage) for stage in corpus_pipeline.STAGES],
    )
    initial_checkpoints = list_checkpoints()
    for _ in corpus_pipeline.STAGES:
        with pytest.raises(OSError, match="stopped for the test"):
            corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert sorted_rows(
        corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    ) == sorted_rows(finished[1])
    assert (
        len(attempts) == 2 * len(corpus_pipeline.STAGES)
        and list_checkpoints() <= initial_checkpoints
    )


def test_resume_rejects_different_input(spark, sample, finished):
    with pytest.raises(FileExistsError, match="other input"):
        corpus_pipeline.run(spark, sample.folder, str(finished[0]))


def test_downstream_stages_handle_null_empty_and_very_long_texts(spark, data_dir):
    long_text = generate_text(9, 200_000)
    rows = [
        (1, None, None, None, None),
        (2, "", None, None, 0),
        (3, long_text, None, None, len(long_text)),
    ]
    docs_df = table(spark, SCHEMAS["documents"], rows)
    stages = dict(corpus_pipeline.STAGES)
    assert sorted(stages["near_duplicates"](spark, docs_df, data_dir).collect()) == [
        rows[0],
        rows[2],
    ]
    for name in ("decontamination", "secret_scan"):
        assert sorted(stages[name](spark, docs_df, data_dir).collect()) == rows
    chunks = sorted(
        stages["packing"](spark, docs_df, data_dir).select("doc_id", "length").collect()
    )
    assert (
        chunks[:2] == [(1, 1), (2, 1)] and sum(length for _, length in chunks) > 200_000
    )


@pytest.mark.parametrize("rows", [[], ROWS[:4]])
def test_stages_handle_empty_tables_and_preserve_extra_columns(spark, data_dir, rows):
    conflicting_columns = "row", "score", "lang_pred", "secrets", "a.b", "offset"
    docs_df = with_extra_columns(
        table(spark, SCHEMAS["documents"], rows), *conflicting_columns
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = stage(spark, docs_df, data_dir)
        assert filtered_df.columns == docs_df.columns and sorted(
            filtered_df.collect()
        ) == sorted(docs_df.collect())
    assert packing_stage(spark, docs_df, data_dir).count() == len(rows)


def test_language_filter_keeps_only_known_languages_at_any_text_length(
    spark, larger_sample
):
    labelled_df = read_table(spark, larger_sample.folder, "documents")
    french_text = " ".join(
        row.text for row in labelled_df.filter("lang = 'fr'").collect()
    )
    # Insert a random name after every 20 words so the long text has many rare n-grams, like a real book.
    rng = random.Random(0)
    words = itertools.cycle(french_text.split())
    names = ("".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(25_000))
    long_text = " ".join(
        " ".join([*itertools.islice(words, 20), name]) for name in names
    )
    assert len(long_text) > 3_000_000
    known_lang_texts = ["Avec.", "Éaux.", "Die tz.", long_text]
    unknown_lang_texts = [
        "да",
        "совсем другой алфавит " * 100_000,
        "qqq zzz xxx",
        generate_text(1, 300, "fi"),
    ]
    rows = [
        (-n, text, None, None, len(text))
        for n, text in enumerate(known_lang_texts + unknown_lang_texts, 1)
    ]
    docs_df = labelled_df.unionByName(table(spark, SCHEMAS["documents"], rows))
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs_df, larger_sample.folder
    )
    assert {
        row.doc_id
        for row in filtered_df.filter("doc_id < 0").select("doc_id").collect()
    } == {-1, -2, -3, -4}
