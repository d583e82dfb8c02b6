"""Preprocess raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), processes the full output of the previous stage, and is persisted as Parquet.
Every stage except the last preserves its input columns, including any extra ones. Empty tables are supported, and
texts are never truncated, regardless of length.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tickfolio.llm.decontamination import decontaminate
from tickfolio.llm.jaccard import JaccardJoin
from tickfolio.llm.jobs import pack_tokens
from tickfolio.llm.language import filter_known_languages, train_language_model
from tickfolio.llm.packing import assemble_sequences
from tickfolio.llm.runs import PipelineRun
from tickfolio.llm.secrets import redact_secrets
from tickfolio.llm.tables import read_table

#: Below 0.5, no one-vs-rest classifier accepts the text, so filtering falls back to its fraction of known n-grams.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are NULL, contain no letters, or match none of the languages in the `lang` column.

    If no row has a language label, there is no training data and all rows are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    return filter_known_languages(docs, model, MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Rows with a NULL ID are kept.

    NULL and empty texts are all treated as duplicates of each other.
    """
    return JaccardJoin(docs).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share ten consecutive words with an item in the `benchmark` table.

    NULL and empty texts never match and are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping rows, and adjust `n_chars` by the change in text length.

    NULL texts, empty texts and NULL `n_chars` values are left unchanged.
    """
    text_length = coalesce(length("text"), lit(0))
    masked_df = redact_secrets(docs.withColumn("n_chars", col("n_chars") - text_length))
    return masked_df.withColumn("n_chars", col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks of token IDs and assign each chunk a position in a training sequence.

    A NULL or empty text yields one chunk containing only the end token ID. Duplicate rows each get their own chunks.
    """
    return pack_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, write the assembled `sequences`, and return the packed chunks.

    Each stage writes to its own directory under `output_dir`, or under a temporary directory. An interrupted run
    resumes after its last completed stage when restarted with the same `output_dir`.
    """
    pipeline_run = PipelineRun(
        spark,
        output_dir,
        inputs=[f"{sf_dir}/{name}.parquet" for name in ("documents", "benchmark")],
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = pipeline_run.step(name, partial(stage, spark, docs, sf_dir))
    pipeline_run.step("sequences", partial(assemble_sequences, docs))
    return docs
