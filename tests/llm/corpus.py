"""Synthetic text generation and reference helpers shared by the corpus tests."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import DataSet, table

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion wh ly",
    "de": "sch ein ung ich ge ber keit zu au lich ü ö ver",
    "fi": "kaa lla ssa tä inen kki uu yö va ko mi jä nsa",
}


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate pseudo-words from syllables typical of the given language."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that may collide with an operator's internal columns."""
    return with_extra_columns(
        table(spark, "doc_id long, text string", rows), *extra_columns
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in names))


def read_arrow_table(dataset: DataSet, name: str) -> pa.Table:
    return pq.read_table(f"{dataset.folder}/{name}.parquet")


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
