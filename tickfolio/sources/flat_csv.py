"""Read and write flat tables as CSV, with options that preserve values on a round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructType

from tickfolio.sources.tables import create_overwrite_writer

# RFC 4180 quoting. Preserves whitespace, microsecond precision and line breaks inside fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
#: Options for reading doubled quotes. Without `charToEscapeQuoteEscaping`, the parser drops NULs from quoted fields.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`. Both NULLs and empty strings are read back as NULL."""
    return (
        spark.read.options(
            **_CSV_OPTIONS | QUOTE_ESCAPE_OPTIONS, multiLine=True, mode="FAILFAST"
        )
        .schema(schema)
        .csv(path)
    )


def write_csv(table: DataFrame, path: str) -> DataFrame:
    """Write a flat table as a directory of CSV files, overwriting previous output, and read it back."""
    nested_columns = [
        field.name
        for field in table.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]
    if nested_columns:
        raise ValueError(f"CSV cannot hold the nested columns {nested_columns}")
    # In a single-column table, an unquoted NULL would be written as an empty line, which readers skip.
    create_overwrite_writer(table, path).save(
        format="csv", quoteAll=len(table.columns) == 1, **_CSV_OPTIONS
    )
    return read_csv(table.sparkSession, path, table.schema)
