"""Helpers for column names and SQL quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Return a SQL string literal, hex-encoded so that it parses the same under any parser setting."""
    return f"string(X'{text.encode().hex()}')"


def quoted_columns(df: DataFrame, *exclude: str) -> list[str]:
    """Return the column names not in `exclude`, quoted so that any name is safe to pass to `select`."""
    return [quoted(name) for name in df.columns if name not in exclude]


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix `name` with underscores until it does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
