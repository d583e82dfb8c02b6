"""Read well-formed CSV ticks with Spark's CSV parser, resolving columns by header name and failing on malformed data.

`read_uniform_ticks` takes an explicit format, while `read_inferred_ticks` infers it from the files.
For deliveries that may be malformed, see `TickFiles`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    upper,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tickfolio.functions.columns import quoted, unique_column_name
from tickfolio.functions.numbers import finite_or_null
from tickfolio.functions.times import parse_iso_time, parse_timestamp
from tickfolio.operators.feeds import concat_tables
from tickfolio.sources.csv_layouts import files_by_header, hashes_to_any, read_lines
from tickfolio.sources.csv_text import REQUIRED_COLUMNS, header_names
from tickfolio.sources.flat_csv import QUOTE_ESCAPE_OPTIONS

#: Candidate Spark date patterns for format inference. If several match every value, the first is used.
DATE_PATTERNS = (
    *("yyyy-M-d", "yyyy/M/d", "yyyy.M.d", "yyyyMMdd"),
    *("M/d/yyyy", "d/M/yyyy", "M-d-yyyy", "d-M-yyyy", "d.M.yyyy", "M.d.yyyy"),
    *("d MMM yyyy", "d-MMM-yyyy", "d MMMM yyyy", "MMM d[,] yyyy", "MMMM d[,] yyyy"),
)

_CSV_OPTIONS = {"header": True, "mode": "FAILFAST", **QUOTE_ESCAPE_OPTIONS}
_LINE = "_line"
# Values with leading zeros are treated as identifiers, because a numeric cast would drop the zeros.
_INTEGER_PATTERN = r"\A[+-]?(?:0|[1-9]\d*)\z"
_FLOAT_PATTERN = r"(?i)\A[+-]?(?:(?:(?:0|[1-9]\d*)(?:\.\d*)?|\.\d+)(?:e[+-]?\d+)?|nan|inf|infinity)\z"
_TWELVE_HOUR_TIME_PATTERN = r"(?i)\A(0?[1-9]|1[0-2])(:[\d:.]+) ?([AP])M"


@dataclass(frozen=True)
class TickFormat:
    """A delivery's date pattern, whether any of its times use AM/PM, and the `types` of its extra columns."""

    date_pattern: str
    twelve_hour: bool
    types: Mapping[str, str]

    def time(self, timestamp_str: Column) -> Column:
        """Parse a date with an optional time and offset (see `parse_iso_time`) to UTC, or NULL if it is malformed."""
        date_str, time_str = _split_date_and_time(timestamp_str)
        return self._time(
            self._iso_text(parse_timestamp(date_str, self.date_pattern), time_str),
            time_str,
        )

    def with_time(self, raw_df: DataFrame, output_col: str) -> DataFrame:
        """Parse the `timestamp` column as `time` does and add the result as `output_col`.

        Each step uses a temporary column, because Spark re-evaluates repeated subexpressions inside a conditional.
        """
        date_col, time_col, iso_col = (
            unique_column_name(f"{output_col}_{suffix}", raw_df)
            for suffix in ("date", "clock", "iso")
        )
        return (
            raw_df.withColumns(
                dict(zip((date_col, time_col), _split_date_and_time(col("timestamp"))))
            )
            .withColumn(
                iso_col,
                self._iso_text(
                    parse_timestamp(date_col, self.date_pattern), col(time_col)
                ),
            )
            .withColumn(output_col, self._time(col(iso_col), col(time_col)))
            .drop(date_col, time_col, iso_col)
        )

    def _iso_text(self, parsed_date: Column, time_str: Column) -> Column:
        """Return the ISO date followed by the time without its AM/PM marker, or NULL if the date is NULL."""
        if self.twelve_hour:
            time_str = regexp_replace(time_str, _TWELVE_HOUR_TIME_PATTERN, "$1$2")
        time_suffix = when(time_str != "", concat(lit(" "), time_str)).otherwise("")
        return concat(parsed_date.cast("date").cast("string"), time_suffix)

    def _time(self, iso_str: Column, time_str: Column) -> Column:
        if not self.twelve_hour:
            return parse_iso_time(iso_str)
        hour, am_pm = (
            upper(regexp_extract(time_str, _TWELVE_HOUR_TIME_PATTERN, group))
            for group in (1, 3)
        )
        hour_offset = 12 * ((am_pm == "P").cast("int") - (hour == "12").cast("int"))
        return parse_iso_time(iso_str) + hour_offset.cast("interval hour")


def read_uniform_ticks(
    spark: SparkSession,
    path: str,
    timestamp_pattern: str | None = None,
    types: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a file, or a directory of files with the same header, in a single scan with no shuffle.

    Timestamps are parsed with `parse_iso_time` unless a Spark `timestamp_pattern` is given, and non-finite prices
    become NULL. Other columns remain strings unless `types` maps them to a Spark type, e.g. `{"size": "long"}`. If
    the files have no `seq` column, one is added to break timestamp ties by file and line. With `multi_line`, quoted
    fields may contain line breaks, and each file is read by a single task.
    """

    def parse_time(timestamp_str: Column) -> Column:
        return (
            parse_iso_time(timestamp_str)
            if timestamp_pattern is None
            else parse_timestamp(timestamp_str, timestamp_pattern)
        )

    raw_df = spark.read.csv(
        path, enforceSchema=False, multiLine=multi_line, **_CSV_OPTIONS
    )
    return _cast_columns(_with_line_id(raw_df), types or {}, parse_time)


def read_inferred_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Read ticks from a file or directory, detecting the format with `infer_format`.

    Files must have the required columns but may differ in their other columns and in column order. Quoted fields may
    span lines. The output has the same form as that of `read_uniform_ticks`.
    """
    raw_df = read_fields(spark, path)
    tick_format = infer_format(raw_df)
    timestamp_col = unique_column_name("_time", raw_df)
    return _cast_columns(
        tick_format.with_time(raw_df, timestamp_col),
        tick_format.types,
        lambda _: col(timestamp_col),
    ).drop(timestamp_col)


def read_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read all fields as string columns named by the header. Files with the same header are parsed together.

    Files are split across tasks unless a quoted field spans lines.
    """
    layouts = files_by_header(spark, path)
    if not layouts:
        raise ValueError(f"{path} holds no file with a header")
    unclosed_quote_sql = (
        """(octet_length(line) - octet_length(replace(line, '"'))) % 2 = 1"""
    )
    multi_line = not read_lines(spark, path).filter(unclosed_quote_sql).isEmpty()
    layout_dfs = []
    for header, files in layouts.items():
        names = header_names(header)
        if len({name.lower() for name in names}) < len(names) or not set(
            REQUIRED_COLUMNS
        ) <= set(names):
            raise ValueError(
                f"the header must name {', '.join(REQUIRED_COLUMNS)} and no column twice, not {names}"
            )
        schema = StructType(
            [
                StructField(name or f"_c{i}", StringType())
                for i, name in enumerate(names)
            ]
        )
        raw_df = spark.read.csv(
            path, schema, multiLine=multi_line, recursiveFileLookup=True, **_CSV_OPTIONS
        )
        if len(layouts) > 1:
            raw_df = raw_df.filter(
                hashes_to_any("_metadata.file_path", (file.path_key for file in files))
            )
        layout_dfs.append(_with_line_id(raw_df))
    return concat_tables(*layout_dfs)


def infer_format(raw_df: DataFrame) -> TickFormat:
    """Infer, in a single pass, the format that matches every row returned by `read_fields`.

    Uses the first of `DATE_PATTERNS` that parses all dates, so ambiguous slash-separated dates are read month first.
    If none does, raises ValueError with a date that the best pattern fails to parse. An extra column is a long if all
    its values are integers within range, a double if all are numeric and no integer overflows a long, and a string
    otherwise or if it is entirely NULL.
    """
    extra_cols = [
        name for name in raw_df.columns if name not in (*REQUIRED_COLUMNS, _LINE)
    ]
    date_str, time_str = _split_date_and_time(col("timestamp"))
    # Dates have low cardinality, so test the patterns against distinct dates only.
    stats_by_date = raw_df.groupBy(date_str.alias("date")).agg(
        bool_or(time_str.rlike(_TWELVE_HOUR_TIME_PATTERN)).alias("twelve_hour"),
        *(
            F.max(_type_rank(col(quoted(name)))).alias(f"rank_{i}")
            for i, name in enumerate(extra_cols)
        ),
    )
    unparsed_dates = [
        when(parse_timestamp("date", pattern).isNull(), col("date"))
        for pattern in DATE_PATTERNS
    ]
    failures, twelve_hour, *type_ranks = stats_by_date.select(
        array(
            *(
                struct(count(date).alias("dates"), F.min(date).alias("example"))
                for date in unparsed_dates
            )
        ),
        bool_or("twelve_hour"),
        *(F.max(f"rank_{i}") for i in range(len(extra_cols))),
    ).first()
    pattern, failure = min(
        zip(DATE_PATTERNS, failures), key=lambda candidate: candidate[1].dates
    )
    if failure.dates:
        raise ValueError(
            f"malformed timestamp: no format fits all dates; {pattern} fails on {failure.example!r}"
        )
    types = {
        name: {1: "long", 2: "double"}.get(rank, "string")
        for name, rank in zip(extra_cols, type_ranks)
    }
    return TickFormat(pattern, bool(twelve_hour), types)


def _type_rank(field: Column) -> Column:
    """Rank a value for type widening: 1 for long, 2 for double, 3 for string, and NULL for an empty field."""
    integer_rank = when(field.try_cast("long").isNotNull(), 1).otherwise(3)
    return (
        when(field.rlike(_INTEGER_PATTERN), integer_rank)
        .when(field.rlike(_FLOAT_PATTERN), 2)
        .when(field.isNotNull(), 3)
    )


def _split_date_and_time(timestamp_str: Column) -> tuple[Column, Column]:
    date_str = regexp_replace(timestamp_str, r"(?s)[ T]\d\d?:.*", "")
    return date_str, substr(timestamp_str, length(date_str) + 2)


def _with_line_id(raw_df: DataFrame) -> DataFrame:
    line_id = monotonically_increasing_id().alias("line_id")
    return raw_df.withColumn(
        _LINE, struct("_metadata.file_path", "_metadata.file_block_start", line_id)
    )


def _cast_columns(
    raw_df: DataFrame, types: Mapping[str, str], parse_time: Callable[[Column], Column]
) -> DataFrame:
    types = {**types, "timestamp": "timestamp_ntz", "price": "double"}
    if not {*REQUIRED_COLUMNS, *types} <= set(raw_df.columns):
        raise ValueError(
            f"the header must name symbol, {', '.join(types)} once each, not {raw_df.columns[:-1]}"
        )

    def cast_column(name: str) -> Column:
        field = col(quoted(name))
        data_type = types.get(name, "string")
        if data_type == "string":
            return field
        parse_error = raise_error(concat(lit(f"malformed {name}: "), field))
        value = (
            parse_time(field)
            if data_type == "timestamp_ntz"
            else field.try_cast(data_type)
        )
        return coalesce(value, when(field.isNotNull(), parse_error))

    return raw_df.select(
        cast_column("seq" if "seq" in raw_df.columns else _LINE).alias("seq"),
        cast_column("timestamp").alias("ts"),
        "symbol",
        finite_or_null(cast_column("price")).alias("price"),
        *(
            cast_column(name).alias(name)
            for name in raw_df.columns
            if name not in ("seq", _LINE, *REQUIRED_COLUMNS)
        ),
    )
