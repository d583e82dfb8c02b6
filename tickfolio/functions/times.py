"""Timestamp expressions, all independent of the session time zone. Tick times are `timestamp_ntz` in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    lpad,
    regexp_extract,
    substring,
    substring_index,
    timestamp_micros,
    to_timestamp_ntz,
    try_to_timestamp,
    when,
)

from tickfolio.functions.columns import as_column

_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ZONED_TIMESTAMP_PATTERN = r"\A(\d+-\d+-\d+[ T][\d:.]+) ?(?:Z|UTC|GMT|([+-])([01]?\d|2[0-3])(?::?([0-5]\d))?)\z"


def parse_timestamp(text: Column | str, pattern: str | None = None) -> Column:
    """Parse a string as a UTC `timestamp_ntz`, returning NULL if it is malformed or not a valid time.

    The default format is `YYYY-MM-DD`, a space or `T`, `HH:MM:SS`, optional fractional seconds (truncated to
    microseconds) and an optional `Z` or offset such as `-05:00`. For other formats, pass a Spark datetime
    `pattern`; those timestamps are assumed to be in UTC already.
    """
    text = as_column(text)
    if pattern is not None:
        # `to_timestamp_ntz` has no variant that tolerates malformed input, so validate with `try_to_timestamp` first.
        is_parseable = try_to_timestamp(text, lit(pattern)).isNotNull()
        return when(is_parseable, to_timestamp_ntz(text, lit(pattern)))
    local_ts = regexp_extract(
        text, rf"\A({_DATETIME_PATTERN})(?:{_UTC_OFFSET_PATTERN})?\z", 1
    ).try_cast("timestamp_ntz")
    sign = substring(text, -6, 1)
    minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    utc_offset = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    # Fast path: extracting and applying an offset costs several times more than a cast, and most values have none.
    is_local = text.rlike(rf"\A{_DATETIME_PATTERN}\z")
    return when(is_local, text.try_cast("timestamp_ntz")).otherwise(
        local_ts - utc_offset.cast("interval minute")
    )


def parse_iso_time(text: Column | str) -> Column:
    """Parse year-first timestamps such as `2025-3-4 9:30-05`, more leniently than `parse_timestamp`.

    Leading zeros, seconds and the entire time component are optional. The time may be followed by `Z`, `UTC`,
    `GMT` or an offset such as `-05`, `-0500` or `-05:00`. Any other time zone is treated as malformed.
    """
    text = as_column(text)
    # Casting is fast and accepts the short forms, but ignores time zones, so use it only for strings without one.
    has_offset = text.contains("+") | (substring_index(text, "-", 3) != text)
    is_local = (
        ~has_offset & ~text.contains("/") & substring(text, -1, 1).between("0", "9")
    )
    local_text, sign, hours, minutes = (
        regexp_extract(text, _ZONED_TIMESTAMP_PATTERN, group) for group in range(1, 5)
    )
    offset_minutes = lpad(hours, 2, "0").cast("int") * 60 + lpad(minutes, 2, "0").cast(
        "int"
    )
    utc_offset = (
        when(sign == "-", -offset_minutes)
        .otherwise(offset_minutes)
        .cast("interval minute")
    )
    return when(is_local, text.try_cast("timestamp_ntz")).otherwise(
        local_text.try_cast("timestamp_ntz") - utc_offset
    )


def to_micros(interval: Column | str) -> Column:
    """Convert an interval between two timestamps to whole microseconds."""
    return (as_column(interval).cast("decimal(19,6)") * 1_000_000).cast("long")


def as_instant(ts: Column | str) -> Column:
    """Convert a UTC `timestamp_ntz` to the `timestamp` type that watermarks require."""
    return timestamp_micros(
        to_micros(as_column(ts) - expr("TIMESTAMP_NTZ '1970-01-01'"))
    )


def trade_date(ts: Column | str = "ts") -> Column:
    """Return the date of a tick timestamp, aliased as `trade_date`."""
    return as_column(ts).cast("date").alias("trade_date")
