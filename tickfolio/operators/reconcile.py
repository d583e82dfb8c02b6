"""Reconcile two tables or feeds and report their differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when
from pyspark.sql.types import NumericType

from tickfolio.functions.numbers import ABSOLUTE_TOLERANCE, RELATIVE_TOLERANCE, differs
from tickfolio.operators.feeds import apply_corrections, concat_feeds
from tickfolio.operators.rolling import (
    DEFAULT_WINDOW,
    RETURN_RISK_METRICS,
    rolling_statistics,
)
from tickfolio.operators.ticks import distinct_symbols, in_series
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.series import Sample


def reconcile_tables(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    labels: Sequence[str] = (),
    rtol: float = RELATIVE_TOLERANCE,
    atol: float = ABSOLUTE_TOLERANCE,
) -> DataFrame:
    """Return the differences between two tables uniquely keyed by `keys`. Equal tables produce no rows.

    Numeric columns are compared within the tolerances and all others exactly. Each differing cell produces a row
    with status 'changed'. An unmatched row produces one 'removed' or 'added' row showing the first of `columns`,
    which defaults to all non-key, non-label columns. `labels` are passed through without being compared.
    `old_value` and `new_value` are doubles if every compared column is numeric, and strings otherwise.
    """
    columns = list(
        columns or (name for name in old.columns if name not in (*keys, *labels))
    )
    if not keys or not columns:
        raise ValueError(
            "a comparison needs at least one key and one column to compare"
        )
    numeric_columns = {
        name for name in columns if isinstance(old.schema[name].dataType, NumericType)
    }
    value_type = "double" if numeric_columns == set(columns) else "string"
    old_row, new_row = col("_old"), col("_new")
    is_unmatched = old_row.isNull() | new_row.isNull()

    def compare_column(name: str) -> Column:
        old_value = old_row[name]
        new_value = new_row[name]
        is_changed = (
            differs(old_value, new_value, rtol, atol)
            if name in numeric_columns
            else ~old_value.eqNullSafe(new_value)
        )
        return struct(
            lit(name).alias("column_name"),
            old_value.cast(value_type).alias("old_value"),
            new_value.cast(value_type).alias("new_value"),
            when(is_unmatched, name == columns[0])
            .otherwise(is_changed)
            .alias("_listed"),
        )

    def pack_rows(table: DataFrame, name: str) -> DataFrame:
        # Wrap the join keys in a struct to make the join null-safe.
        return table.select(
            struct(*keys).alias("_key"), struct(*labels, *columns).alias(name)
        )

    return (
        pack_rows(old, "_old")
        .join(pack_rows(new, "_new"), "_key", "full")
        .filter(~old_row.eqNullSafe(new_row))
        .select(
            "_key.*",
            *(coalesce(old_row[name], new_row[name]).alias(name) for name in labels),
            when(new_row.isNull(), "removed")
            .when(old_row.isNull(), "added")
            .otherwise("changed")
            .alias("status"),
            inline(array(*map(compare_column, columns))),
        )
        .filter("_listed")
        .select(*keys, "column_name", *labels, "status", "old_value", "new_value")
    )


def restated_metrics(
    ticks: DataFrame, corrections: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return the `return_risk_metrics` values changed by corrections, in `reconcile_tables` format.

    Only symbols with a corrected tick are computed, and both versions are sliced using the same sample.
    """
    corrected_seqs = Lookup(corrections.select("seq").distinct(), "seq")
    affected_symbols = Lookup(
        distinct_symbols(corrected_seqs.join(ticks, "left_semi")), "symbol"
    )
    # Slice boundaries must fall on ticks present in both versions.
    sample = Sample.of(ticks, window).through(
        lambda rows: corrected_seqs.join(
            affected_symbols.join(rows.filter(in_series()), "left_semi"), "left_anti"
        )
    )
    original = affected_symbols.join(ticks, "left_semi")
    versions = original, apply_corrections(original, corrections).ticks
    old, new = (
        rolling_statistics(version, RETURN_RISK_METRICS, window, sample=sample)
        for version in versions
    )
    return reconcile_tables(
        old, new, ["seq"], ["price", "ret", *RETURN_RISK_METRICS], labels=["symbol"]
    )


def reconcile_feeds(
    main: DataFrame,
    backup: DataFrame,
    rtol: float = RELATIVE_TOLERANCE,
    atol: float = ABSOLUTE_TOLERANCE,
) -> DataFrame:
    """Return mismatches between two feeds by symbol and timestamp, limited to symbols in the backup feed.

    Each feed's highest finite price per timestamp is compared. `status` is 'main_only', 'backup_only',
    'one_null' or 'differs'. Aggregating the union of both feeds avoids separate aggregations and an outer join.
    """
    main = main.filter(in_series())
    backup = backup.filter(in_series())
    filtered_main = Lookup(distinct_symbols(backup), "symbol").join(main, "left_semi")
    status = (
        when(~col("in_backup"), "main_only")
        .when(~col("in_main"), "backup_only")
        .when(expr("(main_price IS NULL) != (backup_price IS NULL)"), "one_null")
        .when(differs("main_price", "backup_price", rtol, atol), "differs")
    )
    return (
        concat_feeds({"main": filtered_main, "backup": backup})
        .groupBy("symbol", "ts")
        .agg(
            expr("bool_or(feed = 'main') AS in_main"),
            expr("bool_or(feed = 'backup') AS in_backup"),
            expr("max(price) FILTER (WHERE feed = 'main') AS main_price"),
            expr("max(price) FILTER (WHERE feed = 'backup') AS backup_price"),
        )
        .select("symbol", "ts", status.alias("status"), "main_price", "backup_price")
        .filter("status IS NOT NULL")
    )
