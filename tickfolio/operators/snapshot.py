"""Serialize rolled-up portfolio trees as nested JSON.

Each node and position is serialized to a JSON fragment. In document order, the commas and brackets before a
fragment depend only on it and the previous one, so a tree of any depth needs one sort and no recursion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lag,
    lit,
    octet_length,
    rtrim,
    struct,
    to_json,
    when,
)

from tickfolio.functions.columns import quoted
from tickfolio.functions.money import ExactSumAggregator
from tickfolio.operators.feeds import concat_tables
from tickfolio.operators.hierarchy import with_depth_first_order
from tickfolio.operators.rollup import NODE_METRICS, roll_up, roll_up_within_partitions
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize
from tickfolio.plans.series import Series
from tickfolio.plans.sizes import repartition_for_fanout

POSITION_FIELDS = ["symbol", "value", "volatility", "drawdown"]
FRAGMENTS_PER_PART = 10_000
#: Maximum snapshot size that leaves room for the other columns within the 2 GB row limit.
MAX_SNAPSHOT_BYTES = 2**31 - 2**20

# Delimiters between the previous fragment and the current one. A node fragment leaves its positions array unclosed.
_JSON_PREFIX_SQL = """
    CASE WHEN slot IS NOT NULL THEN if(previous.slot IS NULL, '', ',')
         WHEN depth = 0 THEN ''
         WHEN depth > previous.depth THEN '],"sub_portfolios":['
         ELSE repeat(']}', previous.depth - depth + 1) || ',' END"""
_JSON_SUFFIX_SQL = "if(is_last, repeat(']}', depth + 1), '')"


class SnapshotTooLarge(ValueError):
    """Raised when a tree's JSON does not fit in one row."""


def to_unclosed_json(fields: Sequence[str]) -> Column:
    """Serialize flat columns as a JSON object, including NULL fields and omitting the closing brace."""
    return rtrim(to_json(struct(*fields), {"ignoreNullFields": "false"}), lit("}"))


def _node_json() -> Column:
    return concat(to_unclosed_json(["name", *NODE_METRICS]), lit(',"positions":['))


def _position_json() -> Column:
    return to_json(struct(*POSITION_FIELDS), {"ignoreNullFields": "false"})


def _concat_ordered(order: str, separator: str = "") -> Column:
    return expr(
        f"array_join(sort_array(collect_list(struct({order}, text))).text, '{separator}')"
    )


def snapshot_parts(
    nodes: DataFrame,
    positions: DataFrame,
    by: Sequence[str] = (),
    position_order: str = "position_id",
    pieces_per_part: int = FRAGMENTS_PER_PART,
) -> DataFrame:
    """Return each root's JSON document as bounded-size `text` parts, to be concatenated in `part_no` order.

    Supports trees of any size by distributing large trees across tasks. Inputs are as for `roll_up`, with a
    `name` on each node. Children are ordered by `node_id`, and `sub_portfolios` is omitted for leaf nodes.
    Each part has its own node and position counts; the first has `total_value` and the last has `is_last` set.
    `nodes` may already include the columns from `with_depth_first_order`.
    """
    tree_keys = [*by, "root_id"]
    nodes = nodes if "place" in nodes.columns else with_depth_first_order(nodes, by)
    node_metrics = roll_up(nodes, positions, by, counted=True).drop("path")
    node_lookup = Lookup(
        node_metrics, *by, "node_id", pieces=expr("coalesce(sum(1 + own_count), 0)")
    )
    node_text = _node_json().alias("text")
    position_text = _position_json().alias("text")
    position_sort_key = col(position_order).alias("slot")
    fragments = concat_tables(
        node_lookup.table.select(
            *tree_keys, "place", "depth", "total_value", node_text
        ),
        node_lookup.join(positions, "inner").select(
            *tree_keys, "place", "depth", position_sort_key, position_text
        ),
    )

    series = Series(
        fragments,
        order=("place", "slot"),
        lookback=1,
        keys=tree_keys,
        longest=node_lookup.figures["pieces"],
    )
    window_columns = {
        "previous": lag(struct("depth", "slot")).over(series.window),
        "is_last": series.among_last(1),
    }
    return (
        series.own_rows(series.numbered_rows().withColumns(window_columns))
        .withColumn("text", expr(f"{_JSON_PREFIX_SQL} || text || {_JSON_SUFFIX_SQL}"))
        .groupBy(*tree_keys, expr(f"(row_no - 1) div {pieces_per_part} + 1 AS part_no"))
        .agg(*_part_columns(count("slot"), "row_no"))
    )


def snapshot_parts_single_shuffle(
    entries: DataFrame,
    by: Sequence[str],
    aggregator: ExactSumAggregator,
    pieces_per_part: int = FRAGMENTS_PER_PART,
) -> DataFrame:
    """Compute `snapshot_parts` in one shuffle, for trees that each fit in one task and whose nodes have full paths.

    Rows are repartitioned once on the tree key `by`; the roll-up and nesting then run within partitions. `entries`
    comes from `PortfolioDocuments`, with the columns from `position_metrics`. Parts never split a run of positions.
    """
    by = [*map(quoted, by)]
    is_position = col("pos_idx").isNotNull()
    zero_filled_metrics = {
        name: when(is_position, col(name)).otherwise(0.0)
        for name in ("value", "volatility")
    }
    runs = roll_up_within_partitions(
        repartition_for_fanout(entries, *by).withColumns(
            {"text": when(is_position, _position_json()), **zero_filled_metrics}
        ),
        by,
        aggregator,
        name=F.max("name"),
        depth=F.max("depth"),
        slot=expr("nullif(min(pos_idx), 0)"),
        held=count("pos_idx"),
        listed=_concat_ordered("pos_idx", ","),
    )
    # Only a node's first run has a NULL slot. Later runs always follow a position, so set `previous.slot` to a
    # non-NULL value to make `_JSON_PREFIX_SQL` emit a comma.
    over_clause = f"OVER (PARTITION BY {', '.join(by)} ORDER BY place)"
    window_columns = (
        f"lag(struct(depth, 0 AS slot)) {over_clause} AS previous",
        f"lead(true) {over_clause} IS NULL AS is_last",
    )
    node_text = when(col("slot").isNull(), _node_json())
    return (
        runs.selectExpr("*", *window_columns)
        .withColumn(
            "text",
            concat_ws(
                "", expr(_JSON_PREFIX_SQL), node_text, "listed", expr(_JSON_SUFFIX_SQL)
            ),
        )
        .groupBy(*by, expr(f"place div {pieces_per_part} + 1 AS part_no"))
        .agg(*_part_columns(F.sum("held"), "place"))
    )


def _part_columns(position_count: Column, order: str) -> list[Column]:
    return [
        expr("count_if(slot IS NULL) AS node_count"),
        position_count.alias("position_count"),
        expr(
            "max(total_value) FILTER (WHERE depth = 0 AND slot IS NULL) AS total_value"
        ),
        bool_or("is_last").alias("is_last"),
        _concat_ordered(order).alias("text"),
    ]


def concat_parts(
    parts: DataFrame,
    tree_keys: Sequence[str] = ("root_id",),
    max_bytes: int = MAX_SNAPSHOT_BYTES,
) -> DataFrame:
    """Concatenate stored `snapshot_parts` into one row per tree, with its counts, `total_value` and full `snapshot`.

    A Spark string is limited to 2 GB, roughly 15 million positions. Sizes are checked first, so a tree larger
    than `max_bytes` raises `SnapshotTooLarge` before any text is concatenated.
    """
    grouped_parts = parts.groupBy(*map(quoted, tree_keys))
    sizes = grouped_parts.agg(F.sum(octet_length("text")).alias("text_bytes"))
    if oversized := sizes.filter(col("text_bytes") > max_bytes).first():
        raise SnapshotTooLarge(
            f"a snapshot of more than {max_bytes} bytes does not fit in one row: {oversized.asDict()}. "
            "Use snapshot_parts, which gives the same text in parts of bounded size."
        )
    return grouped_parts.agg(
        F.sum("node_count").alias("node_count"),
        F.sum("position_count").alias("position_count"),
        F.max("total_value").alias("total_value"),
        _concat_ordered("part_no").alias("snapshot"),
    )


def nest_snapshots(
    nodes: DataFrame,
    positions: DataFrame,
    by: Sequence[str] = (),
    position_order: str = "position_id",
) -> DataFrame:
    """Return each root's full JSON snapshot by concatenating its `snapshot_parts`."""
    return concat_parts(
        materialize(snapshot_parts(nodes, positions, by, position_order)),
        [*by, "root_id"],
    )
