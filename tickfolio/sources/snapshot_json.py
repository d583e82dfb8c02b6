"""Write and read risk snapshots as JSON files, in parts of bounded size.

Each task sorts the parts in its partition, spilling to disk if needed, and streams them to its file. Trees are never
assembled in memory, so a tree can be larger than any executor's memory.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tickfolio.functions.columns import quoted
from tickfolio.operators.rollup import NODE_METRICS
from tickfolio.operators.snapshot import POSITION_FIELDS, to_unclosed_json
from tickfolio.plans.batches import expand_rows
from tickfolio.plans.sizes import range_partition_by_group, repartition_for_fanout
from tickfolio.sources.json_text import (
    CLOSE,
    FIELD,
    ITEM,
    OPEN,
    indented_lines,
    tree_events,
)
from tickfolio.sources.portfolio_json import BRANCHES, LEAVES, NodePathBuilder
from tickfolio.sources.tables import create_overwrite_writer

_SNAPSHOT_KEY = ',"snapshot":'
_ENTRY_SCHEMA = "node_path string, pos_idx int, label string, value double, volatility double, drawdown double"


class StoredSnapshots:
    """Reader for `write_snapshots` output. `envelope_schema` describes the fields that precede each tree."""

    def __init__(self, spark: SparkSession, path: str, labels: StructType | str):
        # Reading as CSV with one unquoted column streams each file without splitting it, so a tree's lines stay together.
        lines_df = spark.read.csv(
            path, "line string", sep="\t", quote="", lineSep="\n", multiLine=True
        )
        self._lines = (
            lines_df.select(
                "_metadata.file_path", split("line", _SNAPSHOT_KEY, 2).alias("halves")
            )
            .selectExpr(
                "*", "size(halves) = 2 AS opens", "element_at(halves, -1) AS text"
            )
            .withColumn(
                "labels",
                when(col("opens"), from_json(expr("halves[0] || '}'"), labels)),
            )
            .withColumn(
                "text",
                expr("if(endswith(text, '}}'), left(text, length(text) - 1), text)"),
            )
        )

    def parts(self) -> DataFrame:
        """Return one row per part with its tree's labels and JSON `text`. `part_no` gives the order within a tree."""
        tree_start = when(col("opens"), struct("line_id", "labels"))
        return (
            self._lines.withColumn("line_id", monotonically_increasing_id())
            .withColumn(
                "first",
                F.max(tree_start).over(
                    Window.partitionBy("file_path").orderBy("line_id")
                ),
            )
            .selectExpr(
                "first.labels.*", "line_id - first.line_id + 1 AS part_no", "text"
            )
        )

    def entries(self, *keys: str, node_paths: bool = True) -> DataFrame:
        """Flatten the snapshots like `flatten_snapshots`, keeping the labels named in `keys`. Needs no shuffle."""
        key_columns = (col("labels")[key].alias(key) for key in keys)
        return _flatten_parts(
            self._lines.select(*key_columns, "opens", "text"), keys, node_paths
        )


def write_snapshots(
    parts_df: DataFrame, path: str, keys: Sequence[str]
) -> StoredSnapshots:
    """Write the snapshot parts of the documents identified by `keys`, overwriting previous output.

    Each file is a stream of complete UTF-8 JSON documents with the keys, `total_value`, and the tree under "snapshot".
    Each part is one line, so the output is valid JSON Lines unless a very large tree spans multiple parts.
    """
    quoted_keys = [*map(quoted, keys)]
    sorted_df = repartition_for_fanout(parts_df, *quoted_keys).sortWithinPartitions(
        *quoted_keys, "part_no"
    )
    _write_lines(sorted_df.select(_wrap_in_envelope(quoted_keys)), path)
    return StoredSnapshots(
        parts_df.sparkSession,
        path,
        StructType([parts_df.schema[key] for key in (*keys, "total_value")]),
    )


def write_bare_snapshots(
    parts_df: DataFrame,
    path: str,
    partition_col: str = "file",
    indent: int | None = None,
) -> None:
    """Stream each tree to its own file without an envelope, partitioning the output by `partition_col`.

    If `indent` is set, the JSON is pretty-printed with that many spaces per nesting level.
    """

    def pretty_print(rows: Iterator[tuple]) -> Iterator[tuple[int, tuple]]:
        for tree_key, tree_rows in itertools.groupby(rows, itemgetter(0)):
            lines = enumerate(indented_lines(map(itemgetter(2), tree_rows), indent))
            yield from (
                (len(line), (tree_key, line_no, line)) for line_no, line in lines
            )

    sort_keys = quoted(partition_col), "part_no"
    lines_df = repartition_for_fanout(
        parts_df.select(*sort_keys, "text"), sort_keys[0]
    ).sortWithinPartitions(*sort_keys)
    if indent is not None:
        # The writer sorts by partition column unless the rows are known to be sorted, and its sort may not be stable.
        lines_df = expand_rows(
            lines_df, pretty_print, [partition_col], "part_no long, text string"
        ).sortWithinPartitions(*sort_keys)
    _write_lines(lines_df.drop("part_no"), path, partition_by=partition_col)


def write_snapshot_parts(parts_df: DataFrame, path: str) -> None:
    """Write a forest's `snapshot_parts`, overwriting previous output and splitting very large trees across tasks.

    Read in name order, the files form a stream of UTF-8 JSON documents with `root_id`, `total_value` and the
    tree under "snapshot". Each part is one line, so only very large trees span multiple lines and files.
    """
    sorted_df = range_partition_by_group(
        parts_df, "root_id", "part_no"
    ).sortWithinPartitions("root_id", "part_no")
    _write_lines(sorted_df.select(_wrap_in_envelope(["root_id"])), path)


def flatten_snapshots(
    snapshots_df: DataFrame, *keys: str, node_paths: bool = True
) -> DataFrame:
    """Return one row per node (`pos_idx` -1) and position of each `snapshot`, with its name or symbol as `label`."""
    return _flatten_parts(
        snapshots_df.select(*keys, lit(True), "snapshot"), keys, node_paths
    )


def _wrap_in_envelope(keys: Sequence[str]) -> Column:
    prefix = when(
        col("part_no") == 1,
        concat(to_unclosed_json([*keys, "total_value"]), lit(_SNAPSHOT_KEY)),
    )
    return concat_ws("", prefix, "text", when(col("is_last"), "}"))


def _write_lines(
    lines_df: DataFrame, path: str, partition_by: str | None = None
) -> None:
    create_overwrite_writer(lines_df, path, partition_by).save(
        format="text", maxRecordsPerFile=0
    )


def _flatten_parts(
    parts_df: DataFrame, keys: Sequence[str], node_paths: bool
) -> DataFrame:
    """Flatten rows of (*keys, start-of-tree flag, text). A tree's parts must be consecutive within one partition."""

    def tag_parts_by_tree(rows: Iterator[tuple]) -> Iterator[tuple]:
        tree_key = 0, ()
        for *key_values, is_tree_start, text in rows:
            tree_key = (tree_key[0] + 1, key_values) if is_tree_start else tree_key
            yield tree_key, text

    def flatten(rows: Iterator[tuple]) -> Iterator[tuple[int, tuple]]:
        for (_, key_values), tree_rows in itertools.groupby(
            tag_parts_by_tree(rows), itemgetter(0)
        ):
            for node_path, pos_idx, fields in snapshot_entries(
                map(itemgetter(1), tree_rows), node_paths
            ):
                yield len(node_path or "") + len(fields[0] or ""), (
                    *key_values,
                    node_path,
                    pos_idx,
                    *fields,
                )

    return expand_rows(parts_df, flatten, keys, _ENTRY_SCHEMA)


def snapshot_entries(
    parts: Iterable[str], node_paths: bool = True
) -> Iterator[tuple[str | None, int, tuple]]:
    """Stream one snapshot's parts and yield the path, index and four fields of each node and position."""
    get_node_fields = itemgetter("name", *NODE_METRICS)
    get_position_fields = itemgetter(*POSITION_FIELDS)
    path_builder = NodePathBuilder()
    node_path = None
    fields = {}
    depth = 0
    pos_idx = 0
    for event, key, value in tree_events(parts, BRANCHES, LEAVES):
        if event == ITEM:
            yield node_path, pos_idx, get_position_fields(value)
            pos_idx += 1
        elif event == FIELD:
            fields[key] = value
        elif event == OPEN:
            node_path = path_builder.advance(depth) if node_paths else None
            fields = {}
            pos_idx = 0
            depth = depth + 1
        elif event == CLOSE:
            depth -= 1
        elif key == LEAVES:
            yield node_path, -1, get_node_fields(fields)
