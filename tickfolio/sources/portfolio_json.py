"""Parse arbitrarily nested portfolio JSON documents into flat tables.

A document is a node, `{name?, positions?: [{symbol, quantity}], sub_portfolios?: [node]}`. Spark does not support
recursive schemas, so tasks parse each document as a stream of events and emit its nodes in bounded batches. Each row
holds one node and a bounded chunk of its positions. All downstream processing operates on these rows.
"""

from __future__ import annotations

import copy
import re
import sys
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tickfolio.functions.columns import quoted
from tickfolio.operators.feeds import concat_tables
from tickfolio.operators.hierarchy import MAX_NEAR_ANCESTORS
from tickfolio.operators.rollup import DEFAULT_NAME
from tickfolio.plans.batches import expand_rows
from tickfolio.plans.scratch import materialize_with_metrics
from tickfolio.plans.sizes import rebalance_small_files, repartition_small_input
from tickfolio.sources.deliveries import listed_files, read_files, with_file_id
from tickfolio.sources.json_text import CLOSE, ITEM, LIST, OPEN, tree_events

BRANCHES, LEAVES = "sub_portfolios", "positions"
POSITIONS_PER_ROW = 1000

_JSON_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_LONE_SURROGATE = re.compile(f"[{chr(0xD800)}-{chr(0xDFFF)}]")
_POSITION_BYTES = 48
# An invalid document yields one row with only `reason` set. `place` is the number of nodes and positions before a row.
_ROW_SCHEMA = (
    "reason string, tree struct<nodes: long, positions: long, depth: int>, place long, node_path string, depth int,"
    " path array<long>, name string, child_count long, position_count long, first_idx int, symbols array<string>,"
    " quantities array<double>"
)
_INVALID_ROW_NULLS = (None,) * 11


class PortfolioDocuments:
    """Portfolio documents, parsed once and exposed as flat tables. Any validation error rejects the whole document.

    `documents` holds each document's text in `body`. Its other columns identify the document and are passed
    through to every result. With `node_paths=False` the `node_path` column is NULL, which avoids building strings
    whose total size is quadratic in the document's depth.
    """

    def __init__(self, documents: DataFrame, node_paths: bool = True):
        self.origin = [name for name in documents.columns if name != "body"]

        def parse_documents(rows: Iterator[tuple]) -> Iterator[tuple[int, tuple]]:
            for *key_values, body in rows:
                yield from (
                    (size, (*key_values, *row))
                    for size, row in document_rows(body, node_paths)
                )

        # Invalid UTF-8 reaches the parser as NULL and is rejected like an empty document.
        self._rows, self._figures = materialize_with_metrics(
            expand_rows(
                self._select(documents, "try_validate_utf8(body) AS body"),
                parse_documents,
                self.origin,
                _ROW_SCHEMA,
            ),
            documents=expr("count_if(coalesce(place, 0) = 0)"),
            entries=expr("coalesce(max(tree.nodes + tree.positions), 0)"),
            depth=expr("coalesce(max(depth), 0)"),
            quantity=expr(
                "coalesce(max(greatest(array_max(quantities), -array_min(quantities))), 0d)"
            ),
        )
        self._judged = self._rows
        #: Upper bound on the absolute value of any finite quantity.
        self.largest_quantity = min(self._figures["quantity"], sys.float_info.max)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, node_paths: bool = True
    ) -> PortfolioDocuments:
        """Parse a UTF-8 JSON file, or every file in a directory. Results include `file` and `file_id` columns."""
        files_df = read_files(spark, path, "binaryFile")
        documents = cls(
            with_file_id(
                rebalance_small_files(files_df).selectExpr(
                    "file", "cast(content AS string) AS body"
                )
            ),
            node_paths,
        )
        # Spark lists zero-byte files but returns no rows for them.
        get_file_listing, file_count = listed_files(files_df, path)
        if file_count > documents._figures["documents"]:
            empty_files_df = with_file_id(
                get_file_listing().exceptAll(documents.verdicts().select("file"))
            )
            documents._judged = concat_tables(
                documents._rows,
                empty_files_df.withColumn("reason", lit("the file is empty")),
            )
        return documents

    @classmethod
    def from_archive(
        cls, archive_df: DataFrame, node_paths: bool = True
    ) -> PortfolioDocuments:
        """Parse a table of uploaded documents."""
        return cls(repartition_small_input(archive_df, "file_id"), node_paths)

    def verdicts(self) -> DataFrame:
        """Return one row per document with a `valid` flag and its node and position counts or rejection `reason`."""
        count_exprs = "tree.nodes AS node_count", "tree.positions AS position_count"
        return self._select(
            self._judged.filter("coalesce(place, 0) = 0"),
            "reason IS NULL AS valid",
            *count_exprs,
            "reason",
        )

    def accepted(self) -> DataFrame:
        """Return the valid documents."""
        return self._select(self._rows.filter("place = 0"))

    def rejected(self) -> DataFrame:
        """Return the invalid documents, each with a `reason`."""
        return self._select(self._judged.filter("reason IS NOT NULL"), "reason")

    def nodes(self) -> DataFrame:
        """Return one row per node. `node_path` lists child indexes from the root, e.g. '/0/2/'.

        `node_id` numbers the nodes in document order, and `path` has the same format as in `truncated_paths`.
        """
        parent_path_expr = "if(depth = 0, NULL, substring_index(node_path, '/', depth) || '/') AS parent_path"
        node_exprs = (
            "depth",
            "name",
            "position_count",
            "child_count",
            "path[0] AS node_id",
            "path",
        )
        return self._select(
            self._rows.filter("first_idx = 0"),
            "node_path",
            parent_path_expr,
            *node_exprs,
        )

    def positions(self) -> DataFrame:
        """Return one row per position, with its node and its index `pos_idx` in that node's list."""
        position_exprs = (
            "first_idx + pos AS pos_idx",
            "symbol",
            "quantities[pos] AS quantity",
            "path[0] AS node_id",
        )
        return self._select(
            self._rows.selectExpr("*", "posexplode(symbols) AS (pos, symbol)"),
            "node_path",
            *position_exprs,
        )

    def entries(self) -> DataFrame:
        """Return nodes and positions in one table, in the input format of `snapshot_parts_single_shuffle`.

        Each row is a position, or a node without positions. Rows in the same chunk of a node share a `place`, which
        increases in document order. Only the first row of a chunk has the node's `path`, `name` and `depth`.
        """
        node_exprs = (
            f"if(pos > 0, NULL, {name}) AS {name}" for name in ("path", "name", "depth")
        )
        exploded_df = self._rows.filter("reason IS NULL").selectExpr(
            "*", "posexplode_outer(symbols) AS (pos, symbol)"
        )
        return self._select(
            exploded_df,
            "place",
            *node_exprs,
            "first_idx + pos AS pos_idx",
            "symbol",
            "quantities[pos] AS quantity",
        )

    def split(
        self, max_entries: int
    ) -> tuple[PortfolioDocuments, PortfolioDocuments | None]:
        """Split the documents into (regular, oversized), where oversized is None if there are none.

        A valid document is oversized if its paths are truncated or it has more than `max_entries` nodes and positions.
        """
        if (
            self._figures["entries"] <= max_entries
            and self._figures["depth"] <= MAX_NEAR_ANCESTORS
        ):
            return self, None
        within_limits = expr(
            f"tree.nodes + tree.positions <= {max_entries} AND tree.depth <= {MAX_NEAR_ANCESTORS}"
        )
        regular = copy.copy(self)
        oversized = copy.copy(self)
        regular._rows = regular._judged = self._rows.filter(within_limits)
        oversized._rows = oversized._judged = self._rows.filter(~within_limits)
        return regular, oversized

    def _select(self, df: DataFrame, *expressions: str) -> DataFrame:
        return df.selectExpr(*map(quoted, self.origin), *expressions)


class NodePathBuilder:
    """Builds node paths during a pre-order traversal, using only each node's depth."""

    def __init__(self) -> None:
        self._text, self._steps = "/", [(0, 1)]

    def advance(self, depth: int) -> str:
        """Advance to the next node and return its path of child indexes from the root, e.g. '/0/2/'."""
        if depth:
            index = self._steps[depth][0] + 1 if depth < len(self._steps) else 0
            self._text = f"{self._text[: self._steps[depth - 1][1]]}{index}/"
            self._steps[depth:] = [(index, len(self._text))]
        return self._text


def document_rows(body: str | None, node_paths: bool) -> Iterator[tuple[int, tuple]]:
    """Yield (size, row) pairs in document order, where size estimates the bytes in the row's strings and arrays."""
    try:
        document = _ParsedDocument(body or "")
    except ValueError as error:
        yield len(str(error)), (str(error), *_INVALID_ROW_NULLS)
        return
    nodes = document.nodes
    path_builder = NodePathBuilder()
    node_stack = []
    entry_offset = 0
    tree_stats = (
        len(nodes),
        sum(node.position_count for node in nodes),
        max(node.depth for node in nodes),
    )
    for node_id, node in enumerate(nodes):
        node_stack[node.depth :] = [node_id]
        node_path = path_builder.advance(node.depth) if node_paths else None
        path = node_stack[: -MAX_NEAR_ANCESTORS - 2 : -1]
        node_fields = (
            node_path,
            node.depth,
            path,
            node.name,
            node.child_count,
            node.position_count,
        )
        for first_idx in range(0, node.position_count or 1, POSITIONS_PER_ROW):
            chunk = slice(
                node.held_from + first_idx,
                node.held_from
                + min(first_idx + POSITIONS_PER_ROW, node.position_count),
            )
            symbols = document.symbols[chunk]
            quantities = document.quantities[chunk].tolist()
            size = (
                len(node_path or "")
                + len(node.name or "")
                + sum(map(len, symbols))
                + _POSITION_BYTES * len(symbols)
            )
            yield size, (
                None,
                tree_stats,
                entry_offset,
                *node_fields,
                first_idx,
                symbols,
                quantities,
            )
            entry_offset += (first_idx == 0) + len(symbols)


@dataclass(slots=True)
class _Node:
    depth: int
    name: str | None = DEFAULT_NAME
    child_count: int = 0
    held_from: int = 0
    position_count: int = 0


class _ParsedDocument:
    """A valid document in compact form: `nodes` in document order, and two machine words per position.

    No rows can be emitted until the whole text is parsed. An error may occur at the very end, and the last occurrence
    of a duplicate key overrides everything parsed under earlier occurrences, including their validation errors.
    """

    def __init__(self, body: str):
        self.nodes: list[_Node] = []
        self.symbols, self.quantities = [], array("d")
        self._faults: list[tuple[int, str, str]] = []
        node_stack: list[int] = []
        for event, key, value in tree_events([body], BRANCHES, LEAVES):
            if event == OPEN:
                if node_stack:
                    self.nodes[node_stack[-1]].child_count += 1
                node_stack.append(len(self.nodes))
                self.nodes.append(_Node(len(node_stack) - 1))
            elif event == CLOSE:
                node_stack.pop()
            elif key in (LEAVES, BRANCHES, "name"):
                try:
                    self._read(node_stack[-1], event, key, value)
                except ValueError as error:
                    if not self._faults or self._faults[-1][:2] != (
                        node_stack[-1],
                        key,
                    ):
                        self._faults.append((node_stack[-1], key, str(error)))
        if self._faults:
            node_id, _, error = min(self._faults)
            path_builder = NodePathBuilder()
            for node in self.nodes[:node_id]:
                path_builder.advance(node.depth)
            raise ValueError(
                f"{error} in node {path_builder.advance(self.nodes[node_id].depth)}"
            )

    def _read(self, node_id: int, event: str, key: str, value: object) -> None:
        node = self.nodes[node_id]
        if event == ITEM and key == LEAVES and isinstance(value, dict):
            symbol = _text(value.get("symbol"), "a symbol")
            quantity = _parse_quantity(value.get("quantity"))
            self.symbols.append(sys.intern(symbol))
            self.quantities.append(quantity)
            node.position_count += 1
            return
        if event != ITEM:
            self._take_back(node_id, key)
        if key == "name":
            node.name = None if value is None else _text(value, "a name")
        elif event != LIST:
            raise ValueError(f"{key} is not a list of objects")

    def _take_back(self, node_id: int, key: str) -> None:
        """Discard the data and errors parsed under `key` for an open node. All later nodes are its descendants."""
        node, remaining_errors = self.nodes[node_id], []
        if key == LEAVES:
            node.held_from, node.position_count = len(self.symbols), 0
        elif key == BRANCHES:
            del self.nodes[node_id + 1 :]
            node.child_count = 0
        while self._faults and self._faults[-1][0] >= node_id:
            error_node_id, error_key, _ = error = self._faults.pop()
            if key != (error_key if error_node_id == node_id else BRANCHES):
                remaining_errors.append(error)
        self._faults += reversed(remaining_errors)


def _text(value: object, field_label: str) -> str:
    if not isinstance(value, str):
        raise ValueError(f"{field_label} is missing or not text")
    return (
        value
        if value.isascii()
        else _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", value)
    )


def _parse_quantity(value: object) -> float:
    if isinstance(value, float) or (
        isinstance(value, str) and _JSON_NUMBER.fullmatch(value)
    ):
        return float(value)
    raise ValueError("a quantity is missing or not a number")
