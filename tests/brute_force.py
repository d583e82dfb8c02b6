"""Pure Python reference implementations of jobs that are hard to express in SQL. For small inputs only."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
import re
from decimal import Decimal

TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?",
    re.ASCII,
)


def _time(text: str) -> dt.datetime:
    if not TIMESTAMP_PATTERN.fullmatch(text):
        raise ValueError(text)
    ts = dt.datetime.fromisoformat(text)
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _parse_price(text: str) -> float | None:
    if text not in ("NaN", "inf", "-inf") and text.strip("0123456789+-.eE"):
        raise ValueError(text)
    return float(text) if math.isfinite(float(text)) else None


def parse_tick_file(body: str | None) -> tuple[bool, list[tuple], list[str]]:
    """Return header validity, valid rows as (ts, symbol, price, venue, note), and an error code per invalid row."""
    lines = [
        line.removesuffix("\r")
        for line in (body or "").removeprefix("\N{BOM}").split("\n")
    ]
    header, *records = [next(csv.reader([line])) for line in lines if line] or [[]]
    if any(header.count(name) != 1 for name in ("timestamp", "symbol", "price")):
        return False, [], ["bad_header"] * len(records)
    valid_rows, error_codes = [], []
    for record in records:
        try:
            error_code = "bad_shape"
            fields = {
                name: text or None for name, text in zip(header, record, strict=True)
            }
            error_code = "bad_timestamp"
            ts = fields["timestamp"] and _time(fields["timestamp"])
            error_code = "bad_price"
            price = fields["price"] and _parse_price(fields["price"])
            valid_rows.append(
                (ts, fields["symbol"], price, fields.get("venue"), fields.get("note"))
            )
        except ValueError:
            error_codes.append(error_code)
    return True, valid_rows, error_codes


def parse_tick_rows(files: list[tuple]) -> list[tuple]:
    """Parse (file, body) pairs and return the valid rows as (file, row_no, ts, symbol, price, venue, note)."""
    return [
        (file, row_no, *tick)
        for file, body in files
        for row_no, tick in enumerate(parse_tick_file(body)[1], 1)
    ]


def _parse_strict_json(text: str) -> object:
    return json.loads(text, parse_constant=lambda constant: int(constant))


def _is_valid(node: dict) -> bool:
    def is_number(value: object) -> bool:
        return type(
            _parse_strict_json(value)
            if isinstance(value, str) and value == value.strip()
            else value
        ) in (int, float)

    positions = node.get("positions", [])
    children = node.get("sub_portfolios", [])
    return (
        isinstance(node.get("name"), str | None)
        and type(positions) is type(children) is list
        and all(
            isinstance(position["symbol"], str) and is_number(position["quantity"])
            for position in positions
        )
        and all(map(_is_valid, children))
    )


def parse_document(body: str | None) -> dict | None:
    """Parse a JSON document, returning None if it is not a valid portfolio."""
    try:
        document = _parse_strict_json(body)
        return document if _is_valid(document) else None
    except (ValueError, TypeError, KeyError, AttributeError):
        return None


def collect_nodes(node: dict | None, path: str = "/") -> list[tuple[str, dict]]:
    """Return (path, node) for every node in a document or snapshot."""
    if node is None:
        return []
    children = enumerate(node.get("sub_portfolios", []))
    return [
        (path, node),
        *(
            entry
            for i, child in children
            for entry in collect_nodes(child, f"{path}{i}/")
        ),
    ]


def collect_positions(document: dict | None) -> list[tuple]:
    """Return (node_path, pos_idx, symbol, quantity) for every position."""
    return [
        (path, pos_idx, position["symbol"], float(position["quantity"]))
        for path, node in collect_nodes(document)
        for pos_idx, position in enumerate(node.get("positions", []))
    ]


def _aggregate_value_and_risk(
    entries: list[tuple],
) -> tuple[Decimal | None, float | None]:
    """Aggregate (value, volatility) pairs into a total value and a value-weighted volatility sum."""
    if any(value is None for value, _ in entries):
        return None, 0.0
    total_value = sum(Decimal(f"{value:.2f}") for value, _ in entries)
    if total_value <= 0:
        return total_value, 0.0
    return total_value, (
        None
        if any(vol is None for _, vol in entries)
        else sum(value * vol for value, vol in entries)
    )


def build_snapshot(node: dict, market_data: dict[str, tuple]) -> dict:
    """Recursively value a portfolio document using each symbol's (last price, volatility, drawdown)."""
    positions = []
    for position in node.get("positions", []):
        price, volatility, drawdown = market_data.get(
            position["symbol"], (None, None, None)
        )
        amount = (
            math.nan
            if None in (price, position["quantity"])
            else price * float(position["quantity"])
        )
        value = round(amount, 2) if math.isfinite(amount) else None
        positions.append(
            {
                "symbol": position["symbol"],
                "value": value,
                "volatility": volatility,
                "drawdown": drawdown,
            }
        )
    children = [
        build_snapshot(child, market_data) for child in node.get("sub_portfolios", [])
    ]

    subtotals, weighted_vols = zip(
        _aggregate_value_and_risk(
            [(position["value"], position["volatility"]) for position in positions]
        ),
        _aggregate_value_and_risk(
            [
                (child["total_value"], child["aggregate_volatility"])
                for child in children
            ]
        ),
    )
    total = None if None in subtotals else float(sum(subtotals))
    drawdowns = [position["drawdown"] or 0.0 for position in positions] + [
        child["max_drawdown"] for child in children
    ]
    return {
        "name": node.get("name", "Portfolio"),
        "total_value": total,
        "aggregate_volatility": (
            0.0
            if (total or 0) <= 0
            else None if None in weighted_vols else sum(weighted_vols) / total
        ),
        "max_drawdown": min([0.0, *drawdowns]),
        "positions": positions,
        **({"sub_portfolios": children} if children else {}),
    }


def flatten_snapshot(snapshot: dict) -> list[tuple]:
    """Validate a snapshot's keys and flatten it to (node_path, pos_idx, label, value, volatility, drawdown) rows."""
    rows = []
    for path, node in collect_nodes(snapshot):
        summary_keys = ["name", "total_value", "aggregate_volatility", "max_drawdown"]
        assert list(node) == [
            *summary_keys,
            "positions",
            *(["sub_portfolios"] if node.get("sub_portfolios") else []),
        ]
        rows.append((path, -1, *(node[key] for key in summary_keys)))
        for pos_idx, position in enumerate(node["positions"]):
            assert list(position) == ["symbol", "value", "volatility", "drawdown"]
            rows.append((path, pos_idx, *position.values()))
    return rows


def build_house_documents(
    nodes: list[tuple], positions: list[tuple]
) -> dict[int, dict]:
    """Build one document per root from (node_id, parent_id, name) and (node_id, symbol, quantity), in input order."""
    documents = {
        node: {
            "name": "Portfolio" if name is None else name,
            "positions": [],
            "sub_portfolios": [],
        }
        for node, _, name in nodes
    }
    for node, parent, _ in nodes:
        if parent in documents:
            documents[parent]["sub_portfolios"].append(documents[node])
    for node, symbol, quantity in positions:
        if node in documents:
            documents[node]["positions"].append(
                {"symbol": symbol, "quantity": quantity}
            )
    return {node: documents[node] for node, parent, _ in nodes if parent is None}
