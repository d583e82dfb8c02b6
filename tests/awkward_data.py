"""A small synthetic dataset with many edge cases that break naive query plans."""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickfolio.sources.tables import SCHEMAS

SYMBOLS = ["QXBRD", "HOT", "FLAT", "ZERO", "GAPPY", "", "hot ", "Ørn\U0001f4c8", "￥"]
WEIGHTS = [15, 35, 5, 10, 15, 5, 1, 7, 7]
EDGE_CASE_PRICES = [None, None, math.nan, math.inf, -math.inf, 0.0, -3.5, 2.675]
_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (field.split()[0], _TYPES[field.split()[1]]) for field in ddl.split(",")
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate the tick and house portfolio tables."""
    rng = random.Random(7)
    ticks, nodes = _generate_ticks(rng), _nodes(rng)
    return {
        "ticks": rng.sample(ticks, len(ticks)),
        "backup_ticks": _generate_backup_ticks(rng, ticks),
        "tick_corrections": _generate_corrections(rng, ticks),
        "portfolio_nodes": nodes,
        "positions": _positions(rng, nodes),
    }


def _generate_ticks(rng: random.Random) -> list[tuple]:
    """Generate ticks in sessions from 01:30 to 04:00, so that one session spans New York's DST gap."""
    base_prices = dict.fromkeys(SYMBOLS, 50.0)
    trades = []
    for day in range(36):
        session_start = dt.datetime(2025, 2, 26, 1, 30) + dt.timedelta(days=day)
        # One day has a burst of ticks at the same timestamp.
        minute_offsets = (
            [60] * 200 if day == 20 else sorted(rng.choices(range(0, 150, 5), k=40))
        )
        for offset in minute_offsets:
            symbol = rng.choices(SYMBOLS, WEIGHTS)[0]
            base_prices[symbol] *= math.exp(rng.gauss(0.001, 0.04))
            price = {"FLAT": 0.1, "ZERO": round(base_prices[symbol] - 52)}.get(
                symbol, round(base_prices[symbol], 3)
            )
            if symbol == "GAPPY" and 5 < day < 27:
                price = None
            elif symbol != "FLAT" and day < 30 and rng.random() < 0.02:
                price = rng.choice(EDGE_CASE_PRICES)
            ts = session_start + dt.timedelta(
                minutes=offset, microseconds=rng.choice([0, 0, 0, 1])
            )
            row = (
                ts if rng.random() > 0.01 else None,
                symbol if rng.random() > 0.01 else None,
                price,
            )
            for _ in range(rng.choice([1] * 20 + [2, 3])):
                delay = dt.timedelta(
                    days=rng.uniform(0, 20) if rng.random() < 0.05 else 0, seconds=1
                )
                trades.append((*row, rng.choice(["A", "A", "A", "", None]), ts + delay))
    trades.sort(key=lambda trade: trade[-1])
    return [(3 * index - 500, *trade) for index, trade in enumerate(trades)]


def _generate_backup_ticks(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    rows = []
    for _, ts, symbol, price, venue, received_at in rng.sample(ticks, 600):
        if symbol != "FLAT":
            delay = dt.timedelta(
                minutes=rng.choice([0, 3, 10, -10]), microseconds=rng.choice([0, 1, -1])
            )
            price = rng.choice([price, price, price, 49.5, None, math.nan])
            symbol = rng.choice([symbol] * 9 + ["ONLY-BACKUP"])
            rows += [(symbol, price, ts, received_at + delay, venue)] * rng.choice(
                [1, 1, 1, 2]
            )
    return rows


def _generate_corrections(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    target_ids = [tick[0] for tick in rng.sample(ticks, 25)] + [10**9]
    issue_times = [dt.datetime(2025, 5, day) for day in (1, 2)]
    rows = [
        (
            index,
            rng.choice(target_ids),
            rng.random() < 0.3,
            rng.choice([51.0, None, math.nan]),
            rng.choice(issue_times),
        )
        for index in range(60)
    ]
    return rows + rows[:5]


def _nodes(rng: random.Random) -> list[tuple]:
    parents = dict.fromkeys(range(30))
    parents |= {node: rng.randrange(node) for node in range(30, 80)}
    parents |= dict.fromkeys(range(80, 130), 1)
    parents |= {130: 2} | {node: node - 1 for node in range(131, 148)}
    # A self-loop, a three-node cycle with descendants, and an orphaned chain whose parent does not exist.
    parents |= {
        150: 150,
        151: 152,
        152: 153,
        153: 151,
        154: 153,
        155: 154,
        156: 999,
        157: 156,
    }
    names = [None, "", 'a "b", c\r\nd', " null ", "back\\slash}", "Ørn"]
    owners = [None, "", "desk"]
    return [
        (node, parent, rng.choice(names), rng.choice(owners))
        for node, parent in parents.items()
    ]


def _positions(rng: random.Random, nodes: list[tuple]) -> list[tuple]:
    node_ids = [rng.choice(nodes)[0] for _ in range(330)] + [3] * 150 + [998, 999]
    rows = []
    for index, node_id in enumerate(rng.sample(node_ids, len(node_ids))):
        inject_invalid = node_id % 17 == 5
        symbol = (
            rng.choice([None, "NONE", "HOT"])
            if inject_invalid
            else rng.choices(SYMBOLS, WEIGHTS)[0]
        )
        quantity = rng.choice(
            [None, math.nan, math.inf, 1.0]
            if inject_invalid
            else [1.0, 5.0, 12.5, 0.0, -5.0, -1.0, 1e12]
        )
        rows.append(
            (
                index,
                node_id,
                symbol,
                quantity,
                rng.choice([None, 2.675, 48.125, math.nan]),
            )
        )
    return rows
