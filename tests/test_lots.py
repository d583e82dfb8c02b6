"""Tests for FIFO lot matching against a queue-based reference, and for as-of price lookups."""

import datetime as dt
import json
import math
import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from tests.awkward_data import write_tables
from tests.brute_force import parse_document, collect_positions
from tests.support import START, DataSet, assert_same_table, minute, table
from tickfolio.jobs import files
from tickfolio.operators.asof import prices_as_of


def make_portfolio_json(**quantities):
    return json.dumps(
        {
            "positions": [
                {"symbol": symbol, "quantity": n} for symbol, n in quantities.items()
            ]
        }
    )


def reference_gains(dataset):
    quotes = defaultdict(list)
    for symbol, *quote in dataset.rows(
        "SELECT symbol, ts, price FROM ticks WHERE isfinite(price) ORDER BY ts, seq"
    ):
        quotes[symbol].append(quote)

    def get_price_as_of(symbol, as_of):
        return next(
            (price for ts, price in reversed(quotes[symbol]) if ts and ts <= as_of),
            None,
        )

    queues = defaultdict(lambda: defaultdict(deque))
    rows = []

    def consume_lot(name, symbol, lot, units, file_id, price):
        lot["left"], lot["pieces"] = lot["left"] - units, lot["pieces"] + 1
        gain = (
            None
            if None in (price, lot["price"])
            else float(units) * (price - lot["price"])
        )
        rows.append(
            (
                name,
                symbol,
                lot["file_id"],
                lot["pieces"],
                file_id,
                float(units),
                lot["price"],
                price,
                gain,
            )
        )

    for file_id, name, received_at, body in dataset.rows(
        "SELECT * FROM portfolio_files ORDER BY received_at, file_id"
    ):
        holdings = defaultdict(Decimal)
        document = parse_document(body)
        for *_, symbol, quantity in collect_positions(document):
            holdings[symbol] += Decimal(repr(quantity))
        for symbol in {*holdings, *queues[name]} if document is not None else ():
            lots = queues[name][symbol]
            trade_qty = round(holdings[symbol], 6) - sum(lot["left"] for lot in lots)
            while lots and lots[0]["left"] * trade_qty < 0:
                units = min(lots[0]["left"], -trade_qty, key=abs)
                consume_lot(
                    name,
                    symbol,
                    lots[0],
                    units,
                    file_id,
                    get_price_as_of(symbol, received_at),
                )
                trade_qty += units
                if not lots[0]["left"]:
                    lots.popleft()
            if trade_qty:
                lots.append(
                    {
                        "file_id": file_id,
                        "price": get_price_as_of(symbol, received_at),
                        "left": trade_qty,
                        "pieces": 0,
                    }
                )
    for name, symbol, lot in (
        (n, s, lot)
        for n, by_symbol in queues.items()
        for s, lots in by_symbol.items()
        for lot in lots
    ):
        consume_lot(
            name,
            symbol,
            lot,
            lot["left"],
            None,
            get_price_as_of(symbol, dt.datetime.max),
        )
    return rows


def test_realized_gains_when_position_flips_from_long_to_short(spark, tmp_path):
    bodies = [
        make_portfolio_json(A=10),
        make_portfolio_json(A=15),
        make_portfolio_json(A=3),
        "damaged on purpose",
        make_portfolio_json(A=-2),
        make_portfolio_json(A=-2),
        make_portfolio_json(A=-0.5, B=1),
    ]
    uploads = [(n, "desk", minute(n), body) for n, body in enumerate(bodies)]
    ticks = [(n, minute(n), "A", 100.0 + n, None, START) for n in range(9)]
    expected = [
        ("desk", "A", 0, 1, 2, 10, 100, 102, 20),
        ("desk", "A", 1, 1, 2, 2, 101, 102, 2),
        ("desk", "A", 1, 2, 4, 3, 101, 104, 9),
        ("desk", "A", 4, 1, 6, -1.5, 104, 106, -3),
        ("desk", "A", 4, 2, None, -0.5, 104, 108, -2),
        ("desk", "B", 6, 1, None, 1, None, None, None),
    ]
    folder = write_tables(tmp_path, portfolio_files=uploads, ticks=ticks)
    assert_same_table(files.realized_gains(spark, folder), expected)


def test_lots_match_fifo_reference_with_many_portfolio_versions(
    either_spark, sample, tmp_path
):
    rng = random.Random(1)
    quantities = [0, 0.1, 0.3, 1, 2, 3, 5, 40, 1e12, -0.000001, -1, -2, -7]
    bodies = [
        make_portfolio_json(
            QXBRD=rng.choice(quantities), **({"SLOW": 500 - n} if n % 150 else {})
        )
        for n in range(400)
    ]
    uploads = [
        (-n, "busy", minute(n // 3 * 700), body) for n, body in enumerate(bodies, 1)
    ]
    tables = {
        name: sample.rows(f"SELECT * FROM {name}")
        for name in ("ticks", "portfolio_files")
    }
    dataset = DataSet(
        write_tables(
            tmp_path,
            ticks=tables["ticks"],
            portfolio_files=tables["portfolio_files"] + uploads,
        )
    )
    assert_same_table(
        files.realized_gains(either_spark, dataset.folder), reference_gains(dataset)
    )


@pytest.mark.parametrize(
    "bodies",
    [
        [],
        [
            make_portfolio_json(A=0),
            "{}",
            make_portfolio_json(A="1e999"),
            make_portfolio_json(A=1e30),
        ],
    ],
)
def test_empty_and_out_of_range_holdings_produce_no_lots(spark, tmp_path, bodies):
    uploads = [(n, "desk", minute(n), body) for n, body in enumerate(bodies)]
    assert files.realized_gains(
        spark, write_tables(tmp_path, portfolio_files=uploads, ticks=[])
    ).isEmpty()


def test_prices_as_of_returns_latest_finite_price_at_or_before_timestamp(either_spark):
    quotes = [
        (5, minute(1), 1.0),
        (3, minute(1), 2.0),
        (1, minute(2), math.nan),
        (2, minute(9), 4.0),
        (9, None, 8.0),
    ]
    ticks = table(
        either_spark, "seq long, ts timestamp_ntz, price double", quotes
    ).selectExpr("*", "'A' AS symbol")
    expected = [
        ("A", minute(n), price)
        for n, price in {0: None, 1: 1.0, 3: 1.0, 9000: 4.0}.items()
    ]
    expected.append(("a", minute(5), None))
    requests_df = table(
        either_spark, "symbol string, ts timestamp_ntz, price double", expected * 2
    )
    assert_same_table(prices_as_of(requests_df, ticks), expected)
