"""Tests for the money, numeric tolerance and timestamp column functions."""

import datetime as dt
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from tests.support import column, table
from tickfolio.functions.money import ExactSumAggregator, max_abs_amount, market_value
from tickfolio.functions.numbers import differs, finite_or_null
from tickfolio.functions.times import as_instant, parse_timestamp


def evaluate(spark, expression, schema, rows):
    input_df = table(
        spark, f"seq long, {schema}", [(seq, *row) for seq, row in enumerate(rows)]
    )
    return column(input_df.select("seq", expression.alias("result")), "result")


def test_market_value_rounds_exact_binary_value_half_even(spark):
    rng = random.Random(1)
    amounts = [
        2.675,
        2.665,
        0.125,
        0.375,
        0.005,
        -0.005,
        1e-300,
        2.0**46 - 0.125,
        2.0**46 + 0.125,
        1e307,
    ]
    amounts += [
        (rng.randrange(-(10**digits), 10**digits) + 0.5) / 100
        for digits in range(1, 18)
        for _ in range(1500)
    ]
    values = evaluate(
        spark,
        market_value("price", "1"),
        "price double",
        [(amount,) for amount in amounts],
    )
    assert values[:3] == [2.67, 2.67, 0.12]
    assert values == [round(amount, 2) for amount in amounts]


def test_market_value_is_null_unless_product_is_finite(spark):
    rows = [(None, 1.0), (1.0, None), (1.0, math.nan), (0.0, math.inf), (1e200, 1e200)]
    assert (
        evaluate(
            spark,
            market_value("price", "quantity"),
            "price double, quantity double",
            rows,
        )
        == [None] * 5
    )


@pytest.mark.parametrize("top", [0, 1e15, 1e20, 1e35, 1e200, 1.7e308])
def test_sums_are_exact_for_any_magnitude_and_partitioning(spark, top):
    rng = random.Random(2)
    random_amounts = [rng.uniform(-1, 1) * top ** rng.random() for _ in range(40)]
    books = {
        "beyond a long": [6.9e13 + 0.01] * 2000 + [0.1, 0.2, -0.3, top, -top, None],
        "cancelling": [*random_amounts, 0.07, *(-amount for amount in random_amounts)],
        "borrowing": [top, -math.nextafter(top, 0)],
        "mixed": random_amounts,
    }
    df = table(
        spark,
        "book string, amount double",
        [(book, amount) for book in books for amount in books[book]],
    )
    exact = {
        book: sum(round(Fraction(amount or 0) * 100) for amount in books[book]) / 100
        for book in books
    }
    results = []
    for aggregator, num_partitions in (
        (ExactSumAggregator(max_abs_amount(df, "amount")), 1),
        (ExactSumAggregator(), 7),
    ):
        partial_sums = df.groupBy("book", F.hash("amount") % num_partitions).agg(
            aggregator.sum("amount").alias("lenient"),
            aggregator.sum("amount", strict=True).alias("strict"),
        )
        totals = aggregator.amount(aggregator.add("lenient")), aggregator.amount(
            aggregator.add("strict", strict=True)
        )
        results.append(
            sorted(map(tuple, partial_sums.groupBy("book").agg(*totals).collect()))
        )
    assert results[0] == results[1]
    for book, lenient, strict in results[0]:
        assert lenient == (
            exact[book]
            if abs(exact[book]) < 1e35
            else pytest.approx(exact[book], rel=1e-15)
        )
        assert strict == (None if None in books[book] else lenient)


def test_steady_sum_preserves_precision_with_large_terms(spark):
    terms = [
        (1, 0.1),
        (1, 0.2),
        (1, -0.3),
        (2, 1e300),
        (2, 1.0),
        (3, 1e300),
        (3, 0.000001),
        (3, -1e300),
    ]
    total = ExactSumAggregator().steady_sum("term", 6).alias("total")
    sums = table(spark, "seq long, term double", terms).groupBy("seq").agg(total)
    assert column(sums, "total") == [0.0, 1e300, 0.000001]


def test_finite_or_null(spark):
    rows = [(1.5,), (math.nan,), (math.inf,), (-math.inf,), (None,)]
    assert evaluate(spark, finite_or_null("x"), "x double", rows) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_differs(spark):
    matching = [
        (1.0, 1.00000005),
        (0.0, 1e-11),
        (None, None),
        (math.nan, math.nan),
        (math.inf, math.inf),
    ]
    differing = [
        (1.0, 1.000001),
        (None, 1.0),
        (1.0, None),
        (1.0, math.nan),
        (math.nan, 1.0),
        (1.0, math.inf),
    ]
    results = evaluate(
        spark, differs("a", "b"), "a double, b double", matching + differing
    )
    assert results == [False] * len(matching) + [True] * len(differing)


def test_parse_timestamp(spark):
    cases = {
        "2024-01-01 09:30:00": dt.datetime(2024, 1, 1, 9, 30),
        "2024-01-01 09:30:00+02:00": dt.datetime(2024, 1, 1, 7, 30),
        "2024-02-29T23:45:00.5-00:30": dt.datetime(2024, 3, 1, 0, 15, 0, 500000),
        "2024-01-01T09:30:00.123456999999Z": dt.datetime(2024, 1, 1, 9, 30, 0, 123456),
        "2025-03-09 02:30:00": dt.datetime(2025, 3, 9, 2, 30),
        "2025-03-09 08:00:00+05:30": dt.datetime(2025, 3, 9, 2, 30),
    }
    malformed = [
        "bad",
        "",
        "2025-02-29 10:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 10:00:60",
        "2025-01-01",
    ]
    malformed += [
        " 2025-01-01 10:00:00",
        "2025-01-01 10:00:00\n",
        "2025-1-1 10:00:00",
        "2025-01-01 10:00:00+25:00",
    ]
    cases |= dict.fromkeys([*malformed, None])
    assert evaluate(
        spark, parse_timestamp("text"), "text string", [(text,) for text in cases]
    ) == list(cases.values())


def test_parse_timestamp_with_pattern(spark):
    times = evaluate(
        spark,
        parse_timestamp("text", "dd/MM/yyyy HH:mm"),
        "text string",
        [("09/03/2025 02:30",), ("x",)],
    )
    assert times == [dt.datetime(2025, 3, 9, 2, 30), None]


def test_as_instant_interprets_timestamp_ntz_as_utc(spark):
    ts = dt.datetime(2025, 3, 9, 2, 30, 0, 1)
    micros = (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    assert evaluate(
        spark, unix_micros(as_instant("ts")), "ts timestamp_ntz", [(ts,)]
    ) == [micros]
