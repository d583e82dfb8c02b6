"""FIFO (first in, first out) lot matching for trades derived from portfolio versions.

Matching uses cumulative quantities instead of a queue of lots. A holding has a long and a short side, and a trade
that crosses zero closes one and opens the other. On each side, units are closed in the order they were opened, so a
running sum assigns each trade an interval of the cumulative quantity. The units between two adjacent interval
endpoints share one opening trade and at most one closing trade. Matching takes three sorts, each sliced like any
other series, so a portfolio may have any number of versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    struct,
    when,
)

from tickfolio.functions.numbers import finite_sql
from tickfolio.operators.asof import prices_as_of
from tickfolio.operators.versions import VERSION_ORDER, holding_changes
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize, materialize_with_metrics
from tickfolio.plans.series import PrefixAggregate, Series, prefix_max

_LOT_KEYS = ("file_name", "symbol", "side")
_MAX_TIMESTAMP = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"


def realized_gains(
    uploads: DataFrame, positions: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Compute gains with `match_lots`, treating each holding change as a trade priced as of its `received_at`.

    `uploads` lists the valid uploads, and `positions` holds their positions by `file_id`. Open lots are marked at
    the symbol's last price. `gain` is `quantity * (close_price - open_price)`, or NULL if no price was available
    at the time.
    """
    changes, metrics = materialize_with_metrics(
        holding_changes(uploads, positions), trades=count("*")
    )
    price_keys = changes.selectExpr(
        "symbol", f"explode(array(received_at, {_MAX_TIMESTAMP})) AS ts"
    )
    prices = Lookup(
        prices_as_of(price_keys, ticks).withColumnRenamed("ts", "received_at"),
        "symbol",
        "received_at",
    )
    last_prices = Lookup(
        prices.table.filter(f"received_at = {_MAX_TIMESTAMP}").drop("received_at"),
        "symbol",
    )
    return (
        last_prices.join(match_lots(prices.join(changes), metrics["trades"]))
        .withColumn(
            "close_price", F.expr("if(close_file_id IS NULL, price, close_price)")
        )
        .selectExpr(
            *(
                "file_name",
                "symbol",
                "open_file_id",
                "piece_no",
                "close_file_id",
                "quantity",
            ),
            *(
                "open_price",
                "close_price",
                f"{finite_sql('quantity * (close_price - open_price)')} AS gain",
            ),
        )
    )


def match_lots(trades: DataFrame, max_trades: float = float("inf")) -> DataFrame:
    """Match lots FIFO, returning one row per lot and closing trade, plus one for any quantity still open.

    A trade changes the holding of a `file_name` in a `symbol` from `old_quantity` to `new_quantity` at `price`, in
    the version identified by `received_at` and `file_id`. `piece_no` numbers a lot's rows from 1, with the open
    remainder last. `quantity` is exact to six decimals and negative for short lots. Holdings that are missing,
    infinite or beyond 1e26 are treated as 0. If an upper bound on the trade count is known, pass it as `max_trades`
    to avoid a scan.
    """
    series = Series(
        _quantity_intervals(trades, max_trades),
        ("distance", "opens"),
        1,
        _LOT_KEYS,
        max_trades,
    )
    # In descending endpoint order, the last opening and closing trades seen are those covering the current interval.
    trade = struct("distance", "file_id", "price")
    trade_exprs = {"lot": when(col("opens"), trade), "sale": when(~col("opens"), trade)}
    covering_trades = {
        name: greatest(F.max(expr).over(series.so_far), name)
        for name, expr in trade_exprs.items()
    }
    units = coalesce(lead("distance").over(series.window), lit(0)) - col("distance")
    matches = (
        series.rows(**{name: prefix_max(expr) for name, expr in trade_exprs.items()})
        .withColumns(
            {**covering_trades, "units": units, "reported": series.owns_next_row}
        )
        .filter("reported AND units > 0")
        .selectExpr(
            *_LOT_KEYS,
            *(
                "lot.file_id AS open_file_id",
                "sale.file_id AS close_file_id",
                "-distance AS place",
            ),
            *(
                "side * double(units) AS quantity",
                "lot.price AS open_price",
                "sale.price AS close_price",
            ),
        )
    )
    lots = Series(
        materialize(matches) if series.is_sliced else matches,
        ("place",),
        0,
        (*_LOT_KEYS, "open_file_id"),
        max_trades,
    )
    return (
        lots.own_rows(lots.numbered_rows())
        .withColumnRenamed("row_no", "piece_no")
        .drop("side", "place")
    )


def _quantity_intervals(trades: DataFrame, max_trades: float) -> DataFrame:
    """Return one row per trade and `side` it `opens` or closes, with its negated interval endpoint as `distance`."""
    old, new = (
        f"try_cast(side * {name}_quantity AS decimal(32, 6))" for name in ("old", "new")
    )
    trades_by_side = (
        trades.selectExpr("*", "explode(array(1, -1)) AS side")
        .selectExpr(
            *_LOT_KEYS,
            *VERSION_ORDER,
            "price",
            f"greatest({old}, 0) AS before",
            f"greatest({new}, 0) AS held",
        )
        .filter("before != held")
    )
    series = Series(trades_by_side, VERSION_ORDER, keys=_LOT_KEYS, longest=max_trades)
    opened_sum = F.sum(F.expr("greatest(held - before, 0)"))
    cumulative_opened = coalesce("earlier", lit(0)) + opened_sum.over(series.so_far)
    intervals = (
        series.rows(earlier=PrefixAggregate(opened_sum, F.sum))
        .withColumns({"opens": F.expr("held > before"), "opened": cumulative_opened})
        .selectExpr(
            *_LOT_KEYS,
            "file_id",
            "price",
            "opens",
            "if(opens, 0, held) - opened AS distance",
        )
    )
    return materialize(intervals) if series.is_sliced else intervals
