"""As-of join for point-in-time price lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, lit

from tickfolio.functions.times import trade_date
from tickfolio.operators.feeds import concat_tables
from tickfolio.operators.ticks import priced_ticks
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize_with_metrics
from tickfolio.plans.series import Series, prefix_max


def prices_as_of(queries: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the latest finite `price` at or before `ts` for each distinct (`symbol`, `ts`) in `queries`.

    Instead of a range join, queries and ticks are unioned into one sliced timeline per symbol and the price is
    forward-filled. For days with no queries, only the last tick is shuffled. If the set of queried days is too
    large to broadcast, all ticks are shuffled.
    """
    queries = queries.select("symbol", "ts").distinct()
    ticks = priced_ticks(ticks.select("symbol", "ts", "seq", "price")).select(
        "*", trade_date()
    )
    query_dates = queries.select("symbol", trade_date(), lit(True).alias("asked"))
    date_lookup = Lookup(query_dates.distinct(), "symbol", "trade_date")
    if date_lookup.is_small:
        grouped_ticks = date_lookup.join(ticks).groupBy(
            "symbol", "trade_date", expr("if(asked, ts, NULL)")
        )
        ticks = grouped_ticks.agg(expr("max(struct(ts, seq, price)) AS last")).select(
            "symbol", "last.*"
        )
    timeline = concat_tables(ticks.drop("trade_date"), queries).selectExpr(
        "*", "price IS NULL AS asks"
    )
    timeline, metrics = materialize_with_metrics(timeline, length=count("*"))
    series = Series(timeline, order=("ts", "asks", "seq"), longest=metrics["length"])
    quote = expr("if(asks, NULL, struct(ts, seq, price))")
    latest = greatest(F.max(quote).over(series.so_far), "_quote")["price"]
    return (
        series.rows(_quote=prefix_max(quote))
        .withColumn("price", latest)
        .filter("asks")
        .select("symbol", "ts", "price")
    )
