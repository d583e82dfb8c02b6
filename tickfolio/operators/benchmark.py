"""Symbol performance relative to a benchmark, such as an index fund."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    lag,
    try_divide,
)

from tickfolio.functions.columns import quoted_columns
from tickfolio.functions.returns import relative_change
from tickfolio.functions.times import trade_date
from tickfolio.operators.bars import daily_returns
from tickfolio.operators.rolling import with_return
from tickfolio.operators.ticks import filter_symbol, positive_ticks
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.series import Sample, Series, prefix_max


def with_benchmark_price(
    ticks: DataFrame, benchmark: str, sample: Sample | None = None
) -> DataFrame:
    """Return the priced series ticks of all other symbols, with the latest benchmark price at or before each.

    This as-of join uses a forward fill instead of a range join. Each day's ticks form one time series,
    sliced like any other, and each day starts from the benchmark's most recent prior close.
    """

    def with_timeline_columns(df: DataFrame) -> DataFrame:
        return df.select(
            "*", trade_date(), (col("symbol") != benchmark).alias("follows")
        )

    timeline = with_timeline_columns(ticks)
    quote = expr("if(follows, NULL, struct(ts, seq, price))")
    # An unpartitioned window is safe here because there is only one row per date.
    prior_days_window = Window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_closes = (
        timeline.groupBy("trade_date")
        .agg(F.max(quote).alias("closing"))
        .select(
            "trade_date",
            F.max("closing").over(prior_days_window)["price"].alias("opening"),
        )
    )
    timeline_sample = sample and sample.through(with_timeline_columns)
    series = Series(
        timeline,
        order=("ts", "follows", "seq"),
        keys=("trade_date",),
        sample=timeline_sample,
    )
    last_price = greatest(F.max(quote).over(series.so_far), "_quote")["price"]
    filled = series.own_rows(
        series.rows(_quote=prefix_max(quote)).withColumn("latest", last_price)
    ).filter("follows")
    return (
        Lookup(prior_closes, "trade_date")
        .join(filled)
        .select(
            *quoted_columns(ticks),
            coalesce("latest", "opening").alias("benchmark_price"),
        )
    )


def benchmark_relative_returns(ticks: DataFrame, benchmark: str) -> DataFrame:
    """Compute each positive tick's `ret` and `benchmark_ret`, the benchmark's return over the same interval."""
    ticks = positive_ticks(ticks.select("seq", "symbol", "ts", "price"))
    sample = Sample.of(ticks, lookback=1)
    non_benchmark_sample = sample.through(
        lambda df: df.filter(col("symbol") != benchmark)
    )
    series = Series(
        with_benchmark_price(ticks, benchmark, sample),
        lookback=1,
        sample=non_benchmark_sample,
    )
    benchmark_ret = relative_change(
        "benchmark_price", lag("benchmark_price").over(series.window)
    )
    returns = with_return(series.rows(), series).withColumn(
        "benchmark_ret", benchmark_ret
    )
    return series.own_rows(returns).select(
        "seq", "symbol", "ts", "ret", "benchmark_price", "benchmark_ret"
    )


def benchmark_beta(ticks: DataFrame, benchmark: str, min_days: int = 20) -> DataFrame:
    """Regress each symbol's daily returns on the benchmark's to get `beta`, `alpha` and `r_squared`.

    Returns are joined on both start and end date, so gaps in a symbol's data do not distort the fit.
    """
    market = daily_returns(filter_symbol(ticks, benchmark)).selectExpr(
        "trade_date", "previous_date", "ret AS market"
    )
    symbol_returns = daily_returns(ticks.filter(col("symbol") != benchmark))
    return (
        Lookup(market, "trade_date", "previous_date")
        .join(symbol_returns, "inner")
        .groupBy("symbol")
        .agg(
            count("*").alias("day_count"),
            avg("ret").alias("mean"),
            avg("market").alias("market_mean"),
            covar_pop("ret", "market").alias("covariance"),
            expr("if(min(ret) < max(ret), var_pop(ret), NULL) AS variance"),
            expr(
                "if(min(market) < max(market), var_pop(market), NULL) AS market_variance"
            ),
        )
        .filter(f"day_count >= {min_days} AND market_variance IS NOT NULL")
        .withColumn("beta", try_divide("covariance", "market_variance"))
        .selectExpr(
            "symbol",
            "day_count",
            "beta",
            "mean - beta * market_mean AS alpha",
            "try_divide(beta * covariance, variance) AS r_squared",
        )
    )
