"""DuckDB reference SQL for the time series jobs, using plain per-symbol windows. Tests compare it with the jobs."""

SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY ts, seq"
CUMULATIVE_WINDOW = f"{SYMBOL_WINDOW} ROWS UNBOUNDED PRECEDING"
RETURN = f"price / nullif(lag(price) OVER ({SYMBOL_WINDOW}), 0) - 1"
ZERO_FILLED_RETURN_EXPR = f"CASE WHEN lag(price) OVER ({SYMBOL_WINDOW}) = 0 AND price != 0 THEN NULL ELSE coalesce({RETURN}, 0) END"


def with_finite_prices(table: str = "ticks") -> str:
    """Build a subquery that replaces NaN and infinite prices with NULL."""
    return f"(SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM {table})"


def series(table: str = "ticks") -> str:
    """Build a subquery for the ticks with a non-NULL symbol and timestamp."""
    return f"(SELECT * FROM {with_finite_prices(table)} WHERE symbol IS NOT NULL AND ts IS NOT NULL)"


def with_return(table: str) -> str:
    """Build a subquery that adds each tick's simple return as `ret`."""
    return f"(SELECT *, {RETURN} AS ret FROM {table})"


def mean(column: str, window_size: int = 20) -> str:
    """Build a rolling mean expression that is NULL unless the trailing window is full."""
    frame = f"OVER ({SYMBOL_WINDOW} ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count({column}) {frame} = {window_size} THEN avg({column}) {frame} END"


def rolling_stddev(column: str, window_size: int = 20, kind: str = "samp") -> str:
    """Build a rolling standard deviation expression: NULL unless the window is full, exactly 0 if it is constant."""
    frame = f"OVER ({SYMBOL_WINDOW} ROWS {window_size - 1} PRECEDING)"
    return f"""CASE WHEN count({column}) {frame} < {window_size} THEN NULL
                    WHEN min({column}) {frame} = max({column}) {frame} THEN 0
                    ELSE stddev_{kind}({column}) {frame} END"""


def sharpe(window_size: int = 20) -> str:
    """Build a rolling Sharpe ratio expression: the mean of `ret` divided by its standard deviation."""
    return (
        f"{mean('ret', window_size)} / nullif({rolling_stddev('ret', window_size)}, 0)"
    )


def rolling_metrics(table: str) -> str:
    """Build a query that adds rolling price metrics, retaining ticks with a NULL symbol or timestamp."""
    return f"""
        SELECT *, {mean("price")} AS ma, {rolling_stddev("price")} AS std, {sharpe()} AS sharpe
        FROM {with_return(series(table))}
        UNION ALL BY NAME SELECT * FROM {with_finite_prices(table)} WHERE symbol IS NULL OR ts IS NULL"""


def return_risk_metrics(table: str) -> str:
    """Build a query that adds return-based risk metrics to the ticks with a symbol and timestamp."""
    return f"""
        SELECT *, ret / nullif(std, 0) AS sharpe
        FROM (SELECT *, {mean("price")} AS ma, {rolling_stddev("ret")} AS std FROM {with_return(series(table))})"""


def with_risk_metrics(table: str) -> str:
    """Build a subquery that adds the zero-filled return, volatility, running peak and drawdown to series ticks."""
    return f"""(
        SELECT *, {rolling_stddev("ret", kind="pop")} AS volatility, price / nullif(peak, 0) - 1 AS drawdown
        FROM (SELECT *, {ZERO_FILLED_RETURN_EXPR} AS ret, max(price) OVER ({CUMULATIVE_WINDOW}) AS peak FROM {series(table)}))"""


def symbol_risk(table: str) -> str:
    """Build a query that aggregates risk metrics to one row per symbol."""
    return f"""
        SELECT symbol, count(*) AS tick_count, max(ts) AS last_ts, last(price ORDER BY ts, seq) AS last_price,
               last(volatility ORDER BY ts, seq) AS volatility, min(drawdown) AS drawdown
        FROM {with_risk_metrics(table)} GROUP BY symbol"""


SERIES = series()
PRICED_TICKS = f"(SELECT * FROM {SERIES} WHERE price IS NOT NULL)"
POSITIVE_PRICE_TICKS = f"(SELECT * FROM {SERIES} WHERE price > 0)"
RETURNS = with_return(SERIES)
TICK_RISK = with_risk_metrics("ticks")
DAILY_RETURNS = f"""(
    SELECT symbol, trade_date, lag(trade_date) OVER days AS previous_date, close / lag(close) OVER days - 1 AS ret
    FROM (SELECT symbol, ts::DATE AS trade_date, last(price ORDER BY ts, seq) AS close FROM {POSITIVE_PRICE_TICKS} GROUP BY ALL)
    WINDOW days AS (PARTITION BY symbol ORDER BY trade_date) QUALIFY previous_date IS NOT NULL)"""

ROLLING_METRICS = f"SELECT * EXCLUDE (received_at) FROM ({rolling_metrics('ticks')})"
RETURN_RISK_METRICS = (
    f"SELECT * EXCLUDE (received_at) FROM ({return_risk_metrics('ticks')})"
)
ROLLING_VOLATILITY = f"SELECT seq, symbol, ts, ret, volatility FROM {TICK_RISK}"

FORWARD_FILLED_METRICS = f"""
    WITH filled AS (SELECT seq, symbol, ts, last_value(price IGNORE NULLS) OVER ({CUMULATIVE_WINDOW}) AS price FROM {SERIES})
    SELECT seq, symbol, price AS filled_price, ret, {mean("ret")} AS ret_mean, {rolling_stddev("ret")} AS ret_std,
           {sharpe()} AS sharpe
    FROM {with_return("filled")}"""

MULTI_WINDOW_METRICS = " UNION ALL ".join(
    f"""SELECT seq, {n} AS window_len, symbol, {mean("price", n)} AS ma, {rolling_stddev("price", n)} AS price_std,
               {mean("ret", n)} AS ret_mean, {rolling_stddev("ret", n)} AS ret_std
        FROM {RETURNS}"""
    for n in (5, 50, 200)
)

SIMPLE_RETURN = f"SELECT seq, symbol, ts, ret FROM {RETURNS}"
ZERO_FILLED_RETURN = f"SELECT seq, symbol, ts, ret FROM {TICK_RISK}"
MOVING_AVERAGE = f"SELECT seq, symbol, ts, {mean('price')} AS ma FROM {SERIES}"
ROLLING_PRICE_STD = (
    f"SELECT seq, symbol, ts, {rolling_stddev('price')} AS price_std FROM {SERIES}"
)
ROLLING_RETURN_MEAN = (
    f"SELECT seq, symbol, ts, {mean('ret')} AS ret_mean FROM {RETURNS}"
)
ROLLING_RETURN_STD = (
    f"SELECT seq, symbol, ts, {rolling_stddev('ret')} AS ret_std FROM {RETURNS}"
)
ROLLING_SHARPE = f"SELECT seq, symbol, ts, {sharpe()} AS sharpe FROM {RETURNS}"
POINT_SHARPE = f"SELECT seq, symbol, ts, sharpe FROM ({RETURN_RISK_METRICS})"

PRICE_VS_MA = f"""
    SELECT row_number() OVER ({SYMBOL_WINDOW}) AS row_no, seq, ts, price, {mean("price")} AS ma
    FROM {SERIES} WHERE symbol = 'QXBRD'"""
PRICE_SERIES = f"SELECT row_no, ts, seq, price FROM ({PRICE_VS_MA})"

DRAWDOWN_SERIES = f"SELECT seq, symbol, ts, price, peak, drawdown FROM {TICK_RISK}"
RUNNING_PEAK = f"SELECT seq, symbol, ts, peak FROM {TICK_RISK}"

DRAWDOWN_EPISODES = f"""
    WITH marked AS (
        SELECT *, price < max(price) OVER ({CUMULATIVE_WINDOW}) AS under, lead(ts) OVER ({SYMBOL_WINDOW}) AS next_ts FROM {POSITIVE_PRICE_TICKS}
    ), runs AS (SELECT *, count_if(NOT under) OVER ({CUMULATIVE_WINDOW}) AS run FROM marked)
    SELECT symbol, first(seq ORDER BY ts, seq) AS peak_seq, min(ts) AS peak_ts, max(price) AS peak_price,
           first(ts ORDER BY price, ts) AS trough_ts, min(price) / max(price) - 1 AS depth,
           count(*) - 1 AS tick_count, last(next_ts ORDER BY ts, seq) AS recovered_ts
    FROM runs GROUP BY symbol, run HAVING count(*) > 1"""

SYMBOL_RISK = symbol_risk("ticks")
LATEST_PRICE = f"SELECT symbol, last_ts, last_price FROM ({SYMBOL_RISK})"
LATEST_VOLATILITY = f"SELECT symbol, volatility FROM ({SYMBOL_RISK})"
MAX_DRAWDOWN = f"SELECT symbol, drawdown FROM ({SYMBOL_RISK})"

SYMBOL_RISK_HISTORY = f"""
    SELECT symbol, ts::DATE AS trade_date, price AS last_price, volatility, min(drawdown) OVER ({CUMULATIVE_WINDOW}) AS drawdown
    FROM {TICK_RISK} QUALIFY lead(ts::DATE) OVER ({SYMBOL_WINDOW}) IS DISTINCT FROM ts::DATE"""

BAR_AGGREGATES = """first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, seq) AS close, count(*) AS tick_count"""
DAILY_BARS = f"SELECT symbol, ts::DATE AS trade_date, {BAR_AGGREGATES} FROM {PRICED_TICKS} GROUP BY ALL"

DAILY_ROLLING_METRICS = f"""
    WITH closes AS (SELECT symbol, trade_date AS ts, 0 AS seq, close AS price FROM ({DAILY_BARS}))
    SELECT symbol, ts AS trade_date, price AS close, ret, {mean("price", 5)} AS ma,
           {rolling_stddev("price", 5)} AS std, {sharpe(5)} AS sharpe
    FROM {with_return("closes")}"""

MA_CROSSOVERS = f"""
    SELECT seq, symbol, ts, price, ma,
           CASE WHEN price - ma > 1e-6 THEN 'up' WHEN ma - price > 1e-6 THEN 'down' END AS direction
    FROM (SELECT *, {mean("price")} AS ma FROM {SERIES})
    WHERE direction IS NOT NULL QUALIFY direction != lag(direction) OVER ({SYMBOL_WINDOW})"""

MA_STRATEGY_BACKTEST = f"""
    WITH sides AS (SELECT *, coalesce(price - {mean("price")} > 1e-6, false) AS held FROM {POSITIVE_PRICE_TICKS}),
    earnings AS (SELECT *, lag(held) OVER ({SYMBOL_WINDOW}) AS was_held,
                        was_held::INT * ln(price / lag(price) OVER ({SYMBOL_WINDOW})) AS earned FROM sides),
    equities AS (SELECT *, exp(coalesce(sum(earned) OVER ({CUMULATIVE_WINDOW}), 0)) AS equity FROM earnings)
    SELECT symbol, count(*) AS tick_count, count(*) FILTER (held AND was_held IS NOT TRUE) AS entry_count,
           coalesce(sum(earned), 0) AS log_return,
           ln(last(price ORDER BY ts, seq) / first(price ORDER BY ts, seq)) AS hold_log_return,
           if(min(earned) < max(earned), avg(earned) / stddev_samp(earned), NULL) AS sharpe,
           min(equity / peak - 1) AS max_drawdown
    FROM (SELECT *, max(equity) OVER ({CUMULATIVE_WINDOW}) AS peak FROM equities) GROUP BY symbol"""

RETURN_OUTLIERS = f"""
    SELECT seq, symbol, ts, price, ret, sharpe AS score, lead(ret) OVER ({SYMBOL_WINDOW}) AS next_ret
    FROM ({RETURN_RISK_METRICS}) QUALIFY abs(sharpe) > 3"""

DAILY_SHARPE_LEADERS = f"""
    SELECT trade_date, row_number() OVER (PARTITION BY trade_date ORDER BY round(sharpe, 6) DESC, symbol)::INT AS place,
           symbol, sharpe
    FROM (SELECT symbol, ts::DATE AS trade_date, last(sharpe ORDER BY ts, seq) AS sharpe
          FROM ({ROLLING_SHARPE}) GROUP BY ALL)
    WHERE sharpe IS NOT NULL QUALIFY place <= 10"""

BENCHMARK_RELATIVE_RETURNS = f"""
    WITH quotes AS (
        SELECT ts AS quoted, last(price ORDER BY seq) AS benchmark_price
        FROM {POSITIVE_PRICE_TICKS} WHERE symbol = 'QXBRD' GROUP BY ts
    )
    SELECT seq, symbol, ts, {RETURN} AS ret, benchmark_price,
           benchmark_price / lag(benchmark_price) OVER ({SYMBOL_WINDOW}) - 1 AS benchmark_ret
    FROM {POSITIVE_PRICE_TICKS} ASOF LEFT JOIN quotes ON ts >= quoted WHERE symbol != 'QXBRD'"""

BENCHMARK_BETA = f"""
    WITH days AS {DAILY_RETURNS}
    SELECT s.symbol, count(*) AS day_count, regr_slope(s.ret, m.ret) AS beta, regr_intercept(s.ret, m.ret) AS alpha,
           CASE WHEN min(s.ret) < max(s.ret) THEN corr(s.ret, m.ret) ^ 2 END AS r_squared
    FROM days s JOIN days m USING (trade_date, previous_date)
    WHERE m.symbol = 'QXBRD' AND s.symbol != 'QXBRD'
    GROUP BY s.symbol HAVING count(*) >= 20 AND min(m.ret) < max(m.ret)"""
