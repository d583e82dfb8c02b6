"""DuckDB reference SQL for the streaming jobs' final tables, as one batch over all input. Tests compare the results."""

from tickfolio.jobs.portfolios_sql import ROLLUP_CTES, BASE_CTES, to_money, strict_sum
from tickfolio.jobs.series_sql import (
    BAR_AGGREGATES,
    SYMBOL_WINDOW,
    POSITIVE_PRICE_TICKS,
    PRICED_TICKS,
    ROLLING_METRICS,
    SERIES,
    CUMULATIVE_WINDOW,
    SYMBOL_RISK,
    with_finite_prices,
    rolling_metrics,
    series,
    symbol_risk,
)

IS_LATE = "ts < max(ts) OVER (PARTITION BY symbol ORDER BY seq)"

FIRST_ARRIVALS = f"SELECT min(seq) AS seq, symbol, ts, price, venue FROM {with_finite_prices()} GROUP BY ALL"

LATEST_TICKS = f"""
    SELECT symbol, seq, ts, price, count(*) OVER (PARTITION BY symbol) AS tick_count
    FROM {SERIES} QUALIFY lead(seq) OVER ({SYMBOL_WINDOW}) IS NULL"""

PRICE_BARS = f"SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS bar_start, {BAR_AGGREGATES} FROM {PRICED_TICKS} GROUP BY ALL"

ACTIVITY_SESSIONS = f"""
    WITH marked AS (SELECT *, ts > lag(ts) OVER ({SYMBOL_WINDOW}) + INTERVAL 30 MINUTE AS starts FROM {SERIES})
    SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS tick_count
    FROM (SELECT *, count(*) FILTER (starts) OVER ({CUMULATIVE_WINDOW}) AS stretch FROM marked) GROUP BY symbol, stretch"""

LIVE_ROLLING_METRICS = f"""
    WITH marked AS (SELECT seq, symbol, ts, price, {IS_LATE} AS late FROM {SERIES}),
         on_time AS (SELECT * FROM marked WHERE NOT late)
    SELECT * EXCLUDE (price) FROM ({rolling_metrics("on_time")} UNION ALL BY NAME SELECT * FROM marked WHERE late)"""

DRAWDOWN_ALERTS = f"""
    WITH on_time AS (SELECT seq, symbol, ts, price FROM {POSITIVE_PRICE_TICKS} QUALIFY NOT {IS_LATE})
    SELECT *, price / peak - 1 AS drawdown FROM (SELECT *, max(price) OVER ({CUMULATIVE_WINDOW}) AS peak FROM on_time)
    WHERE drawdown < -1e-1 QUALIFY seq = min(seq) OVER (PARTITION BY symbol, peak)"""

CURRENT_SYMBOL_RISK = f"SELECT * EXCLUDE (last_ts) FROM ({SYMBOL_RISK})"

PORTFOLIO_VALUES = f"""{BASE_CTES}
    SELECT ancestor_id AS node_id, ({strict_sum("value")})::DOUBLE AS total_value, max(last_ts) AS as_of
    FROM links LEFT JOIN valued USING (node_id) GROUP BY ancestor_id"""

FEED_MATCH = f"""
    SELECT seq, symbol, ts, m.price AS main_price, b.price AS backup_price,
           epoch_us(b.received_at) - epoch_us(m.received_at) AS delay_us,
           abs(m.price - b.price) <= 1e-10 + 1e-7 * abs(b.price) AS agrees
    FROM {PRICED_TICKS} m JOIN {series("backup_ticks")} b USING (symbol, ts)
    WHERE b.price IS NOT NULL AND abs(delay_us) <= 600000000"""

RESTATED_ROLLING_METRICS = f"""
    WITH arrivals AS (SELECT *, date_trunc('month', received_at) AS own_load FROM {SERIES}),
    known AS (SELECT *, unnest((SELECT list(DISTINCT own_load) FROM arrivals)) AS after_load FROM arrivals),
    firsts AS (
        SELECT seq, CASE WHEN count(price) OVER recent = 20 THEN avg(price) OVER recent END AS first_ma
        FROM known WHERE own_load <= after_load
        WINDOW recent AS (PARTITION BY after_load, symbol ORDER BY ts, seq ROWS 19 PRECEDING)
        QUALIFY own_load = after_load)
    SELECT seq, symbol, ts, ret, ma, std, sharpe, first_ma FROM ({ROLLING_METRICS}) JOIN firsts USING (seq)"""

REFRESHED_ROLLUP = f"""{ROLLUP_CTES},
    overnight AS (SELECT * FROM ticks WHERE received_at < (SELECT max(ts)::DATE FROM ticks)),
    earlier AS (SELECT node_id, position_id, {to_money("quantity * last_price")} AS value
                FROM positions LEFT JOIN ({symbol_risk("overnight")}) USING (symbol)),
    previous AS (SELECT ancestor_id, {strict_sum("value")} AS was
                 FROM links LEFT JOIN earlier USING (node_id) GROUP BY ALL)
    SELECT node_id, was::DOUBLE AS previous_total, total_value, (total - was)::DOUBLE AS value_change,
           aggregate_volatility, rolled.max_drawdown
    FROM previous JOIN totals USING (ancestor_id) JOIN rolled ON ancestor_id = node_id"""
