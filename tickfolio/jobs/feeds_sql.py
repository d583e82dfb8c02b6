"""The feed jobs in DuckDB SQL. The tests compare the two."""

from tickfolio.jobs.series_sql import (
    RETURN_RISK_METRICS,
    SERIES,
    with_finite_prices,
    return_risk_metrics,
    series,
)

CLEAN_TICKS = f"SELECT * FROM {with_finite_prices()}"
FILTER_SYMBOL = f"{CLEAN_TICKS} WHERE symbol = 'QXBRD'"
DISTINCT_SYMBOLS = "SELECT DISTINCT symbol FROM ticks WHERE symbol IS NOT NULL"

SORT_TICKS = f"""
    SELECT row_number() OVER (ORDER BY symbol NULLS FIRST, ts NULLS FIRST, seq) AS row_no, seq, symbol, ts, price
    FROM {with_finite_prices()}"""

HEAD_PER_SYMBOL = f"""
    SELECT seq, symbol, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS row_no, ts, price
    FROM {with_finite_prices()} WHERE symbol IS NOT NULL QUALIFY row_no <= 2000"""

CONCAT_FEEDS = f"""
    SELECT 'main' AS feed, * FROM {with_finite_prices()}
    UNION ALL BY NAME SELECT 'backup' AS feed, * FROM {with_finite_prices("backup_ticks")}"""
CONCAT_TABLES = f"SELECT ts, symbol, price FROM ({CONCAT_FEEDS})"

TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
               count(*) - count(symbol) AS null_symbol_count
        FROM {table}"""
    for table in ("ticks", "backup_ticks", "positions")
)

SYMBOL_COVERAGE = f"""
    SELECT symbol, count(*) AS tick_count, count(*) - count(ts) AS missing_ts,
           count(*) - count(price) AS missing_prices, count(*) FILTER (price <= 0) AS nonpositive_prices,
           min(ts) AS first_ts, max(ts) AS last_ts, count(*) - count(DISTINCT (ts, price, venue)) AS repeat_count,
           count(*) FILTER (ts < newest) AS late_count, nullif(max(gap), 0) AS longest_gap_us
    FROM (SELECT *, max(ts) OVER (PARTITION BY symbol ORDER BY seq) AS newest,
                 epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY symbol ORDER BY ts)) AS gap
          FROM {with_finite_prices()} WHERE symbol IS NOT NULL)
    GROUP BY symbol"""

APPLY_TICK_CORRECTIONS = f"""
    WITH latest AS (
        SELECT * FROM tick_corrections
        QUALIFY row_number() OVER (PARTITION BY seq ORDER BY issued_at DESC, correction_id DESC) = 1
    ), merged AS (
        SELECT seq, ts, symbol, if(correction_id IS NULL, ticks.price, latest.price) AS price, correction_id
        FROM ticks LEFT JOIN latest USING (seq) WHERE cancelled IS NOT TRUE
    )
    SELECT * FROM {with_finite_prices("merged")}"""

MERGE_BACKUP_FEED = f"""
    WITH backup AS (
        SELECT symbol, ts, last(price ORDER BY received_at, price) AS spare
        FROM {series("backup_ticks")} WHERE price IS NOT NULL GROUP BY ALL
    )
    SELECT seq, symbol, ts, coalesce(price, spare) AS price,
           CASE WHEN seq IS NULL THEN 'inserted' WHEN price IS NULL AND spare IS NOT NULL THEN 'filled'
                ELSE 'main' END AS origin
    FROM {with_finite_prices()} FULL JOIN backup USING (symbol, ts)"""

RECONCILE_FEEDS = f"""
    WITH b AS (SELECT symbol, ts, max(price) AS backup_price FROM {series("backup_ticks")} GROUP BY ALL),
         m AS (SELECT symbol, ts, max(price) AS main_price FROM {SERIES}
               WHERE symbol IN (SELECT symbol FROM b) GROUP BY ALL)
    SELECT symbol, ts,
           CASE WHEN b.ts IS NULL THEN 'main_only' WHEN m.ts IS NULL THEN 'backup_only'
                WHEN (main_price IS NULL) != (backup_price IS NULL) THEN 'one_null'
                WHEN abs(main_price - backup_price) > 1e-10 + 1e-7 * abs(backup_price) THEN 'differs' END AS status,
           main_price, backup_price
    FROM m FULL JOIN b USING (symbol, ts) WHERE status IS NOT NULL"""

RECONCILE_RESULTS = f"""
    WITH corrected AS ({APPLY_TICK_CORRECTIONS}), earlier AS ({RETURN_RISK_METRICS}),
         later AS ({return_risk_metrics("corrected")}),
         cells AS (
            SELECT seq, unnest(['price', 'ret', 'ma', 'std', 'sharpe']) AS column_name, e.symbol, 'changed' AS status,
                   unnest([e.price, e.ret, e.ma, e.std, e.sharpe]) AS old_value,
                   unnest([l.price, l.ret, l.ma, l.std, l.sharpe]) AS new_value
            FROM earlier e JOIN later l USING (seq))
    SELECT * FROM cells
    WHERE (old_value IS NULL) != (new_value IS NULL) OR abs(old_value - new_value) > 1e-10 + 1e-7 * abs(new_value)
    UNION ALL SELECT seq, 'price', symbol, 'removed', price, NULL FROM earlier ANTI JOIN later USING (seq)"""
