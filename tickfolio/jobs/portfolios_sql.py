"""The portfolio jobs in DuckDB SQL. The tests compare the two."""

from tickfolio.jobs.series_sql import (
    DAILY_BARS,
    DAILY_RETURNS,
    SERIES,
    SYMBOL_RISK,
    SYMBOL_RISK_HISTORY,
)


def to_money(amount: str) -> str:
    """An amount as an exact decimal. `printf` rounds the binary value, which `round` does not."""
    return f"CASE WHEN isfinite({amount}) THEN printf('%.2f', {amount})::DECIMAL(38, 2) END"


def strict_sum(term: str, where: str = "position_id IS NOT NULL") -> str:
    """A sum that is 0 without terms and NULL if any term is."""
    return f"if(count(*) FILTER ({where} AND {term} IS NULL) = 0, coalesce(sum({term}) FILTER ({where}), 0), NULL)"


def rollup_ctes(valued: str, cases: str) -> str:
    """The tables `totals` and `flows`: each position beside every node above it, for each `case_key`."""
    return f"""
        reach AS (SELECT * FROM (SELECT *, unnest({cases}) AS case_key FROM links)
                  LEFT JOIN {valued} USING (case_key, node_id)),
        totals AS (
            SELECT case_key, ancestor_id, {strict_sum("value")} AS total, least(0, min(drawdown)) AS max_drawdown,
                   sum(value) FILTER (dist = 0) AS own, sum(value) FILTER (dist > 0) AS below
            FROM reach GROUP BY ALL),
        blocked AS (
            SELECT case_key, node_id, min(dist) AS blocked_at FROM links JOIN totals USING (ancestor_id)
            WHERE (total > 0 AND if(dist = 0, own, below) > 0) IS NOT TRUE GROUP BY ALL),
        flows AS (
            SELECT *, position_id IS NOT NULL AND coalesce(dist < blocked_at, true) AS counted
            FROM reach JOIN totals USING (case_key, ancestor_id) LEFT JOIN blocked USING (case_key, node_id)),
        rolled AS (
            SELECT case_key, ancestor_id AS node_id, total::DOUBLE AS total_value,
                   if(total > 0, {strict_sum("value * volatility", "counted")} / total, 0) AS aggregate_volatility,
                   max_drawdown
            FROM flows GROUP BY case_key, ancestor_id, total, max_drawdown)"""


BASE_CTES = f"""
    WITH RECURSIVE paths AS (
        SELECT node_id, node_id AS root_id, [node_id] AS path FROM portfolio_nodes WHERE parent_id IS NULL
        UNION ALL
        SELECT child.node_id, root_id, list_prepend(child.node_id, path)
        FROM portfolio_nodes child JOIN paths ON child.parent_id = paths.node_id),
    links AS (SELECT node_id, root_id, unnest(path) AS ancestor_id, unnest(range(len(path)))::INT AS dist FROM paths),
    valued AS (SELECT *, {to_money("quantity * last_price")} AS value
               FROM positions LEFT JOIN ({SYMBOL_RISK}) USING (symbol))"""
ROLLUP_CTES = (
    f"{BASE_CTES}, {rollup_ctes('(SELECT *, 0 AS case_key FROM valued)', '[0]')}"
)

POSITION_PRICE_JOIN = (
    f"{BASE_CTES} SELECT position_id, node_id, symbol, last_ts, last_price FROM valued"
)
MARKET_VALUE = f"{BASE_CTES} SELECT position_id, node_id, symbol, value::DOUBLE AS value FROM valued"
POSITION_METRICS = f"""{BASE_CTES}
    SELECT position_id, node_id, symbol, value::DOUBLE AS value, volatility, drawdown FROM valued"""

UNPRICED_POSITIONS = f"""{BASE_CTES}
    SELECT position_id, node_id, symbol,
           CASE WHEN symbol IS NULL THEN 'no_symbol' WHEN tick_count IS NULL THEN 'no_ticks'
                ELSE 'no_last_price' END AS cause
    FROM valued WHERE last_price IS NULL"""

VALUED_HOLDINGS = f"""{BASE_CTES}
    SELECT position_id, node_id, nullif(name, '') AS name, nullif(symbol, '') AS symbol,
           CASE WHEN isfinite(quantity) THEN quantity END AS quantity, value::DOUBLE AS value
    FROM valued LEFT JOIN portfolio_nodes USING (node_id)"""

PORTFOLIO_ANCESTORS = f"{BASE_CTES} SELECT node_id, ancestor_id, dist, ancestor_id = root_id AS is_root FROM links"

HIERARCHY_AUDIT = f"""{BASE_CTES},
    above AS (
        SELECT node_id, parent_id AS reached FROM portfolio_nodes
        UNION SELECT above.node_id, parent_id FROM above JOIN portfolio_nodes n ON reached = n.node_id),
    fates AS (
        SELECT above.node_id,
               CASE WHEN bool_or(reached IS NULL) THEN 'rooted' WHEN bool_or(n.node_id IS NULL) THEN 'orphaned'
                    WHEN bool_or(reached = above.node_id) THEN 'in_cycle' ELSE 'under_cycle' END AS status
        FROM above LEFT JOIN portfolio_nodes n ON reached = n.node_id GROUP BY ALL)
    SELECT node_id, coalesce(status, 'unknown') AS status, root_id, (len(path) - 1)::INT AS depth,
           coalesce(held, 0) AS position_count
    FROM fates LEFT JOIN paths USING (node_id)
    FULL JOIN (SELECT node_id, count(*) AS held FROM positions GROUP BY ALL) USING (node_id)"""

NODE_OWN_METRICS = f"""{BASE_CTES}
    SELECT node_id, count(position_id) AS position_count, ({strict_sum("value")})::DOUBLE AS total_value,
           if(total_value > 0, {strict_sum("value * volatility")} / total_value, 0) AS weighted_volatility,
           least(0, min(drawdown)) AS worst_drawdown
    FROM portfolio_nodes LEFT JOIN valued USING (node_id) GROUP BY node_id"""
TOTAL_VALUE = f"SELECT node_id, total_value FROM ({NODE_OWN_METRICS})"
WEIGHTED_VOLATILITY = f"SELECT node_id, weighted_volatility FROM ({NODE_OWN_METRICS})"
WORST_DRAWDOWN = f"SELECT node_id, worst_drawdown FROM ({NODE_OWN_METRICS})"

PORTFOLIO_ROLLUP = f"""{ROLLUP_CTES}
    SELECT node_id, parent_id, coalesce(name, 'Portfolio') AS name, total_value, aggregate_volatility, max_drawdown
    FROM rolled JOIN portfolio_nodes USING (node_id)"""

RISK_CONTRIBUTIONS = f"""{ROLLUP_CTES}
    SELECT position_id, root_id, counted, if(counted, value * volatility / total, 0) AS contribution
    FROM flows WHERE ancestor_id = root_id AND position_id IS NOT NULL"""

VALUATION_GAPS = f"""{BASE_CTES}
    SELECT ancestor_id AS node_id, count(*) AS position_count, count(*) - count(value) AS unvalued_count,
           count(DISTINCT symbol) FILTER (value IS NULL) AS unvalued_symbols,
           coalesce(sum(value), 0)::DOUBLE AS valued_total
    FROM links JOIN valued USING (node_id) GROUP BY ancestor_id HAVING unvalued_count > 0"""

WORST_HOLDING = f"""{BASE_CTES}
    SELECT ancestor_id AS node_id, position_id, symbol, drawdown, dist FROM links JOIN valued USING (node_id)
    WHERE drawdown < 0 QUALIFY row_number() OVER (PARTITION BY ancestor_id ORDER BY drawdown, position_id) = 1"""

LOOKTHROUGH_EXPOSURE = f"""{BASE_CTES}
    SELECT *, gross_value / nullif(sum(gross_value) OVER (PARTITION BY root_id), 0) AS gross_share,
           row_number() OVER (PARTITION BY root_id ORDER BY gross_value DESC, symbol) AS place
    FROM (SELECT root_id, symbol, count(*) AS position_count, sum(value)::DOUBLE AS net_value,
                 sum(abs(value))::DOUBLE AS gross_value
          FROM paths JOIN valued USING (node_id) WHERE value IS NOT NULL GROUP BY ALL)"""

SYMBOL_EXPOSURE = f"""{BASE_CTES}
    SELECT symbol, count(DISTINCT node_id) AS node_count, sum(greatest(value, 0))::DOUBLE AS long_value,
           sum(least(value, 0))::DOUBLE AS short_value, sum(value)::DOUBLE AS net_value, last_ts,
           ((SELECT max(ts)::DATE FROM {SERIES}) - last_ts::DATE)::INT AS stale_days
    FROM valued WHERE value IS NOT NULL GROUP BY symbol, last_ts"""

OWNER_GAINS = f"""{BASE_CTES},
    costed AS (SELECT *, {to_money("quantity * price")} AS cost, value + cost IS NOT NULL AS compared FROM valued)
    SELECT owner, count(DISTINCT root_id) AS root_count, count(*) FILTER (compared) AS compared_count,
           count(*) FILTER (NOT compared) AS skipped_count,
           coalesce(sum(value) FILTER (compared), 0)::DOUBLE AS market_value,
           coalesce(sum(cost) FILTER (compared), 0)::DOUBLE AS cost_value,
           coalesce(sum(value - cost), 0)::DOUBLE AS gain
    FROM paths LEFT JOIN costed USING (node_id) JOIN portfolio_nodes root ON root_id = root.node_id GROUP BY owner"""

MONTH_ENDS = f"(SELECT list(DISTINCT last_day(ts::DATE)) FROM {SERIES})"
PORTFOLIO_ROLLUP_AS_OF = f"""{BASE_CTES},
    monthly AS (
        SELECT case_key, node_id, position_id, {to_money("quantity * last_price")} AS value, volatility, drawdown
        FROM (SELECT *, unnest({MONTH_ENDS}) AS case_key FROM positions) held
        ASOF LEFT JOIN ({SYMBOL_RISK_HISTORY}) risk ON held.symbol = risk.symbol AND case_key >= trade_date),
    {rollup_ctes("monthly", MONTH_ENDS)}
    SELECT node_id, case_key AS month_end, total_value, aggregate_volatility, max_drawdown FROM rolled"""

PORTFOLIO_VALUE_HISTORY = f"""{BASE_CTES},
    bars AS ({DAILY_BARS}),
    held AS (SELECT root_id, position_id, symbol, quantity, unnest((SELECT list(DISTINCT trade_date) FROM bars)) AS day
             FROM paths LEFT JOIN positions USING (node_id)),
    marked AS (SELECT root_id, position_id, day, {to_money("quantity * close")} AS value
               FROM held ASOF LEFT JOIN bars ON held.symbol = bars.symbol AND day >= trade_date)
    SELECT root_id, day AS trade_date, ({strict_sum("value")})::DOUBLE AS total_value,
           coalesce(sum(value), 0)::DOUBLE AS valued_total, count(position_id) - count(value) AS unvalued_count
    FROM marked GROUP BY ALL"""

PORTFOLIO_SERIES_RISK = f"""
    SELECT root_id, count(*) AS day_count,
           if(count(ret) > 1 AND min(ret) = max(ret), 0, stddev_samp(ret)) AS volatility,
           avg(ret) / nullif(volatility, 0) AS sharpe, min(drawdown) AS max_drawdown
    FROM (SELECT *, total_value / nullif(lag(total_value) OVER days, 0) - 1 AS ret,
                 total_value / nullif(max(total_value) OVER days, 0) - 1 AS drawdown
          FROM ({PORTFOLIO_VALUE_HISTORY}) WHERE total_value IS NOT NULL
          WINDOW days AS (PARTITION BY root_id ORDER BY trade_date))
    GROUP BY root_id HAVING min(total_value) > 0"""

HISTORICAL_VALUE_AT_RISK = f"""{BASE_CTES},
    moves AS {DAILY_RETURNS},
    held AS (SELECT root_id, position_id, symbol, value,
                    unnest((SELECT list(DISTINCT trade_date) FROM moves)) AS trade_date
             FROM paths JOIN valued USING (node_id)),
    profits AS (
        SELECT root_id, ({strict_sum("value")})::DOUBLE AS total_value, sum(value * coalesce(ret, 0)) AS profit
        FROM held LEFT JOIN moves USING (symbol, trade_date) GROUP BY root_id, trade_date
        QUALIFY row_number() OVER (PARTITION BY root_id ORDER BY profit)
                <= ceil(count(*) OVER (PARTITION BY root_id) / 20))
    SELECT root_id, total_value, -max(profit) AS value_at_risk, -avg(profit) AS expected_shortfall
    FROM profits WHERE total_value IS NOT NULL GROUP BY ALL"""
