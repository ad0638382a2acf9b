"""DuckDB definitions of the queries in ``holdings``."""

from riskframe.queries.common_sql import (
    PORTFOLIO_RETURNS,
    POSITIONS,
    equal_weight_sql,
    sharpe_sql,
)

HOLDINGS_VALIDATION = """
SELECT portfolio_id, sum(n_rows)::BIGINT AS holding_rows, count(*) AS n_tickers,
       count(*) FILTER (n_rows > 1) AS repeated_tickers,
       count(*) FILTER (NOT priced) AS unpriced_tickers,
       count(*) FILTER (weight < 0) AS short_tickers,
       sum(weight)::DECIMAL(18,4) AS total_weight,
       coalesce(sum(weight) FILTER (priced), 0)::DECIMAL(18,4) AS priced_weight
FROM (SELECT portfolio_id, count(*) AS n_rows, sum(weight) AS weight,
             ticker_id IN (SELECT ticker_id FROM daily_prices) AS priced
      FROM portfolio_holdings GROUP BY portfolio_id, ticker_id)
GROUP BY portfolio_id"""

ALIGN_WEIGHTS = f"WITH {POSITIONS} SELECT * FROM members"

SET_EQUAL_WEIGHTS = f"""
SELECT id AS ticker_id, symbol, {equal_weight_sql("n")} AS weight, 1 / n AS exact_weight
FROM (SELECT *, count(*) OVER () AS n FROM tickers)"""

REBALANCE_PORTFOLIOS_EQUALLY = f"""
SELECT portfolio_id, ticker_id, {equal_weight_sql("n")} AS weight, old_weight
FROM (SELECT portfolio_id, ticker_id, sum(weight)::DECIMAL(18,4) AS old_weight,
             count(*) OVER (PARTITION BY portfolio_id) AS n
      FROM portfolio_holdings GROUP BY portfolio_id, ticker_id)"""

NET_REPEATED_HOLDINGS = """
WITH netted AS (
    SELECT portfolio_id, ticker_id, TRY_CAST(sum(weight) AS DECIMAL(5,4)) AS weight
    FROM portfolio_holdings GROUP BY ALL HAVING count(*) > 1 AND abs(sum(weight)) < 10
)
SELECT portfolio_id, ticker_id, weight, id AS kept_id
FROM portfolio_holdings ANTI JOIN netted USING (portfolio_id, ticker_id)
UNION ALL SELECT *, NULL FROM netted"""

EQUAL_VERSUS_STORED_WEIGHTS = f"""
WITH {PORTFOLIO_RETURNS}, reset AS ({REBALANCE_PORTFOLIOS_EQUALLY}),
both_returns AS (
    SELECT portfolio_id, p, sum(reset.weight::DOUBLE * r ORDER BY ticker_id) AS e
    FROM portfolio_returns JOIN grid USING (portfolio_id, price_date)
    JOIN reset USING (portfolio_id, ticker_id) GROUP BY portfolio_id, price_date, p
),
turnover AS (
    SELECT portfolio_id, sum(abs(weight - old_weight))::DECIMAL(18,4) AS weight_moved
    FROM reset GROUP BY ALL
)
SELECT portfolio_id, count(p) AS n_returns, weight_moved,
       quantile_cont(p, 0.05) AS stored_var_95, quantile_cont(e, 0.05) AS equal_var_95,
       {sharpe_sql("p")} AS stored_sharpe, {sharpe_sql("e")} AS equal_sharpe
FROM turnover LEFT JOIN both_returns USING (portfolio_id) GROUP BY portfolio_id, weight_moved"""
