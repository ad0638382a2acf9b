"""DuckDB definitions of the queries in ``market``."""

from riskframe.queries.common_sql import (
    POSITIONS,
    TICKER_RETURNS,
    risk_metrics_sql,
    with_symbols,
)

_MARKET_RETURNS = (
    "market AS (SELECT price_date, avg(r) AS market_return FROM returns GROUP BY ALL)"
)

TICKER_LOG_RETURNS = with_symbols(
    f"""
WITH {TICKER_RETURNS} SELECT ticker_id, price_date, previous_date, r AS log_return FROM returns"""
)

TICKER_RISK_SUMMARY = f"""
WITH {TICKER_RETURNS}
SELECT symbol, {risk_metrics_sql("r")}
FROM tickers LEFT JOIN returns ON ticker_id = id GROUP BY symbol"""

TICKER_MARKET_BETA = with_symbols(f"""
WITH {TICKER_RETURNS}, {_MARKET_RETURNS}
SELECT ticker_id, count(*) AS n_returns,
       if(min(m) < max(m), regr_slope(r, m), NULL) AS beta,
       if(min(m) < max(m), regr_intercept(r, m), NULL) AS alpha,
       if(min(m) < max(m) AND min(r) < max(r), corr(r, m) ** 2, NULL) AS r_squared
FROM returns JOIN market AS market(price_date, m) USING (price_date)
GROUP BY ticker_id HAVING count(*) >= 60""")

MARKET_STRESS_DAYS = f"""
WITH {TICKER_RETURNS}, {POSITIONS}, {_MARKET_RETURNS},
stress AS (
    SELECT *, row_number() OVER (ORDER BY market_return, price_date)::INT AS stress_rank
    FROM market QUALIFY stress_rank <= 10
)
SELECT portfolio_id, price_date, stress_rank, market_return,
       sum(weight::DOUBLE * r) AS portfolio_return, count(*) - count(r) AS missing_tickers
FROM (FROM positions, stress) LEFT JOIN returns USING (ticker_id, price_date) GROUP BY ALL"""

HELD_PAIR_CORRELATIONS = f"""
WITH {TICKER_RETURNS}, {POSITIONS},
pairs AS (
    SELECT a.ticker_id AS ticker_a, b.ticker_id AS ticker_b, count(*) AS n_portfolios
    FROM positions a JOIN positions b USING (portfolio_id)
    WHERE a.ticker_id < b.ticker_id GROUP BY ALL
)
SELECT pairs.*, count(*) AS n_dates, covar_samp(a.r, b.r) AS covariance,
       if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM pairs JOIN returns a ON a.ticker_id = ticker_a
JOIN returns b ON b.ticker_id = ticker_b AND b.price_date = a.price_date
GROUP BY ALL HAVING count(*) >= 60"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE
strong AS (SELECT ticker_a, ticker_b FROM ({HELD_PAIR_CORRELATIONS}) WHERE correlation >= 0.8),
links AS (FROM strong UNION ALL SELECT ticker_b, ticker_a FROM strong),
reachable(ticker_id, other) AS (
    SELECT ticker_id, ticker_id FROM portfolio_holdings
    UNION SELECT ticker_id, ticker_b FROM reachable JOIN links ON ticker_a = other
)
SELECT ticker_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL"""
