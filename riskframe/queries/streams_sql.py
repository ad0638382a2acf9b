"""DuckDB batch equivalents of the queries in ``streams``, computed over the full tables."""

from riskframe.queries.common_sql import (
    PORTFOLIO_RETURNS,
    TICKER_RETURNS,
    historical_var_sql,
    sharpe_sql,
)
from riskframe.queries.ingest_sql import RAW_LINES, UPSERT_FEED_PRICES, upsert_cte

STREAM_PRICE_UPSERT = f"SELECT * EXCLUDE (outcome) FROM ({UPSERT_FEED_PRICES})"

STREAM_RAW_FILE_INGEST = f"""
WITH {RAW_LINES}, {upsert_cte("accepted", "line_no")},
counted AS (
    SELECT files.symbol, count(*) FILTER (fate = 'accepted') AS accepted_lines,
           count(*) FILTER (fate <> 'accepted') AS rejected_lines
    FROM files LEFT JOIN lines USING (file_name) WHERE status = 'loaded' GROUP BY ALL
)
SELECT symbol, symbol NOT IN (SELECT symbol FROM tickers) AS is_new, accepted_lines, rejected_lines,
       count(*) FILTER (outcome = 'inserted') AS inserted_bars, count(outcome) AS stored_bars,
       max(price_date) AS last_date, last(close_price ORDER BY price_date) AS last_close
FROM counted LEFT JOIN merged USING (symbol) GROUP BY symbol, accepted_lines, rejected_lines"""

STREAM_TICKER_RISK = f"""
WITH {TICKER_RETURNS}
SELECT ticker_id, count(*) AS n_returns, max(price_date) AS last_date,
       if(count(*) >= 5, list_stddev_samp(list(r ORDER BY price_date)[-5:]), NULL) AS rolling_vol,
       avg(r) - 1.644853627 * stddev_samp(r) AS parametric_var_95, {sharpe_sql("r")} AS sharpe_ratio
FROM returns GROUP BY ticker_id"""

STREAM_PORTFOLIO_RISK = f"""
WITH {PORTFOLIO_RETURNS}
SELECT portfolio_id, count(*) AS n_returns, max(price_date) AS last_date,
       arg_max(p, price_date) AS last_return, {historical_var_sql("p")}
FROM portfolio_returns GROUP BY portfolio_id"""

STREAM_FORECAST_BREACHES = f"""
WITH {TICKER_RETURNS}
SELECT id AS forecast_id, f.ticker_id, forecast_date, price_date, predicted_volatility,
       abs(r) AS realised
FROM volatility_forecasts f ASOF LEFT JOIN returns
ON f.ticker_id = returns.ticker_id AND forecast_date <= price_date
WHERE horizon_days = 1 AND predicted_volatility > 0
  AND coalesce(abs(r), 0) > 3 * predicted_volatility"""

STREAM_FEED_FRESHNESS = """
SELECT timezone('UTC', date_trunc('hour', fetched_utc)) AS window_start, count(*) AS deliveries,
       count(DISTINCT symbol) AS symbols,
       count(*) FILTER (price_date + 1 < fetched_utc::DATE) AS late_bars,
       count(*) FILTER (close_price IS NULL OR isnan(close_price)) AS missing_closes,
       max(price_date) AS newest_date
FROM (SELECT DISTINCT *, timezone('UTC', fetched_at) AS fetched_utc FROM price_feed)
GROUP BY window_start"""
