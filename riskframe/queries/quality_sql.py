"""DuckDB definitions of the queries in ``quality``."""

from riskframe.queries.common_sql import STORED_BARS, with_symbols
from riskframe.schemas import CORE_TABLES

CREATE_AND_IMPORT_STORE = "\nUNION ALL".join(f"""
SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
FROM {table.name}""" for table in CORE_TABLES for column in table.columns)

FEED_CONSTRAINT_VIOLATIONS = f"""
WITH {STORED_BARS},
checked AS (
    SELECT delivery_id, symbol, price_date,
           coalesce(symbol, '') = '' AS missing_symbol,
           length(symbol) > 10 AS long_symbol,
           length(symbol) BETWEEN 1 AND 10
               AND symbol NOT IN (SELECT symbol FROM tickers) AS unknown_symbol,
           price_date IS NULL AS missing_date,
           len([p FOR p IN [open_price, high_price, low_price, close_price]
                IF NOT isnan(p) AND abs(p) >= 99999999.99995]) > 0 AS price_overflow,
           NOT isnan(volume) AND TRY_CAST(trunc(volume) AS BIGINT) IS NULL AS volume_overflow,
           symbol IS NOT NULL AND price_date IS NOT NULL AND (
               row_number() OVER (
                   PARTITION BY symbol, price_date ORDER BY fetched_at, delivery_id) > 1
               OR EXISTS (FROM stored s WHERE s.symbol = f.symbol AND s.price_date = f.price_date)
           ) AS repeated_key
    FROM (SELECT DISTINCT * FROM price_feed) f
)
SELECT delivery_id, violation, symbol, price_date
FROM checked UNPIVOT (holds FOR violation IN (missing_symbol, long_symbol, unknown_symbol,
                      missing_date, price_overflow, volume_overflow, repeated_key))
WHERE holds"""

STORED_PRICE_AUDIT = f"""
WITH {STORED_BARS},
checked AS (
    SELECT symbol, price_date,
           open_price + high_price + low_price + close_price IS NULL AS missing_price,
           open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
               AS non_positive_price,
           volume IS NULL OR volume < 0 AS bad_volume,
           high_price < low_price AS inverted_range,
           high_price >= low_price AND (open_price NOT BETWEEN low_price AND high_price
               OR close_price NOT BETWEEN low_price AND high_price) AS outside_range
    FROM stored
)
SELECT symbol, price_date, finding
FROM checked UNPIVOT (holds FOR finding IN (missing_price, non_positive_price, bad_volume,
                      inverted_range, outside_range))
WHERE holds"""

PRICE_GAP_REPORT = with_symbols("""
WITH good AS (
    SELECT ticker_id, price_date AS opens,
           lead(price_date) OVER (PARTITION BY ticker_id ORDER BY price_date) AS closes
    FROM daily_prices WHERE close_price > 0
)
SELECT ticker_id, min(price_date) AS gap_start, max(price_date) AS gap_end,
       count(*) AS missing_dates, count(id) AS unusable_bars
FROM good
JOIN (SELECT DISTINCT price_date FROM daily_prices) ON price_date > opens AND price_date < closes
LEFT JOIN daily_prices USING (ticker_id, price_date)
GROUP BY ticker_id, opens""")

COMPLETE_DATES = """
WITH dates AS (
    SELECT price_date, count(*) FILTER (close_price > 0) AS n_closes,
           (SELECT count(DISTINCT ticker_id) FROM daily_prices) - n_closes AS n_missing
    FROM daily_prices GROUP BY price_date
)
SELECT *, n_missing = 0 AS is_complete,
       n_missing + lag(n_missing, 1, 1) OVER (ORDER BY price_date) = 0 AS has_return
FROM dates"""

STAGE_ROW_COUNTS = """
SELECT * EXCLUDE (closes), greatest(closes - 1, 0) AS n_returns,
       greatest(closes - 5, 0) AS feature_rows, greatest(closes - 26, 0) AS samples
FROM (
    SELECT symbol,
        (SELECT count(DISTINCT delivery_id) FROM price_feed WHERE symbol = t.symbol) AS deliveries,
        (SELECT count(DISTINCT price_date) FROM price_feed WHERE symbol = t.symbol)
            AS delivered_dates,
        (SELECT count(*) FROM daily_prices WHERE ticker_id = t.id) AS stored_bars,
        (SELECT count(DISTINCT price_date) FROM price_feed f WHERE symbol = t.symbol
            AND NOT EXISTS (FROM daily_prices WHERE ticker_id = t.id AND price_date = f.price_date))
            AS unstored_dates,
        (SELECT count(*) FROM daily_prices WHERE ticker_id = t.id AND close_price > 0) AS closes,
        (SELECT count(*) FROM volatility_forecasts WHERE ticker_id = t.id) AS forecasts
    FROM tickers t
)"""
