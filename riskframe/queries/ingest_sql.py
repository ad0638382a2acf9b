"""DuckDB definitions of the queries in ``ingest``."""

from riskframe.queries.common_sql import (
    ADJUSTED_DELIVERIES,
    CLEAN_DELIVERIES,
    STORED_BARS,
)
from riskframe.queries.inputs import FETCH_END, FETCH_START, OVERLAP_DAYS

LATEST_DELIVERY_FILTER = """
QUALIFY row_number() OVER (
    PARTITION BY symbol, price_date ORDER BY fetched_at DESC, delivery_id DESC) = 1"""

WATCHLIST_FILTER = f"""
WHERE symbol IN (SELECT symbol FROM watchlist) AND length(symbol) BETWEEN 1 AND 10
  AND price_date >= DATE '{FETCH_START}' AND price_date < DATE '{FETCH_END}' {LATEST_DELIVERY_FILTER}"""

RAW_LINES = r"""
files AS (
    SELECT file_name, file_name[:-5] AS symbol, regexp_split_to_array(file_text, '\r?\n') AS lines,
           string_split(lines[1], ',') AS header,
           CASE WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
                WHEN length(file_name) NOT BETWEEN 5 AND 14 THEN 'bad_symbol'
                WHEN NOT list_has_all(header, ['Open', 'High', 'Low', 'Close', 'Volume'])
                    THEN 'bad_header'
                ELSE 'loaded' END AS status
    FROM raw_price_files
),
texts AS (
    SELECT file_name, symbol, header, line_no, string_split(line, ',') AS fields,
           [fields[list_position(header, label)]
            FOR label IN ['Open', 'High', 'Low', 'Close', 'Volume']] AS cells
    FROM (SELECT file_name, symbol, header,
                 unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM files WHERE status = 'loaded')
    WHERE line_no > 3 AND line <> ''
),
lines AS (
    SELECT file_name, symbol, line_no,
           if(regexp_matches(fields[1], '^\d{4}-\d\d-\d\d') AND fields[1] >= '0001',
              TRY_CAST(fields[1][:10] AS DATE), NULL) AS price_date,
           TRY_CAST(numbers[1] AS DECIMAL(12,4)) AS open_price,
           TRY_CAST(numbers[2] AS DECIMAL(12,4)) AS high_price,
           TRY_CAST(numbers[3] AS DECIMAL(12,4)) AS low_price,
           TRY_CAST(numbers[4] AS DECIMAL(12,4)) AS close_price,
           TRY_CAST(trunc(TRY_CAST(numbers[5] AS DECIMAL(38,18))) AS BIGINT) AS volume,
           CASE WHEN len(fields) <> len(header) THEN 'bad_shape'
                WHEN price_date IS NULL THEN 'bad_date'
                WHEN list_count([open_price, high_price, low_price, close_price, volume])
                     < len([c FOR c IN cells IF c NOT IN ('', 'NaN', 'nan', 'NA', 'N/A', 'null')])
                    THEN 'bad_number'
                ELSE 'accepted' END AS fate
    FROM (SELECT *, [if(regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), c, NULL)
                     FOR c IN cells] AS numbers
          FROM texts)
),
accepted AS (SELECT * FROM lines WHERE fate = 'accepted')"""


def upsert_cte(source: str, order_by: str) -> str:
    """Build the ``merged`` CTE, upserting ``source`` into the stored bars in ``order_by`` order."""
    return f"""
{STORED_BARS},
merged AS (
    SELECT symbol, price_date,
           last(open_price ORDER BY is_new, {order_by}) AS open_price,
           first(high_price ORDER BY is_new, {order_by}) AS high_price,
           first(low_price ORDER BY is_new, {order_by}) AS low_price,
           last(close_price ORDER BY is_new, {order_by}) AS close_price,
           first(volume ORDER BY is_new, {order_by}) AS volume,
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'matched'
                ELSE 'untouched' END AS outcome
    FROM (SELECT *, false AS is_new FROM stored
          UNION ALL BY NAME SELECT *, true AS is_new FROM {source})
    GROUP BY symbol, price_date
)"""


SELECT_UNIVERSE = f"SELECT * FROM price_feed {WATCHLIST_FILTER}"

ADJUST_OHLC = f"WITH {ADJUSTED_DELIVERIES} SELECT * FROM adjusted"

FETCH_PRICES_TO_RAW_FILES = f"""
WITH {ADJUSTED_DELIVERIES} SELECT * EXCLUDE (delivery_id, fetched_at) FROM adjusted {WATCHLIST_FILTER}"""

READ_RAW_PRICES = f"WITH {RAW_LINES} SELECT * EXCLUDE (file_name, fate) FROM accepted"

RAW_FILE_LOAD_REPORT = f"""
WITH {RAW_LINES}
SELECT file_name, status,
       count(*) FILTER (fate = 'accepted') AS accepted_lines,
       count(*) FILTER (fate = 'bad_shape') AS bad_shape_lines,
       count(*) FILTER (fate = 'bad_date') AS bad_date_lines,
       count(*) FILTER (fate = 'bad_number') AS bad_number_lines,
       accepted_lines - count(DISTINCT price_date) FILTER (fate = 'accepted') AS repeated_dates
FROM files LEFT JOIN lines USING (file_name) GROUP BY file_name, status"""

LOAD_RAW_PRICE_FILES = f"""
WITH {RAW_LINES}, {upsert_cte("accepted", "line_no")} SELECT * EXCLUDE (outcome) FROM merged"""

CATCH_UP_PRICES = f"""
WITH {CLEAN_DELIVERIES},
last_bars AS (
    SELECT symbol, max(price_date) AS last_date
    FROM daily_prices JOIN tickers ON tickers.id = ticker_id GROUP BY symbol
),
fetched AS (
    FROM clean LEFT JOIN last_bars USING (symbol)
    WHERE delivery_id IN (SELECT delivery_id FROM price_feed {WATCHLIST_FILTER})
      AND (last_date IS NULL OR price_date >= last_date - {OVERLAP_DAYS})
), {upsert_cte("fetched", "delivery_id")}
SELECT * EXCLUDE (outcome) FROM merged"""

CLEAN_FEED_BARS = f"WITH {CLEAN_DELIVERIES} SELECT * FROM clean"

UPSERT_FEED_PRICES = f"""
WITH {CLEAN_DELIVERIES}, {upsert_cte("clean", "fetched_at, delivery_id")} SELECT * FROM merged"""

FEED_MERGE_BY_DATE = f"""
WITH {CLEAN_DELIVERIES}, {upsert_cte("clean", "fetched_at, delivery_id")},
compared AS (
    SELECT price_date, outcome, merged.open_price IS DISTINCT FROM stored.open_price
                                OR merged.close_price IS DISTINCT FROM stored.close_price AS differs
    FROM merged LEFT JOIN stored USING (symbol, price_date) WHERE outcome <> 'untouched'
)
SELECT price_date, count(*) FILTER (outcome = 'inserted') AS appended,
       count(*) FILTER (outcome = 'matched' AND differs) AS corrected,
       count(*) FILTER (outcome = 'matched' AND NOT differs) AS unchanged
FROM compared GROUP BY price_date"""

RESTATE_PRICES_ALL_COLUMNS = f"""
WITH {CLEAN_DELIVERIES}, {STORED_BARS}, latest AS (SELECT * FROM clean {LATEST_DELIVERY_FILTER})
SELECT latest.* EXCLUDE (delivery_id, fetched_at), stored.close_price AS old_close_price,
       (latest.open_price IS DISTINCT FROM stored.open_price)::INT
       + (latest.high_price IS DISTINCT FROM stored.high_price)::INT
       + (latest.low_price IS DISTINCT FROM stored.low_price)::INT
       + (latest.close_price IS DISTINCT FROM stored.close_price)::INT
       + (latest.volume IS DISTINCT FROM stored.volume)::INT AS changed_measures
FROM latest JOIN stored USING (symbol, price_date) WHERE changed_measures > 0"""

BACK_ADJUST_PRICE_HISTORY = f"""
WITH {CLEAN_DELIVERIES}, {STORED_BARS}, latest AS (SELECT * FROM clean {LATEST_DELIVERY_FILTER}),
overlap AS (
    SELECT symbol, price_date AS later, latest.close_price::DOUBLE / stored.close_price AS ratio
    FROM latest JOIN stored USING (symbol, price_date)
    WHERE latest.close_price > 0 AND stored.close_price > 0
)
SELECT symbol, price_date, factor, COLUMNS('_price')::DOUBLE * factor
FROM (SELECT left_out.*, list_median(list(ratio ORDER BY later)[:5]) AS factor
      FROM (FROM stored ANTI JOIN latest USING (symbol, price_date)) left_out
      JOIN overlap USING (symbol) WHERE later > price_date GROUP BY ALL)"""

BAR_REVISION_HISTORY = f"""
WITH {CLEAN_DELIVERIES},
flagged AS (
    SELECT *, row_number() OVER bar = 1
              OR close_price IS DISTINCT FROM lag(close_price) OVER bar AS starts
    FROM clean WINDOW bar AS (PARTITION BY symbol, price_date ORDER BY fetched_at, delivery_id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts)
              OVER (PARTITION BY symbol, price_date ORDER BY fetched_at, delivery_id) AS version_no
    FROM flagged
)
SELECT symbol, price_date, version_no, close_price, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY symbol, price_date ORDER BY version_no) AS valid_to,
       count(*) AS deliveries
FROM numbered GROUP BY symbol, price_date, version_no, close_price
QUALIFY count(*) OVER (PARTITION BY symbol, price_date) > 1"""
