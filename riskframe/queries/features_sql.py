"""DuckDB definitions of the queries in ``features``."""

from riskframe.queries.common_sql import PORTFOLIO_RETURNS, TICKER_RETURNS, with_symbols


def feature_rows(
    returns_table: str, keys: str = "ticker_id", score_order: str = ""
) -> str:
    """Build the CTEs that compute ``features`` for each series in ``returns_table``."""
    return f"""
rolled AS (
    SELECT {keys}, price_date, r AS log_return, stddev_samp(r) OVER recent AS rolling_vol,
           CASE WHEN volume >= 0 THEN ln(volume::DOUBLE + 1) END AS log_volume
    FROM {returns_table} WINDOW recent AS (PARTITION BY {keys} ORDER BY price_date ROWS 4 PRECEDING)
    QUALIFY count(*) OVER recent = 5
),
features AS (
    SELECT *, CASE WHEN min(log_volume) OVER scope < max(log_volume) OVER scope THEN
                  (log_volume - avg(log_volume) OVER scope) / stddev_samp(log_volume) OVER scope
              END AS volume_z
    FROM rolled WINDOW scope AS (PARTITION BY {keys} {score_order})
)"""


FEATURES = f"{TICKER_RETURNS}, {feature_rows('returns')}"

_FEATURE_VECTOR = "[log_return, rolling_vol, volume_z]"
_TICKER_WINDOW = "PARTITION BY ticker_id ORDER BY price_date"

_SAMPLES = f"""
{FEATURES},
samples AS (
    SELECT ticker_id, price_date,
           list({_FEATURE_VECTOR}) OVER ({_TICKER_WINDOW} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS x,
           abs(lead(log_return) OVER ({_TICKER_WINDOW})) AS y
    FROM features QUALIFY len(x) = 20 AND y IS NOT NULL
)"""

VOLATILITY_FEATURES = with_symbols(f"WITH {FEATURES} SELECT * FROM features")

PORTFOLIO_ALIGNED_FEATURES = f"""
WITH {PORTFOLIO_RETURNS},
aligned AS (FROM grid JOIN portfolio_returns USING (portfolio_id, price_date)),
{feature_rows("aligned", "portfolio_id, ticker_id")}
SELECT portfolio_id, ticker_id, count(*) OVER member AS feature_rows,
       price_date + 1 AS forecast_date, log_return, rolling_vol, volume_z
FROM features WINDOW member AS (PARTITION BY portfolio_id, ticker_id)
QUALIFY price_date = max(price_date) OVER member"""

PREPARE_TRAINING_SEQUENCES = with_symbols(f"WITH {_SAMPLES} SELECT * FROM samples")

CHRONOLOGICAL_SPLITS = with_symbols(f"""
WITH {_SAMPLES}
SELECT ticker_id, price_date, sample_no,
       CASE WHEN sample_no <= n_fit * 85 // 100 THEN 'train'
            WHEN sample_no <= n_fit THEN 'validation' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER ({_TICKER_WINDOW}) AS sample_no,
             count(*) OVER (PARTITION BY ticker_id) * 85 // 100 AS n_fit
      FROM samples WHERE list_count(flatten(x)) = 60)""")

NEXT_DAY_SAMPLES = with_symbols(f"""
WITH {TICKER_RETURNS}, {feature_rows("returns", score_order="ORDER BY price_date")}
SELECT ticker_id, price_date, lead(price_date) OVER ({_TICKER_WINDOW}) AS target_date,
       list({_FEATURE_VECTOR}) OVER ({_TICKER_WINDOW} ROWS 19 PRECEDING) AS x,
       abs(lead(log_return) OVER ({_TICKER_WINDOW})) AS y
FROM features QUALIFY list_count(flatten(x)) = 60 AND y IS NOT NULL""")

LATEST_FEATURE_WINDOWS = with_symbols(f"""
WITH {FEATURES}
SELECT ticker_id, list(price_date ORDER BY price_date)[-20] AS first_date,
       max(price_date) AS last_date, last_date + 1 AS forecast_date,
       list({_FEATURE_VECTOR} ORDER BY price_date)[-20:] AS x
FROM features GROUP BY ticker_id HAVING count(*) >= 20""")
