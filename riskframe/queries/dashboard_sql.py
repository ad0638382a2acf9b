"""DuckDB reference implementations of the queries in ``dashboard``."""

from riskframe.queries.common_sql import (
    PORTFOLIO_RETURNS,
    POSITIONS,
    STORED_BARS,
    with_symbols,
)
from riskframe.queries.ingest_sql import UPSERT_FEED_PRICES
from riskframe.queries.inputs import MATRIX_SYMBOLS

PANEL_ALLOCATION = with_symbols(f"""
WITH {POSITIONS}
SELECT *, weight / nullif(sum(weight) OVER (PARTITION BY portfolio_id), 0) AS weight_share
FROM positions""")

PANEL_PRICE_HISTORY = with_symbols("""
SELECT ticker_id, grain, date_trunc(grain, price_date)::DATE AS period_start,
       count(close_price) AS n_closes, avg(close_price) AS avg_close
FROM daily_prices, (VALUES ('day'), ('month'), ('year')) grains(grain) GROUP BY ALL""")

PANEL_RISK_METRICS = """
SELECT portfolio_id, day(calc_date)::INT AS day_of_month, count(*) AS n_runs,
       avg(var_95) AS avg_var_95, avg(var_99) AS avg_var_99, avg(sharpe_ratio) AS avg_sharpe_ratio
FROM risk_metrics GROUP BY ALL"""

RISK_HISTORY_BY_DATE = """
WITH last_runs AS (
    SELECT portfolio_id, calc_date, count(*) OVER runs AS n_runs, var_95, var_99, sharpe_ratio
    FROM risk_metrics WINDOW runs AS (PARTITION BY portfolio_id, calc_date)
    QUALIFY id = max(id) OVER runs
)
SELECT *, lag(calc_date) OVER dated AS previous_date,
       var_95 - lag(var_95) OVER dated AS var_95_change
FROM last_runs WINDOW dated AS (PARTITION BY portfolio_id ORDER BY calc_date)"""

PANEL_VOLATILITY = with_symbols("""
SELECT ticker_id, count(*) AS n_forecasts,
       sum(predicted_volatility)::DECIMAL(20,6) AS total_predicted
FROM volatility_forecasts GROUP BY ticker_id""")

PORTFOLIO_PRICE_VOLUME_MATRIX = f"""
WITH {PORTFOLIO_RETURNS}
SELECT portfolio_id, price_date, list(close_price::DOUBLE ORDER BY symbol) AS closes,
       list(volume::DOUBLE ORDER BY symbol) AS volumes, count(usable) = count(*) AS is_complete
FROM grid JOIN tickers ON id = ticker_id GROUP BY portfolio_id, price_date"""

_SYMBOL_PIVOT_COLUMNS = ", ".join(
    f"max(cell) FILTER (symbol = '{symbol}') AS {symbol}"
    for symbol in sorted(MATRIX_SYMBOLS)
)

NAMED_SYMBOL_MATRIX = f"""
WITH {STORED_BARS}
SELECT measure, price_date, {_SYMBOL_PIVOT_COLUMNS}
FROM (SELECT *, if(measure = 'close', close_price::DOUBLE, volume::DOUBLE) AS cell
      FROM stored, (VALUES ('close'), ('volume')) measures(measure))
GROUP BY measure, price_date"""

WIDE_SYMBOL_MATRICES = f"""
WITH {STORED_BARS}
SELECT symbol, price_date, dense_rank() OVER (ORDER BY symbol)::INT AS column_no,
       close_price::DOUBLE AS close_price, volume::DOUBLE AS volume
FROM (SELECT DISTINCT symbol FROM stored) CROSS JOIN (SELECT DISTINCT price_date FROM stored)
LEFT JOIN stored USING (symbol, price_date)"""

EXPORT_PRICE_HISTORY = f"""
WITH {STORED_BARS}
SELECT row_number() OVER (ORDER BY price_date, symbol) AS row_no, * FROM stored"""

UPDATE_PRICE_EXPORT = f"""
SELECT row_number() OVER (ORDER BY price_date, symbol) AS row_no, * EXCLUDE (outcome)
FROM ({UPSERT_FEED_PRICES})"""

EXPORT_RISK_METRICS = """
SELECT row_number() OVER (ORDER BY calc_date, id) AS row_no,
       * REPLACE (date_trunc('second', created_at) AS created_at)
FROM risk_metrics"""

EXPORT_FORECASTS = """
SELECT row_number() OVER (ORDER BY forecast_date, symbol, forecasts.id) AS row_no,
       symbol, forecast_date, predicted_volatility, horizon_days
FROM volatility_forecasts forecasts JOIN tickers ON tickers.id = ticker_id"""

EXPORT_HOLDINGS = with_symbols(
    "SELECT portfolio_id, ticker_id, weight FROM portfolio_holdings"
)


def _control_totals_sql(
    export_name: str, query: str, header: str, date_col: str, control_col: str
) -> str:
    empty_fields = " + ".join(
        f"count(*) - count({column})" for column in header.split(",")
    )
    return f"""
SELECT '{export_name}' AS export_name, '{header}' AS header, count(*) AS row_count,
       {empty_fields} AS empty_fields, min({date_col}) AS first_date, max({date_col}) AS last_date,
       sum({control_col})::DECIMAL(38,6) AS control_total
FROM ({query})"""


EXPORT_DASHBOARD_FILES = "\nUNION ALL".join(
    [
        _control_totals_sql(
            "prices",
            EXPORT_PRICE_HISTORY,
            "symbol,price_date,open_price,high_price,low_price,close_price,volume",
            "price_date",
            "close_price",
        ),
        _control_totals_sql(
            "risk_metrics",
            EXPORT_RISK_METRICS,
            "id,portfolio_id,calc_date,var_95,var_99,sharpe_ratio,created_at",
            "calc_date",
            "var_95",
        ),
        _control_totals_sql(
            "volatility_forecasts",
            EXPORT_FORECASTS,
            "symbol,forecast_date,predicted_volatility,horizon_days",
            "forecast_date",
            "predicted_volatility",
        ),
        _control_totals_sql(
            "portfolio_holdings",
            EXPORT_HOLDINGS,
            "portfolio_id,symbol,weight",
            "NULL::DATE",
            "weight",
        ),
    ]
)
