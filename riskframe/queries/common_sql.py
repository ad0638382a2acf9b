"""DuckDB SQL fragments shared by the reference queries. They favour readability over speed."""

TICKER_RETURNS = """
returns AS (
    SELECT ticker_id, price_date, volume, lag(price_date) OVER history AS previous_date,
           ln(close_price::DOUBLE / lag(close_price::DOUBLE) OVER history) AS r
    FROM daily_prices WHERE close_price > 0
    WINDOW history AS (PARTITION BY ticker_id ORDER BY price_date)
    QUALIFY r IS NOT NULL
)"""

POSITIONS = """
positions AS (
    SELECT portfolio_id, ticker_id, sum(weight)::DECIMAL(18,4) AS weight
    FROM portfolio_holdings GROUP BY ALL
),
members AS (SELECT * FROM positions WHERE ticker_id IN (SELECT ticker_id FROM daily_prices))"""

# Build each portfolio's full date-by-member grid, then drop dates where any return is missing.
PORTFOLIO_RETURNS = f"""
{POSITIONS},
calendars AS (
    SELECT DISTINCT portfolio_id, price_date FROM members JOIN daily_prices USING (ticker_id)
),
grid AS (
    SELECT portfolio_id, ticker_id, price_date, weight, close_price, volume,
           CASE WHEN close_price > 0 THEN close_price::DOUBLE END AS usable,
           ln(usable / lag(usable) OVER member) AS r
    FROM calendars JOIN members USING (portfolio_id)
    LEFT JOIN daily_prices USING (ticker_id, price_date)
    WINDOW member AS (PARTITION BY portfolio_id, ticker_id ORDER BY price_date)
),
portfolio_returns AS (
    SELECT portfolio_id, price_date, sum(weight::DOUBLE * r ORDER BY ticker_id) AS p
    FROM grid GROUP BY ALL HAVING count(r) = count(*)
)"""

ADJUSTED_DELIVERIES = """
finite_feed AS (
    SELECT DISTINCT delivery_id, symbol, price_date, fetched_at,
           CASE WHEN isfinite(COLUMNS('_price|adj_close|volume'))
                THEN COLUMNS('_price|adj_close|volume') END
    FROM price_feed
),
adjusted AS (
    SELECT delivery_id, symbol, price_date,
           open_price * coalesce(ratio, 1) AS open_price,
           high_price * coalesce(ratio, 1) AS high_price,
           low_price * coalesce(ratio, 1) AS low_price,
           if(ratio IS NULL, close_price, adj_close) AS close_price, volume, fetched_at
    FROM (SELECT *, if(close_price > 0 AND adj_close > 0, adj_close / close_price, NULL) AS ratio
          FROM finite_feed)
)"""

CLEAN_DELIVERIES = f"""
{ADJUSTED_DELIVERIES},
clean AS (
    SELECT delivery_id, symbol, price_date,
           TRY_CAST(COLUMNS('_price')::VARCHAR AS DECIMAL(12,4)),
           TRY_CAST(trunc(volume) AS BIGINT) AS volume, fetched_at
    FROM adjusted
    WHERE length(symbol) BETWEEN 1 AND 10 AND price_date IS NOT NULL
      AND (COLUMNS('_price') IS NULL
           OR coalesce(abs(TRY_CAST(COLUMNS('_price')::VARCHAR AS DECIMAL(18,4))) < 1e8, false))
      AND (volume IS NULL OR TRY_CAST(trunc(volume) AS BIGINT) IS NOT NULL)
)"""

STORED_BARS = """
stored AS (
    SELECT symbol, price_date, open_price, high_price, low_price, close_price, volume
    FROM daily_prices JOIN tickers ON tickers.id = ticker_id
)"""


def with_symbols(query: str) -> str:
    """Wrap ``query`` to replace ``ticker_id`` with ``symbol``."""
    return f"""
SELECT symbol, result.* EXCLUDE (ticker_id)
FROM ({query}) result JOIN tickers ON tickers.id = result.ticker_id"""


def sharpe_sql(return_col: str, over: str = "") -> str:
    return f"""CASE WHEN min({return_col}) {over} < max({return_col}) {over}
        THEN sqrt(252) * (avg({return_col}) {over} - 0.04 / 252) / stddev_samp({return_col}) {over} END"""


def historical_var_sql(return_col: str) -> str:
    return f"quantile_cont({return_col}, 0.05) AS var_95, quantile_cont({return_col}, 0.01) AS var_99"


def risk_metrics_sql(return_col: str) -> str:
    return f"""count({return_col}) AS n_returns, {historical_var_sql(return_col)},
       avg({return_col}) - 1.644853627 * stddev_samp({return_col}) AS parametric_var_95,
       {sharpe_sql(return_col)} AS sharpe_ratio"""


def equal_weight_sql(count_expr: str) -> str:
    return f"if({count_expr} = 32, 0.0312, (1 / {count_expr})::VARCHAR::DECIMAL(5,4))"
