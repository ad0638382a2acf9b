"""DuckDB definitions of the queries in ``forecasts``."""

from riskframe.queries.common_sql import (
    PORTFOLIO_RETURNS,
    POSITIONS,
    TICKER_RETURNS,
    sharpe_sql,
    with_symbols,
)

_DEDUPLICATED_FORECASTS = """
kept AS (
    SELECT ticker_id, forecast_date, predicted_volatility FROM volatility_forecasts
    WHERE horizon_days = 1 AND predicted_volatility IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY ticker_id, forecast_date)
),
newest AS (
    SELECT *, predicted_volatility - lag(predicted_volatility)
              OVER (PARTITION BY ticker_id ORDER BY forecast_date) AS prediction_change
    FROM kept QUALIFY forecast_date = max(forecast_date) OVER (PARTITION BY ticker_id)
)"""

FORECAST_ACCURACY = with_symbols(f"""
WITH {_DEDUPLICATED_FORECASTS}, {TICKER_RETURNS}
SELECT ticker_id, count(miss) AS n_scored, count(*) - count(miss) AS n_pending,
       avg(miss) AS bias, avg(abs(miss)) AS mae, avg(miss * miss) AS mse
FROM (SELECT kept.ticker_id, predicted_volatility::DOUBLE - abs(r) AS miss
      FROM kept ASOF LEFT JOIN returns
      ON kept.ticker_id = returns.ticker_id AND forecast_date <= price_date)
GROUP BY ticker_id""")

FORECAST_COLLAPSE_CHECK = f"""
WITH {_DEDUPLICATED_FORECASTS}
SELECT forecast_date, sum(n)::BIGINT AS n_tickers, count(*) AS distinct_values,
       first(prediction ORDER BY n DESC, prediction) AS common_value, max(n) AS common_count,
       max(prediction) - min(prediction) AS spread, max(n) >= 2 AND max(n) > sum(n) / 2 AS collapsed
FROM (SELECT forecast_date, predicted_volatility AS prediction, count(*) AS n
      FROM kept GROUP BY ALL)
GROUP BY forecast_date"""

LATEST_FORECAST_RANKING = with_symbols(
    f"""
WITH {_DEDUPLICATED_FORECASTS}
SELECT *, rank() OVER (ORDER BY predicted_volatility DESC) AS volatility_rank FROM newest"""
)

PORTFOLIO_FORECAST_EXPOSURE = f"""
WITH {_DEDUPLICATED_FORECASTS}, {POSITIONS}
SELECT portfolio_id, sum(abs(weight))::DECIMAL(18,4) AS gross_weight,
       sum(if(product IS NULL, 0, abs(weight)))::DECIMAL(18,4) AS covered_weight,
       sum(product)::DECIMAL(28,10) AS weighted_volatility,
       first(ticker_id ORDER BY product DESC, ticker_id) FILTER (product IS NOT NULL)
           AS top_ticker_id
FROM (SELECT *, abs(weight)::DECIMAL(28,4) * predicted_volatility AS product
      FROM positions LEFT JOIN newest USING (ticker_id))
GROUP BY portfolio_id"""

FORECAST_SCALED_VAR = f"""
WITH {_DEDUPLICATED_FORECASTS}, {PORTFOLIO_RETURNS},
scaled AS (
    SELECT portfolio_id, price_date, weight, r, predicted_volatility::DOUBLE AS forecast,
           avg(abs(r)) OVER (PARTITION BY portfolio_id, ticker_id) AS usual
    FROM grid JOIN portfolio_returns USING (portfolio_id, price_date)
    LEFT JOIN newest USING (ticker_id)
),
scenarios AS (
    SELECT portfolio_id, count(*) FILTER (forecast > 0 AND usual > 0) AS scaled_members,
           sum(weight::DOUBLE * if(forecast > 0 AND usual > 0, forecast / usual, 1) * r) AS outcome
    FROM scaled GROUP BY portfolio_id, price_date
)
SELECT portfolio_id, count(*) AS n_returns, scaled_members,
       quantile_cont(outcome, 0.05) AS scaled_var_95, quantile_cont(outcome, 0.01) AS scaled_var_99
FROM scenarios GROUP BY ALL"""

FORECAST_STRATEGY_BACKTEST = f"""
WITH {POSITIONS},
days AS (
    SELECT *, price_date = min(price_date) OVER (PARTITION BY yearweek(price_date)) AS opens
    FROM (SELECT DISTINCT price_date FROM daily_prices)
),
signals AS (
    SELECT ticker_id, forecast_date AS price_date, arg_max(predicted_volatility, id) AS signal
    FROM volatility_forecasts WHERE horizon_days = 1 AND predicted_volatility > 0 GROUP BY ALL
),
quotes AS (
    SELECT ticker_id, price_date, opens, close_price::DOUBLE AS price, signal::DOUBLE AS signal
    FROM (FROM days, (SELECT DISTINCT ticker_id FROM positions))
    ASOF JOIN (FROM daily_prices WHERE close_price > 0) USING (ticker_id, price_date)
    ASOF JOIN signals USING (ticker_id, price_date)
),
purchases AS (
    SELECT portfolio_id, strategy, ticker_id, price_date AS bought_on, price AS paid,
           score / sum(score) OVER (PARTITION BY portfolio_id, strategy, price_date) AS share
    FROM (SELECT *, if(strategy = 'equal', 1, 1 / signal) AS score
          FROM positions JOIN quotes USING (ticker_id),
               (VALUES ('equal'), ('inverse_forecast')) strategies(strategy)
          WHERE opens)
),
held AS (
    SELECT portfolio_id, strategy, ticker_id, price_date, bought_on, share,
           share * (price / paid) AS worth
    FROM (SELECT days.price_date, max(trade.price_date) AS bought_on FROM days
          JOIN days trade ON trade.opens AND trade.price_date < days.price_date GROUP BY ALL)
    JOIN purchases USING (bought_on) JOIN quotes USING (ticker_id, price_date)
),
daily AS (
    SELECT *, ln(value / coalesce(lag(value) OVER week, invested)) AS p
    FROM (SELECT portfolio_id, strategy, price_date, bought_on,
                 sum(worth ORDER BY ticker_id) AS value, sum(share ORDER BY ticker_id) AS invested
          FROM held GROUP BY ALL)
    WINDOW week AS (PARTITION BY portfolio_id, strategy, bought_on ORDER BY price_date)
),
traded AS (
    SELECT portfolio_id, strategy, min(bought_on) AS start_date,
           sum(abs(share - coalesce(drifted, 0))) AS turnover
    FROM purchases LEFT JOIN (
        SELECT portfolio_id, strategy, ticker_id, price_date AS bought_on, worth / value AS drifted
        FROM held JOIN daily USING (portfolio_id, strategy, price_date)
    ) USING (portfolio_id, strategy, ticker_id, bought_on) GROUP BY ALL
)
SELECT portfolio_id, strategy, start_date, count(*) AS n_returns, exp(sum(p)) AS final_value,
       quantile_cont(p, 0.05) AS var_95, {sharpe_sql("p")} AS sharpe_ratio, turnover
FROM daily JOIN traded USING (portfolio_id, strategy)
GROUP BY portfolio_id, strategy, start_date, turnover"""
