"""DuckDB definitions of the queries in ``risk``."""

from riskframe.queries.common_sql import (
    PORTFOLIO_RETURNS,
    POSITIONS,
    TICKER_RETURNS,
    equal_weight_sql,
    historical_var_sql,
    risk_metrics_sql,
    sharpe_sql,
)
from riskframe.queries.holdings_sql import REBALANCE_PORTFOLIOS_EQUALLY
from riskframe.queries.ingest_sql import UPSERT_FEED_PRICES
from riskframe.queries.inputs import RUN_DATE

_ALL_PORTFOLIOS = "(SELECT DISTINCT portfolio_id FROM positions)"


def _outcome_probability_sql(group_expr: str) -> str:
    """Build SQL for the empirical probability of a day's breach outcome given ``group_expr``."""
    partition_clause = f"PARTITION BY portfolio_id, confidence_pct, {group_expr}"
    return f"count(*) OVER ({partition_clause}, breach) / count(*) OVER ({partition_clause})"


def _rounded_var_sql(prices_relation: str, holdings_relation: str) -> str:
    """Build SQL for rounded VaR per portfolio and confidence level from the given relations."""
    return f"""
SELECT portfolio_id, unnest([95, 99]) AS confidence_pct, n_returns,
       unnest([var_95, var_99])::DECIMAL(18,6) AS figure
FROM (WITH daily_prices AS (FROM {prices_relation}), portfolio_holdings AS (FROM {holdings_relation})
      FROM ({RISK_SUMMARY}))"""


PORTFOLIO_DAILY_RETURNS = f"""
WITH {PORTFOLIO_RETURNS}
SELECT portfolio_id, price_date, p AS portfolio_return FROM portfolio_returns"""

PORTFOLIO_DATE_ALIGNMENT = f"""
WITH {PORTFOLIO_RETURNS},
dates AS (
    SELECT portfolio_id, price_date, count(*) AS n, count(usable) = count(*) AS complete
    FROM grid GROUP BY ALL
)
SELECT portfolio_id, coalesce(max(n), 0) AS n_members, count(price_date) AS calendar_dates,
       count(*) FILTER (complete) AS complete_dates, count(p) AS return_dates,
       min(price_date) FILTER (p IS NOT NULL) AS first_return_date,
       max(price_date) FILTER (p IS NOT NULL) AS last_return_date
FROM {_ALL_PORTFOLIOS} LEFT JOIN dates USING (portfolio_id)
LEFT JOIN portfolio_returns USING (portfolio_id, price_date) GROUP BY portfolio_id"""

RISK_SUMMARY = f"""
WITH {PORTFOLIO_RETURNS}
SELECT portfolio_id, {risk_metrics_sql("p")}
FROM {_ALL_PORTFOLIOS} LEFT JOIN portfolio_returns USING (portfolio_id) GROUP BY portfolio_id"""

RISK_SUMMARY_UNALIGNED = f"""
WITH {POSITIONS}, {TICKER_RETURNS},
sums AS (
    SELECT portfolio_id, sum(weight::DOUBLE * r ORDER BY ticker_id) AS p
    FROM positions JOIN returns USING (ticker_id) GROUP BY portfolio_id, price_date
)
SELECT portfolio_id, {risk_metrics_sql("p")}
FROM {_ALL_PORTFOLIOS} LEFT JOIN sums USING (portfolio_id) GROUP BY portfolio_id"""

RISK_SNAPSHOT = f"SELECT *, DATE '{RUN_DATE}' AS calc_date FROM ({RISK_SUMMARY})"

RISK_HISTORY_BACKFILL = f"""
WITH {PORTFOLIO_RETURNS},
month_ends AS (
    SELECT portfolio_id, max(price_date) AS calc_date
    FROM portfolio_returns GROUP BY portfolio_id, date_trunc('month', price_date)
)
SELECT portfolio_id, calc_date, count(*) AS n_returns, {historical_var_sql("p")},
       {sharpe_sql("p")} AS sharpe_ratio
FROM month_ends JOIN portfolio_returns USING (portfolio_id)
WHERE price_date <= calc_date GROUP BY portfolio_id, calc_date"""

UNIVERSE_EQUAL_WEIGHT_RISK = f"""
WITH {TICKER_RETURNS},
portfolio_holdings AS (
    SELECT 0 AS portfolio_id, id AS ticker_id, {equal_weight_sql("n")} AS weight
    FROM (SELECT id, count(*) OVER () AS n FROM tickers)
),
{PORTFOLIO_RETURNS}
SELECT 'strict' AS alignment, {risk_metrics_sql("p")} FROM portfolio_returns
UNION ALL
SELECT 'per_symbol', {risk_metrics_sql("p")}
FROM (SELECT sum(r) / (SELECT count(*) FROM tickers) AS p FROM returns GROUP BY price_date)"""

VAR_BY_CONFIDENCE = f"""
WITH {PORTFOLIO_RETURNS},
levels(confidence_pct, z) AS (VALUES (95, 1.644853627), (99, 2.326347874))
SELECT portfolio_id, confidence_pct,
       if(confidence_pct = 95, quantile_cont(p, 0.05), quantile_cont(p, 0.01)) AS historical_var,
       avg(p) - z * stddev_samp(p) AS parametric_var,
       list_avg(list(p ORDER BY p)[:(count(*) - 1) * (100 - confidence_pct) // 100 + 1])
           AS expected_shortfall
FROM portfolio_returns, levels GROUP BY portfolio_id, confidence_pct, z"""

ROLLING_SHARPE = f"""
WITH {PORTFOLIO_RETURNS}
SELECT portfolio_id, price_date,
       if(count(*) OVER recent = 60, {sharpe_sql("p", "OVER recent")}, NULL) AS rolling_sharpe
FROM portfolio_returns
WINDOW recent AS (PARTITION BY portfolio_id ORDER BY price_date ROWS 59 PRECEDING)"""

ROLLING_VAR = f"""
WITH {PORTFOLIO_RETURNS}
SELECT portfolio_id, price_date, p AS portfolio_return,
       quantile_cont(p, 0.05) OVER earlier AS var_95, quantile_cont(p, 0.01) OVER earlier AS var_99,
       p < var_95 AS breach_95, p < var_99 AS breach_99
FROM portfolio_returns
WINDOW earlier AS (
    PARTITION BY portfolio_id ORDER BY price_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 252"""

ROLLING_VAR_BREACH_TESTS = f"""
WITH days AS (
    SELECT portfolio_id, level[-2:]::INT AS confidence_pct, breach,
           lag(breach) OVER (PARTITION BY portfolio_id, level ORDER BY price_date) AS previous
    FROM ({ROLLING_VAR}) UNPIVOT (breach FOR level IN (breach_95, breach_99))
),
chances AS (
    SELECT *, if(breach, 100 - confidence_pct, confidence_pct) / 100 AS promised,
           {_outcome_probability_sql("true")} AS overall,
           {_outcome_probability_sql("previous IS NULL")} AS after_any_day,
           {_outcome_probability_sql("previous")} AS after_such_a_day
    FROM days
)
SELECT portfolio_id, confidence_pct, count(*) AS n_days, count(*) FILTER (breach) AS breaches,
       2 * sum(ln(overall / promised)) AS coverage_ratio,
       2 * sum(ln(after_such_a_day / after_any_day)) AS clustering_ratio,
       greatest(coverage_ratio, clustering_ratio) > 3.841459 AS rejected
FROM chances GROUP BY portfolio_id, confidence_pct"""

STORED_VAR_BACKTEST = f"""
WITH {PORTFOLIO_RETURNS},
tested AS (
    SELECT portfolio_id, p, var_95, var_99
    FROM portfolio_returns JOIN risk_metrics USING (portfolio_id)
    WHERE calc_date < price_date AND var_95 IS NOT NULL AND var_99 IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY portfolio_id, price_date ORDER BY calc_date DESC, id DESC) = 1
)
SELECT portfolio_id, count(*) AS n_days,
       count(*) FILTER (p < var_95) AS breaches_95, count(*) FILTER (p < var_99) AS breaches_99,
       breaches_95 / n_days AS breach_rate_95, breaches_99 / n_days AS breach_rate_99
FROM tested GROUP BY portfolio_id"""

PORTFOLIO_DRAWDOWNS = f"""
WITH {PORTFOLIO_RETURNS},
path AS (
    SELECT *, exp(sum(p) OVER (PARTITION BY portfolio_id ORDER BY price_date)) AS worth
    FROM portfolio_returns
),
falls AS (
    SELECT *, worth / greatest(max(worth) OVER history, 1) - 1 AS fall
    FROM path WINDOW history AS (PARTITION BY portfolio_id ORDER BY price_date)
)
SELECT portfolio_id, arg_max(worth, price_date) - 1 AS total_return, min(fall) AS max_drawdown,
       first(price_date ORDER BY round(fall, 13), price_date) FILTER (fall < 0) AS trough_date
FROM falls GROUP BY portfolio_id"""

HOLDING_VAR_CONTRIBUTIONS = f"""
WITH {PORTFOLIO_RETURNS}
SELECT portfolio_id, ticker_id, weight,
       avg(r) - 1.644853627 * covar_samp(r, p) / stddev_samp(p) AS marginal_var_95,
       weight * marginal_var_95 AS component_var_95
FROM grid JOIN portfolio_returns USING (portfolio_id, price_date)
GROUP BY portfolio_id, ticker_id, weight HAVING min(p) < max(p)"""

INCREMENTAL_VAR = f"""
WITH {PORTFOLIO_RETURNS}
SELECT portfolio_id, ticker_id, quantile_cont(p, 0.05) AS var_95,
       quantile_cont(p - weight::DOUBLE * r, 0.05) AS var_95_without
FROM grid JOIN portfolio_returns USING (portfolio_id, price_date) GROUP BY ALL"""

RISK_CHANGE_ATTRIBUTION = f"""
WITH old_bars AS (FROM daily_prices), old_weights AS (FROM portfolio_holdings),
new_bars AS (SELECT id AS ticker_id, * FROM ({UPSERT_FEED_PRICES}) JOIN tickers USING (symbol)),
new_weights AS ({REBALANCE_PORTFOLIOS_EQUALLY}),
given AS ({_rounded_var_sql("old_bars", "old_weights")}),
corrected AS ({_rounded_var_sql("new_bars WHERE outcome <> 'inserted'", "old_weights")}),
extended AS ({_rounded_var_sql("new_bars", "old_weights")}),
reweighted AS ({_rounded_var_sql("new_bars", "new_weights")})
SELECT portfolio_id, confidence_pct, given.n_returns AS returns_before,
       reweighted.n_returns AS returns_after, given.figure AS var_before,
       corrected.figure - given.figure AS correction_effect,
       extended.figure - corrected.figure AS new_bar_effect,
       reweighted.figure - extended.figure AS weight_effect, reweighted.figure AS var_after
FROM given JOIN corrected USING (portfolio_id, confidence_pct)
JOIN extended USING (portfolio_id, confidence_pct)
JOIN reweighted USING (portfolio_id, confidence_pct)"""
