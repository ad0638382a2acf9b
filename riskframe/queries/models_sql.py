"""DuckDB definitions of the queries in ``models`` that need no training or inference."""

from riskframe.queries.features_sql import VOLATILITY_FEATURES

MODEL_COVERAGE = f"""
WITH histories AS (
    SELECT symbol, count(*) AS n, list_count(list(volume_z ORDER BY price_date)[-20:]) AS scored
    FROM ({VOLATILITY_FEATURES}) GROUP BY symbol
)
SELECT symbol,
       CASE WHEN id IS NULL THEN 'unregistered'
            WHEN saved_at IS NULL THEN 'no_model'
            WHEN weights IS NULL OR len(weights) <> 7889
                 OR len([w FOR w IN weights IF isfinite(w)]) <> 7889 THEN 'broken_model'
            WHEN coalesce(n, 0) < 20 THEN 'short_history'
            WHEN scored < 20 THEN 'unusable_volume'
            ELSE 'ready' END AS status,
       coalesce(n, 0) AS feature_rows, saved_at
FROM tickers FULL JOIN volatility_models USING (symbol) LEFT JOIN histories USING (symbol)"""
