"""Test that salting hot keys distributes their rows without changing results."""

import pytest
from pyspark.sql import functions as F

from riskframe.operators import skew
from tests.support import assert_same_rows

SKEW_SPLIT_QUERIES = [
    "align_weights",
    "correlation_clusters",
    "equal_versus_stored_weights",
    "export_forecasts",
    "feed_constraint_violations",
    "forecast_scaled_var",
    "forecast_strategy_backtest",
    "held_pair_correlations",
    "holding_var_contributions",
    "holdings_validation",
    "incremental_var",
    "latest_forecast_ranking",
    "load_raw_price_files",
    "market_stress_days",
    "panel_allocation",
    "portfolio_aligned_features",
    "portfolio_date_alignment",
    "portfolio_forecast_exposure",
    "portfolio_price_volume_matrix",
    "read_raw_prices",
    "risk_change_attribution",
    "risk_summary",
    "risk_summary_unaligned",
    "stream_forecast_breaches",
    "stream_portfolio_risk",
    "wide_symbol_matrices",
]


def test_hot_key_is_distributed_across_partitions(spark):
    fact_df = spark.range(20_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = skew.Shards(fact_df, ["key"], 50).fan_out(fact_df, lookup_df, "id")
    sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 20_000
    assert max(sizes) < 5_000


def test_hot_keys_beyond_broadcast_limit_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    fact_df = spark.range(100).selectExpr("id", "IF(id = 0, NULL, id % 10) AS key")
    lookup_df = spark.range(9).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        skew.salted_join(fact_df, lookup_df, ["key"], "id", "left"),
        fact_df.join(lookup_df, "key", "left"),
    )
