"""Test approximations, similarity searches and decompositions against exact computations."""

import math

import numpy as np
import pytest

from riskframe.operators import correlation, similarity, skew
from riskframe.operators.components import connected_components
from riskframe.operators.returns import compute_log_returns
from riskframe.queries.common_sql import PORTFOLIO_RETURNS, TICKER_RETURNS
from riskframe.queries.inputs import read_prices_and_positions
from riskframe.queries.market_sql import CORRELATION_CLUSTERS, HELD_PAIR_CORRELATIONS
from riskframe.schemas import DAILY_PRICES, PORTFOLIO_HOLDINGS
from riskframe.sources.tables import read_table
from tests.definitions import load_normalized_returns
from tests.support import (
    assert_same_rows,
    bars,
    index_by_key,
    run_duckdb_sql,
    write_tables,
)

SORTED_GROUPS_SQL = {
    "approx_market_tail": f"""
        WITH {TICKER_RETURNS}
        SELECT coalesce(month, 'all'), list(r ORDER BY r)
        FROM (SELECT strftime(price_date, '%Y-%m') AS month, r FROM returns) GROUP BY ROLLUP (month)
        """,
    "approx_portfolio_loss_bands": f"""
        WITH {PORTFOLIO_RETURNS}
        SELECT price_date, list(p ORDER BY p) FROM portfolio_returns GROUP BY price_date""",
}

EXACT_COVERAGE_SQL = """
WITH dated AS (
    SELECT fetched_at::DATE AS fetch_date, symbol, (symbol, price_date) AS bar FROM price_feed
    WHERE symbol IS NOT NULL AND price_date IS NOT NULL
)
SELECT fetch_date, count(*) AS feed_rows, count(DISTINCT symbol) AS symbols,
       count(DISTINCT bar) AS bars,
       (SELECT count(DISTINCT bar) FROM dated WHERE fetch_date <= today.fetch_date) AS bars_to_date
FROM dated today GROUP BY fetch_date"""

parametrize_datasets = pytest.mark.parametrize("folder", ["odd", "sample"])


def reference_correlated_pairs(folder: str, threshold: float) -> list[dict]:
    tickers, vectors = load_normalized_returns(folder)
    correlations = np.triu(vectors @ vectors.T, 1)
    return [
        {
            "ticker_a": tickers[a],
            "ticker_b": tickers[b],
            "correlation": correlations[a, b],
        }
        for a, b in zip(*np.nonzero(correlations >= threshold))
    ]


def test_maintains_recall_with_many_pairs_near_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(similarity, "BUCKET_SHARD_ROWS", 8)
    rng = np.random.default_rng(5)
    log_returns = rng.normal(0, 0.01, (400, 100))
    log_returns[:160] = log_returns[0] + log_returns[160:320] / 3
    closes = dict(enumerate((100 * np.exp(log_returns.cumsum(axis=1))).tolist()))
    folder = write_tables(tmp_path, {DAILY_PRICES: bars(closes)})
    expected = index_by_key(
        reference_correlated_pairs(folder, 0.9), "ticker_a", "ticker_b"
    )
    pairs_df = similarity.find_correlated_pairs(
        compute_log_returns(read_table(spark, folder, DAILY_PRICES))
    )
    actual = index_by_key(pairs_df, "ticker_a", "ticker_b")
    assert len(actual) > 0.98 * len(expected) > 500
    assert_same_rows(list(actual.values()), [expected[pair] for pair in actual])


def test_correlation_is_nan_for_ticker_constant_only_on_shared_dates():
    left = np.array([[0.1, 0.1, 0.1, 0.7, -0.3]])
    right = np.array([[0.2, -0.1, 0.4, np.nan, np.nan]])
    n_dates, covariance, coefficient = correlation.compute_pairwise_moments(
        left, right, min_dates=2
    )
    assert (n_dates[0, 0], covariance[0, 0]) == (3, 0)
    assert np.isnan(coefficient[0, 0])


def test_connected_components_of_long_chains_spanning_partitions(spark):
    nodes = np.random.default_rng(2).permutation(400).tolist()
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(7, 7)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        roots = connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert sorted(roots) == sorted(expected)


@pytest.fixture
def near_copies(tmp_path) -> str:
    """Write a portfolio of 120 synthetic tickers; the first 40 are almost perfectly correlated."""
    rng = np.random.default_rng(5)
    log_returns = rng.normal(0, 0.01, (120, 90))
    log_returns[:40] = log_returns[0] + 0.1 * log_returns[40:80]
    prices = bars(dict(enumerate((100 * np.exp(log_returns.cumsum(axis=1))).tolist())))
    holdings = [(ticker, 1, ticker, 0.01) for ticker in range(120)]
    return write_tables(tmp_path, {DAILY_PRICES: prices, PORTFOLIO_HOLDINGS: holdings})


def test_clusters_near_duplicates_without_emitting_all_pairs(spark, near_copies):
    prices_df, positions_df = read_prices_and_positions(spark, near_copies)
    edges_df = correlation.build_correlation_edges(
        compute_log_returns(prices_df), positions_df
    )
    assert sorted(edges_df.collect()) == [(ticker, 0) for ticker in range(1, 40)]
    clusters_df = correlation.correlation_clusters(
        compute_log_returns(prices_df), positions_df, block_tickers=16
    )
    assert_same_rows(clusters_df, run_duckdb_sql(CORRELATION_CLUSTERS, near_copies))


def test_finds_all_near_duplicate_pairs_across_tiles(spark, near_copies, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_PAIRS", 50)
    monkeypatch.setattr(similarity, "BUCKET_SHARD_ROWS", 16)
    monkeypatch.setattr(skew, "WIDE_SHARD_ROWS", 4)
    pairs_df = similarity.find_correlated_pairs(
        compute_log_returns(read_table(spark, near_copies, DAILY_PRICES))
    )
    expected = reference_correlated_pairs(near_copies, similarity.MIN_CORRELATION)
    assert len(expected) == math.comb(40, 2)
    assert_same_rows(pairs_df, expected)


def test_tiling_limits_history_replication_and_splits_hot_keys(spark):
    pairs_df = spark.range(600 * 600).selectExpr(
        "id DIV 600 AS ticker_a", "id % 600 AS ticker_b"
    )
    tile_tickers_df = similarity.get_tile_tickers(
        similarity.assign_pair_tiles(pairs_df.filter("ticker_a < ticker_b"))
    )
    assert tile_tickers_df.count() < math.comb(600, 2) / 10
    skewed_df = similarity.assign_pair_tiles(
        spark.range(1, 99_999).selectExpr("0L ticker_a", "id ticker_b")
    )
    sizes = [
        row["count"]
        for row in skewed_df.groupBy("block_a", "block_b", "part").count().collect()
    ]
    assert sum(sizes) == 99_998
    assert max(sizes) == similarity.TILE_PAIRS
