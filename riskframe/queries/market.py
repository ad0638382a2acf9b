"""Queries for per-ticker metrics and correlations. Each ticker uses its own trading calendar."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import correlation, market, risk, similarity
from riskframe.operators.returns import compute_log_returns
from riskframe.operators.series import TICKER_KEYS
from riskframe.operators.tickers import replace_id_with_symbol, select_ticker_symbols
from riskframe.queries.inputs import read_prices_and_positions
from riskframe.schemas import DAILY_PRICES, TICKERS
from riskframe.sources.tables import read_table, read_tables


def ticker_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily log returns relative to its previous positive close."""
    prices, tickers = read_tables(spark, data_dir, DAILY_PRICES, TICKERS)
    returns = replace_id_with_symbol(compute_log_returns(prices), tickers)
    return returns.select("symbol", "price_date", "previous_date", "log_return")


def ticker_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standalone Value-at-Risk and Sharpe ratio of each registered ticker."""
    prices, tickers = read_tables(spark, data_dir, DAILY_PRICES, TICKERS)
    summary = risk.risk_summary(
        compute_log_returns(prices),
        TICKER_KEYS,
        "log_return",
        select_ticker_symbols(tickers),
    )
    return replace_id_with_symbol(summary, tickers)


def ticker_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each ticker's returns on the equal-weighted market return."""
    prices, tickers = read_tables(spark, data_dir, DAILY_PRICES, TICKERS)
    return replace_id_with_symbol(
        market.compute_market_beta(compute_log_returns(prices)), tickers
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loading on the dominant common factor of all returns."""
    prices, tickers = read_tables(spark, data_dir, DAILY_PRICES, TICKERS)
    return replace_id_with_symbol(
        market.compute_factor_loadings(compute_log_returns(prices)), tickers
    )


def market_stress_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress test each portfolio's current weights against the market's ten worst days."""
    prices, positions = read_prices_and_positions(spark, data_dir)
    return market.compute_stress_day_returns(compute_log_returns(prices), positions)


def approx_market_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate loss quantiles of all tickers' pooled returns, per month and overall."""
    return market.compute_market_tail_quantiles(
        compute_log_returns(read_table(spark, data_dir, DAILY_PRICES))
    )


def held_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation of each ticker pair held in the same portfolio."""
    prices, positions = read_prices_and_positions(spark, data_dir)
    return correlation.held_pair_correlations(compute_log_returns(prices), positions)


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster held tickers into connected components of highly correlated pairs."""
    prices, positions = read_prices_and_positions(spark, data_dir)
    return correlation.correlation_clusters(compute_log_returns(prices), positions)


def approx_correlated_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated ticker pairs across the whole universe."""
    return similarity.find_correlated_pairs(
        compute_log_returns(read_table(spark, data_dir, DAILY_PRICES))
    )
