"""Queries on the stored forecast history."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import forecasts, scenarios, strategies
from riskframe.operators.holdings import compute_net_positions
from riskframe.operators.returns import compute_log_returns
from riskframe.operators.tickers import replace_id_with_symbol
from riskframe.schemas import (
    DAILY_PRICES,
    PORTFOLIO_HOLDINGS,
    TICKERS,
    VOLATILITY_FORECASTS,
)
from riskframe.sources.tables import read_table, read_tables


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ticker's stored forecasts against realised absolute returns."""
    sources = VOLATILITY_FORECASTS, DAILY_PRICES, TICKERS
    history, prices, tickers = read_tables(spark, data_dir, *sources)
    return replace_id_with_symbol(
        forecasts.forecast_accuracy(history, compute_log_returns(prices)), tickers
    )


def forecast_collapse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag forecast dates on which the models predicted the same value for most tickers."""
    return forecasts.detect_forecast_collapse(
        read_table(spark, data_dir, VOLATILITY_FORECASTS)
    )


def latest_forecast_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by their latest forecast, including the change from the previous forecast."""
    history, tickers = read_tables(spark, data_dir, VOLATILITY_FORECASTS, TICKERS)
    return replace_id_with_symbol(forecasts.rank_forecasts(history), tickers)


def portfolio_forecast_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest forecasts by portfolio and identify the top contributing holding."""
    holdings, history = read_tables(
        spark, data_dir, PORTFOLIO_HOLDINGS, VOLATILITY_FORECASTS
    )
    return forecasts.compute_forecast_exposure(compute_net_positions(holdings), history)


def forecast_scaled_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-day portfolio Value-at-Risk from returns scaled to each ticker's forecast."""
    sources = DAILY_PRICES, PORTFOLIO_HOLDINGS, VOLATILITY_FORECASTS
    prices, holdings, history = read_tables(spark, data_dir, *sources)
    return scenarios.forecast_scaled_var(
        prices, compute_net_positions(holdings), history
    )


def forecast_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly portfolio rebalancing to inverse forecast volatility or equal weights."""
    sources = DAILY_PRICES, PORTFOLIO_HOLDINGS, VOLATILITY_FORECASTS
    prices, holdings, history = read_tables(spark, data_dir, *sources)
    return strategies.backtest_strategies(
        prices, compute_net_positions(holdings), history
    )
