"""Queries that replay tables through the streaming jobs and return the stored output."""

import math

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans.ingest import stored_bars
from riskframe.queries.inputs import restore_raw_folder
from riskframe.schemas import (
    DAILY_PRICES,
    PORTFOLIO_HOLDINGS,
    PRICE_FEED,
    RAW_PRICE_FILES,
    TICKERS,
    VOLATILITY_FORECASTS,
    VOLATILITY_MODELS,
    Table,
)
from riskframe.sources.tables import read_table, create_scratch_store
from riskframe.streaming import forecasts, monitoring, prices, risk
from riskframe.streaming.runner import REPLAY_BATCHES, replay_as_stream


def stream_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed feed into the price table and return the updated table."""
    store = create_scratch_store(spark, data_dir, TICKERS, DAILY_PRICES)
    prices.start_price_upsert(
        store, _replay_table(spark, data_dir, PRICE_FEED)
    ).awaitTermination()
    return stored_bars(store)


def stream_raw_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw price files in micro-batches and return a per-file ingestion report."""
    store = create_scratch_store(spark, data_dir, TICKERS, DAILY_PRICES)
    n_files = read_table(spark, data_dir, RAW_PRICE_FILES).count()
    files_per_batch = max(1, math.ceil(n_files / REPLAY_BATCHES))
    raw_dir = restore_raw_folder(spark, data_dir)
    prices.start_file_ingest(store, raw_dir, files_per_batch).awaitTermination()
    return prices.build_ingest_report(store)


def stream_ticker_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's rolling volatility, parametric Value-at-Risk and Sharpe ratio."""
    store = create_scratch_store(spark, data_dir)
    risk.start_ticker_risk(
        store, _replay_table(spark, data_dir, DAILY_PRICES)
    ).awaitTermination()
    return risk.read_ticker_board(store)


def stream_portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's latest return and historical Value-at-Risk from streamed prices."""
    store = create_scratch_store(spark, data_dir, PORTFOLIO_HOLDINGS)
    risk.start_portfolio_risk(
        store, _replay_table(spark, data_dir, DAILY_PRICES)
    ).awaitTermination()
    return store.read(risk.PORTFOLIO_BOARD)


def stream_volatility_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest next-day volatility forecasts, using only prices from the feed."""
    store = create_scratch_store(spark, data_dir, VOLATILITY_MODELS)
    feed = _replay_table(spark, data_dir, PRICE_FEED)
    forecasts.start_forecast_board(store, feed, store).awaitTermination()
    return store.read(forecasts.FORECAST_BOARD)


def stream_forecast_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for absolute returns that exceed three times the forecast volatility."""
    store = create_scratch_store(spark, data_dir)
    streams = [
        _replay_table(spark, data_dir, table)
        for table in (VOLATILITY_FORECASTS, DAILY_PRICES)
    ]
    forecasts.start_breach_alerts(store, *streams).awaitTermination()
    return store.read(forecasts.BREACH_ALERTS)


def stream_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of the feed's deliveries, symbols, late bars and missing closes."""
    store = create_scratch_store(spark, data_dir)
    feed = _replay_table(spark, data_dir, PRICE_FEED)
    monitoring.start_feed_freshness(store, feed).awaitTermination()
    return store.read(monitoring.FEED_HOURS)


def _replay_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return replay_as_stream(read_table(spark, data_dir, table), table)
