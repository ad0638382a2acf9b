"""Queries for the features and samples used by the volatility models."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import features
from riskframe.operators.tickers import replace_id_with_symbol
from riskframe.plans import volatility
from riskframe.queries.inputs import read_prices_and_positions
from riskframe.schemas import DAILY_PRICES, TICKERS
from riskframe.session import new_scratch_path
from riskframe.sources.tables import read_tables, create_scratch_store


def volatility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's daily log return, five-day volatility and standardised log volume."""
    prices, tickers = read_tables(spark, data_dir, DAILY_PRICES, TICKERS)
    return replace_id_with_symbol(features.build_volatility_features(prices), tickers)


def portfolio_aligned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest features and forecast date, with each portfolio's tickers aligned by date."""
    return features.get_latest_aligned_features(
        *read_prices_and_positions(spark, data_dir)
    )


def prepare_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every ticker's 20-day sequences with their targets, and read them back."""
    store = create_scratch_store(spark, data_dir, DAILY_PRICES, TICKERS)
    training_dir = new_scratch_path(spark, "training")
    volatility.prepare_training_set(store, training_dir)
    return volatility.read_training_set(spark, training_dir)


def chronological_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ticker's usable samples to the train, validation or test split."""
    prices, tickers = read_tables(spark, data_dir, DAILY_PRICES, TICKERS)
    samples = replace_id_with_symbol(features.build_split_samples(prices), tickers)
    return samples.select("symbol", "price_date", "sample_no", "split")


def next_day_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples with a strictly next-day target and no look-ahead bias in the features."""
    prices, tickers = read_tables(spark, data_dir, DAILY_PRICES, TICKERS)
    samples = replace_id_with_symbol(features.build_next_day_samples(prices), tickers)
    return samples.select("symbol", "price_date", "target_date", "x", "y")


def latest_feature_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest 20 feature rows; tickers with fewer are written to a report."""
    return volatility.assemble_latest_windows(
        create_scratch_store(spark, data_dir, DAILY_PRICES, TICKERS)
    )
