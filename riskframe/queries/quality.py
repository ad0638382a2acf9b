"""Data quality queries for the feed and the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import quality, returns
from riskframe.operators.tickers import replace_id_with_symbol
from riskframe.plans import tables
from riskframe.schemas import (
    CORE_TABLES,
    DAILY_PRICES,
    PRICE_FEED,
    TICKERS,
    VOLATILITY_FORECASTS,
)
from riskframe.sources.tables import (
    read_with_file_schema,
    read_table,
    read_tables,
    create_scratch_store,
)


def create_and_import_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the five core tables into a new store and profile the imported data."""
    store = create_scratch_store(spark, data_dir)
    tables.create_store(store)
    sources = {
        table: read_with_file_schema(spark, data_dir, table) for table in CORE_TABLES
    }
    tables.import_tables(store, sources)
    return tables.profile_store(store)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each constraint on the core tables."""
    return tables.check_constraints(create_scratch_store(spark, data_dir, *CORE_TABLES))


def feed_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the store constraints each delivery would violate if inserted unchanged."""
    return quality.feed_violations(
        *read_tables(spark, data_dir, PRICE_FEED, TICKERS, DAILY_PRICES)
    )


def stored_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete or inconsistent stored bars, one row per finding."""
    prices, tickers = read_tables(spark, data_dir, DAILY_PRICES, TICKERS)
    return replace_id_with_symbol(quality.price_audit(prices), tickers)


def price_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading dates without a valid close in each ticker's history."""
    prices, tickers = read_tables(spark, data_dir, DAILY_PRICES, TICKERS)
    return replace_id_with_symbol(quality.price_gaps(prices), tickers)


def complete_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickers missing a close per trading date and flag the dates strict alignment keeps."""
    return returns.complete_dates(read_table(spark, data_dir, DAILY_PRICES))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's rows at every pipeline stage from delivery to forecast."""
    sources = PRICE_FEED, TICKERS, DAILY_PRICES, VOLATILITY_FORECASTS
    return quality.row_counts(*read_tables(spark, data_dir, *sources))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of symbols and bars in the feed."""
    return quality.feed_coverage(read_table(spark, data_dir, PRICE_FEED))
