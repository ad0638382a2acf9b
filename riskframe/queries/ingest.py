"""Queries that ingest the vendor feed and raw files into the price table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import feed, raw_files, revisions
from riskframe.plans import ingest
from riskframe.queries.inputs import (
    FETCH_END,
    FETCH_START,
    OVERLAP_DAYS,
    restore_raw_folder,
)
from riskframe.schemas import (
    DAILY_PRICES,
    PRICE_FEED,
    RAW_PRICE_FILES,
    TICKERS,
    WATCHLIST,
)
from riskframe.session import materialize, new_scratch_path
from riskframe.sources.raw_folder import read_raw_files
from riskframe.sources.tables import read_table, read_tables, create_scratch_store


def select_universe(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = FETCH_START,
    end: dt.date = FETCH_END,
) -> DataFrame:
    """Return the latest unadjusted delivery for each watchlist bar in the fetch date range."""
    return feed.select_universe(
        *read_tables(spark, data_dir, PRICE_FEED, WATCHLIST), start, end
    )


def adjust_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated deliveries, adjusted for splits and dividends at full precision."""
    return feed.adjust_ohlc(read_table(spark, data_dir, PRICE_FEED)).distinct()


def fetch_prices_to_raw_files(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = FETCH_START,
    end: dt.date = FETCH_END,
) -> DataFrame:
    """Save the watchlist's adjusted bars as one raw file per symbol, and read them back."""
    raw_dir = new_scratch_path(spark, "raw")
    ingest.fetch_prices(
        *read_tables(spark, data_dir, PRICE_FEED, WATCHLIST), start, end, raw_dir
    )
    return raw_files.exact_bars(read_raw_files(spark, raw_dir))


def read_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line of the raw files into a typed bar with its line number."""
    files = read_raw_files(spark, restore_raw_folder(spark, data_dir))
    return raw_files.accepted_lines(materialize(raw_files.parse_files(files)))


def raw_file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's load status and line rejection reasons, and write out the rejects."""
    files = read_table(spark, data_dir, RAW_PRICE_FILES)
    return ingest.check_raw_files(create_scratch_store(spark, data_dir), files).drop(
        "symbol"
    )


def load_raw_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files into the price table and return the updated table."""
    store = create_scratch_store(spark, data_dir, TICKERS, DAILY_PRICES)
    ingest.load_raw_prices(store, restore_raw_folder(spark, data_dir))
    return ingest.stored_bars(store)


def catch_up_prices(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = FETCH_START,
    end: dt.date = FETCH_END,
    overlap_days: int = OVERLAP_DAYS,
) -> DataFrame:
    """Incrementally fetch and load each watchlist symbol, and return the updated price table."""
    store = create_scratch_store(spark, data_dir, TICKERS, DAILY_PRICES)
    fetch_args = *read_tables(spark, data_dir, PRICE_FEED, WATCHLIST), start, end
    raw_dir = new_scratch_path(spark, "raw")
    ingest.fetch_prices(
        *fetch_args, raw_dir, ingest.get_resume_dates(store, overlap_days)
    )
    ingest.load_raw_prices(store, raw_dir)
    return ingest.stored_bars(store)


def register_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the feed's new symbols and return the ticker table with any previous ids."""
    store = create_scratch_store(spark, data_dir, TICKERS)
    previous_ids = store.read(TICKERS).selectExpr("symbol", "id AS previous_id")
    ingest.register_tickers(store, read_table(spark, data_dir, PRICE_FEED))
    updated_tickers = store.read(TICKERS).join(previous_ids, "symbol", "left")
    return updated_tickers.selectExpr(
        "symbol",
        "id AS ticker_id",
        "previous_id",
        "ticker_name",
        "previous_id IS NULL AS is_new",
    )


def clean_feed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid deliveries, adjusted and cast to the store's types; quarantine the rest."""
    store = create_scratch_store(spark, data_dir)
    return ingest.clean_feed(store, read_table(spark, data_dir, PRICE_FEED)).distinct()


def upsert_feed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the price table and return every bar with its merge outcome."""
    store = create_scratch_store(spark, data_dir, TICKERS, DAILY_PRICES)
    return ingest.merge_feed(store, read_table(spark, data_dir, PRICE_FEED))


def feed_merge_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and count the appended, corrected and unchanged bars per date."""
    store = create_scratch_store(spark, data_dir, TICKERS, DAILY_PRICES)
    return ingest.merge_feed_by_date(store, read_table(spark, data_dir, PRICE_FEED))


def restate_prices_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate all OHLCV columns from the latest deliveries and return the bars that changed."""
    store = create_scratch_store(spark, data_dir, TICKERS, DAILY_PRICES)
    return ingest.restate_from_feed(store, read_table(spark, data_dir, PRICE_FEED))


def back_adjust_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored bars missing from the feed, back-adjusted to match the redelivered bars."""
    store = create_scratch_store(spark, data_dir, TICKERS, DAILY_PRICES)
    return ingest.back_adjust_prices(store, read_table(spark, data_dir, PRICE_FEED))


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each vendor-revised close with its validity interval."""
    accepted = feed.get_accepted_deliveries(read_table(spark, data_dir, PRICE_FEED))
    return revisions.build_close_versions(accepted)
