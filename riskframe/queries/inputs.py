"""Shared query defaults and helpers for loading inputs from a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.holdings import compute_net_positions
from riskframe.plans.refresh import Refresh
from riskframe.schemas import (
    DAILY_PRICES,
    PORTFOLIO_HOLDINGS,
    PRICE_FEED,
    RAW_PRICE_FILES,
    WATCHLIST,
)
from riskframe.session import new_scratch_path, get_parallelism
from riskframe.sources.raw_folder import write_raw_files
from riskframe.sources.tables import read_table, read_tables

# Default dates for queries. Jobs have no such defaults.
FETCH_START = dt.date(2019, 1, 1)
FETCH_END = dt.date(2026, 8, 18)
RUN_DATE = dt.date(2026, 8, 22)
MODELS_FRESH_FROM = dt.date(2026, 6, 1)

# Lookback for incremental loads: days to refetch before a symbol's latest stored bar.
OVERLAP_DAYS = 7

# Default symbols for matrix queries.
MATRIX_SYMBOLS = ("QZVORA", "IIWTSQ", "FLSYOJ", "VUWOTX")


def read_prices_and_positions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    prices, holdings = read_tables(spark, data_dir, DAILY_PRICES, PORTFOLIO_HOLDINGS)
    return prices, compute_net_positions(holdings)


def restore_raw_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the archived raw files, unchanged, into a new folder and return its path."""
    files = read_table(spark, data_dir, RAW_PRICE_FILES)
    raw_dir = new_scratch_path(spark, "raw")
    write_raw_files(
        files.drop("saved_at").repartition(get_parallelism(spark), "file_name"), raw_dir
    )
    return raw_dir


def build_refresh_inputs(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str,
    run_date: dt.date = RUN_DATE,
    export_dir: str | None = None,
) -> Refresh:
    feed, watchlist = read_tables(spark, data_dir, PRICE_FEED, WATCHLIST)
    return Refresh(
        feed=feed,
        watchlist=watchlist,
        fetch_start=FETCH_START,
        fetch_end=FETCH_END,
        run_date=run_date,
        raw_dir=raw_dir,
        training_dir=new_scratch_path(spark, "training"),
        export_dir=export_dir,
    )
