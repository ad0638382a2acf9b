"""Test exported datasets by reading them without Spark."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskframe.operators import matrices
from riskframe.plans.ingest import stored_bars
from riskframe.schemas import DAILY_PRICES
from tests.support import bars, make_df


def read_csv_files(folder: Path) -> list[list[list[str]]]:
    texts = (path.read_text(newline="") for path in sorted(folder.glob("*.csv")))
    return [list(csv.reader(text.split("\n")[:-1])) for text in texts]


def test_wide_portfolio_is_transposed_in_small_blocks(spark):
    n_tickers = 5_000
    tickers_df = spark.range(n_tickers).selectExpr(
        "id", f"STRING({2 * n_tickers - 1} - id) AS symbol"
    )
    positions_df = tickers_df.selectExpr(
        "1L AS portfolio_id", "id AS ticker_id", "symbol"
    )
    closes = {ticker: [ticker + 1] for ticker in range(n_tickers)} | {3_000: [3_001, 7]}
    prices_df = make_df(spark, DAILY_PRICES, bars(closes))

    first, second = sorted(
        matrices.build_portfolio_matrices(prices_df, tickers_df, positions_df).collect()
    )

    assert (first.closes, first.is_complete) == (list(range(n_tickers, 0, -1)), True)
    assert (second.closes, second.is_complete) == (
        [None] * 1_999 + [7] + [None] * 3_000,
        False,
    )
    blocks_df = matrices.build_row_blocks(
        prices_df, positions_df, "portfolio_id", "double"
    )
    assert 31 * blocks_df.agg(F.max(F.size("closes"))).first()[0] < n_tickers
