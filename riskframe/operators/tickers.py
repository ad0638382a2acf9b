"""Lookups between symbols and ticker ids.

Symbols must match exactly, including case, whitespace and Unicode form. The ticker table grows with
the data, so these joins have no broadcast hint and Spark broadcasts it only while it is small.
Jobs that would otherwise need an extra shuffle of all bars count the symbols first to decide.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.measures import is_valid_symbol
from riskframe.operators import skew
from riskframe.operators.series import TICKER_KEYS

# A symbol and its ids take about 64 bytes, so this limit keeps the hash relation under 64 MB.
MAX_BROADCAST_SYMBOLS = 500_000


def are_few(symbols: DataFrame) -> bool:
    """Check whether a DataFrame with one narrow row per symbol can be broadcast. Triggers a count."""
    return symbols.count() <= MAX_BROADCAST_SYMBOLS


def select_ticker_symbols(tickers: DataFrame) -> DataFrame:
    return tickers.selectExpr("id AS ticker_id", "symbol")


def with_symbol(
    df: DataFrame, tickers: DataFrame, salt_col: str | None = None
) -> DataFrame:
    """Add the ``symbol`` for each row's ``ticker_id``.

    If rows per ticker are not bounded by the number of dates, pass ``salt_col`` to salt hot keys.
    """
    symbols = select_ticker_symbols(tickers)
    if salt_col is None:
        joined = df.join(symbols, "ticker_id")
    else:
        joined = skew.salted_join(df, symbols, TICKER_KEYS, salt_col)
    other_cols = [name for name in df.columns if name != "ticker_id"]
    return joined.select("ticker_id", "symbol", *other_cols)


def replace_id_with_symbol(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Replace ``ticker_id`` with ``symbol`` as the first column.

    Call this last to avoid a second shuffle of rows already windowed or grouped by ticker id.
    """
    return with_symbol(df, tickers).drop("ticker_id")


def resolve_ticker_ids(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add the ``ticker_id`` for each row's ``symbol``, dropping rows with unregistered symbols."""
    return df.join(select_ticker_symbols(tickers), "symbol")


def get_valid_symbols(df: DataFrame) -> DataFrame:
    """Return the distinct symbols in ``df`` that are valid for the ticker table."""
    return df.select("symbol").filter(is_valid_symbol(F.col("symbol"))).distinct()


def find_unregistered_symbols(df: DataFrame, tickers: DataFrame) -> DataFrame:
    return get_valid_symbols(df).join(tickers, "symbol", "left_anti")
