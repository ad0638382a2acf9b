"""Filter, deduplicate and adjust vendor deliveries, and cast them to the storage types.

Rows with the same ``delivery_id`` are replays of one delivery. Deliveries of a bar are ordered by
``fetched_at``, then ``delivery_id``. A bar can be delivered any number of times, so the first and
last deliveries are selected with aggregates: partial aggregation reduces hot keys before the
shuffle.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions import measures
from riskframe.operators.tickers import are_few, get_valid_symbols
from riskframe.schemas import MAX_SYMBOL_LENGTH, MEASURE_COLUMNS, PRICE_COLUMNS

BAR_KEYS = ("symbol", "price_date")
DELIVERY_ORDER = ("fetched_at", "delivery_id")


def delivery_order_struct(*value_cols: str) -> Column:
    """Build a struct of ``value_cols`` that sorts in delivery order, for ``min`` and ``max``."""
    return F.struct(*DELIVERY_ORDER, *value_cols)


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed, keeping the latest delivery of each bar."""
    value_cols = [
        name for name in feed.columns if name not in BAR_KEYS + DELIVERY_ORDER
    ]
    latest = feed.groupBy(*BAR_KEYS).agg(
        F.max(delivery_order_struct(*value_cols)).alias("latest")
    )
    return latest.select(*BAR_KEYS, "latest.*")


def select_universe(
    feed: DataFrame, symbols: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Return the latest delivery of each bar for ``symbols`` in the range ``[start, end)``."""
    in_range = feed.filter((F.col("price_date") >= start) & (F.col("price_date") < end))
    valid_symbols = get_valid_symbols(symbols)
    if are_few(symbols):
        return get_latest_deliveries(
            in_range.join(F.broadcast(valid_symbols), "symbol", "left_semi")
        )
    # Deduplicate before the shuffle join to remove skew on the symbol key.
    return get_latest_deliveries(in_range).join(valid_symbols, "symbol", "left_semi")


def adjust_ohlc(feed: DataFrame) -> DataFrame:
    """Adjust prices for splits and dividends, and replace NaN and infinite measures with null.

    When the close and adjusted close are both positive, all four prices are scaled by their ratio.
    Volume is never scaled. A feed without ``adj_close`` is treated as already adjusted.
    """
    cleaned = feed.withColumns(
        {name: measures.finite_or_null(F.col(name)) for name in MEASURE_COLUMNS}
    )
    if "adj_close" not in feed.columns:
        return cleaned
    ratio = F.col("ratio")
    adjusted_prices = {
        name: F.col(name) * F.coalesce(ratio, F.lit(1.0)) for name in PRICE_COLUMNS
    }
    adjusted_prices["close_price"] = F.nvl2(ratio, "adj_close", "close_price")
    return (
        cleaned.withColumn("ratio", _adjustment_ratio())
        .withColumns(adjusted_prices)
        .drop("adj_close", "ratio")
    )


def with_rejection_reason(feed: DataFrame) -> DataFrame:
    """Add a ``reason`` for deliveries that violate storage constraints; null for accepted ones."""
    symbol = F.col("symbol")
    # Scale only the largest price to keep the generated filter code small enough for the JVM to
    # compile.
    *other_prices, close = [
        F.abs(measures.finite_or_null(F.col(name))) for name in PRICE_COLUMNS
    ]
    max_price = F.greatest(*other_prices)
    if "adj_close" in feed.columns:
        ratio = _adjustment_ratio()
        max_price = max_price * F.coalesce(ratio, F.lit(1.0))
        close = F.nvl2(ratio, "adj_close", close)
    reason = (
        F.when(symbol.isNull() | (symbol == ""), "missing_symbol")
        .when(F.length(symbol) > MAX_SYMBOL_LENGTH, "long_symbol")
        .when(F.col("price_date").isNull(), "missing_date")
        .when(F.greatest(max_price, close) >= measures.PRICE_OVERFLOW, "price_overflow")
        .when(
            measures.volume_overflows(measures.finite_or_null(F.col("volume"))),
            "volume_overflow",
        )
    )
    return feed.withColumn("reason", reason)


def normalize_prices(bars: DataFrame) -> DataFrame:
    """Cast finite double measures to the storage types: four-decimal prices and integer volumes."""
    prices = {name: measures.to_price(F.col(name)) for name in PRICE_COLUMNS}
    return bars.withColumns({**prices, "volume": F.col("volume").try_cast("long")})


def get_accepted_deliveries(feed: DataFrame) -> DataFrame:
    """Return valid deliveries, adjusted and cast to storage types. Replays are not deduplicated."""
    accepted = with_rejection_reason(feed).filter("reason IS NULL")
    cleaned = normalize_prices(adjust_ohlc(accepted))
    return cleaned.select("delivery_id", *BAR_KEYS, *MEASURE_COLUMNS, "fetched_at")


def rejected_deliveries(feed: DataFrame) -> DataFrame:
    """Return distinct rejected deliveries with their raw values and rejection ``reason``."""
    return with_rejection_reason(feed).filter("reason IS NOT NULL").distinct()


def _adjustment_ratio() -> Column:
    """Return ``adj_close / close_price``, or null unless both are positive and finite."""
    closes = F.col("adj_close"), F.col("close_price")
    is_valid = (F.least(*closes) > 0) & (F.greatest(*closes) < float("inf"))
    return F.when(is_valid, closes[0] / closes[1])
