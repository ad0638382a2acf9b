"""Price ingestion: extract the vendor feed to raw files, and load bars from either into the store."""

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.dates import dates_of, build_date_index, is_in_dates
from riskframe.functions.measures import to_price
from riskframe.operators import feed as deliveries
from riskframe.operators import raw_files, skew, upsert
from riskframe.operators.ids import with_surrogate_ids
from riskframe.operators.series import TICKER_KEYS, join_by_date
from riskframe.operators.tickers import (
    are_few,
    replace_id_with_symbol,
    resolve_ticker_ids,
    select_ticker_symbols,
    find_unregistered_symbols,
    get_valid_symbols,
)
from riskframe.plans.tables import with_id_and_created_at, quarantine_rows
from riskframe.schemas import (
    DAILY_PRICES,
    PRICE_COLUMNS,
    REJECTED_DELIVERIES,
    REJECTED_LINES,
    TICKERS,
)
from riskframe.session import run_concurrently, materialize
from riskframe.sources.raw_folder import read_raw_files, write_raw_files
from riskframe.sources.store import Store


def fetch_prices(
    feed: DataFrame,
    symbols: DataFrame,
    start: dt.date,
    end: dt.date,
    raw_dir: str,
    resume_dates: DataFrame | None = None,
) -> DataFrame:
    """Write the adjusted bars for ``symbols`` in ``[start, end)`` to one raw file per symbol.

    A symbol in ``resume_dates`` (see :func:`get_resume_dates`) starts no earlier than its resume date.
    Each requested symbol's file is overwritten even if it has no bars; other files are unchanged.
    Returns the number of bars written per symbol.
    """
    if resume_dates is not None:
        joined = skew.salted_join(feed, resume_dates, ["symbol"], "delivery_id", "left")
        feed = joined.filter("(price_date < resume_date) IS NOT TRUE").drop(
            "resume_date"
        )
    bars = deliveries.adjust_ohlc(deliveries.select_universe(feed, symbols, start, end))
    return write_raw_files(
        raw_files.format_files(get_valid_symbols(symbols), bars), raw_dir
    )


def get_resume_dates(store: Store, overlap_days: int) -> DataFrame:
    """Return a ``resume_date`` for each symbol with bars: its latest date minus ``overlap_days``.

    An incremental fetch from that date covers the missing days, however many runs were skipped,
    and picks up recent corrections. New symbols have no resume date and are fetched in full.
    """
    if overlap_days < 0:
        raise ValueError("a negative overlap would leave a gap after the stored bars")
    with store.transaction() as snapshot:
        resume_date = F.date_sub(F.max("price_date"), overlap_days).alias("resume_date")
        resume_dates = (
            snapshot.read(DAILY_PRICES).groupBy(*TICKER_KEYS).agg(resume_date)
        )
        return replace_id_with_symbol(resume_dates, snapshot.read(TICKERS))


def check_raw_files(store: Store, files: DataFrame) -> DataFrame:
    """Validate ``files`` without loading them: quarantine the rejects and return the load report."""
    return raw_files.load_report(quarantine_lines(store, raw_files.parse_files(files)))


def load_raw_prices(store: Store, raw_dir: str) -> DataFrame:
    """Register the symbols in ``raw_dir`` and upsert their bars in line order.

    Tickers, prices and quarantined lines are committed atomically. Returns line counts per file.
    """
    with store.transaction() as txn:
        files = read_raw_files(store.spark, raw_dir)
        parsed = quarantine_lines(txn, raw_files.parse_files(files))
        register_tickers(txn, raw_files.loaded_symbols(parsed))
        merge_lines(txn, raw_files.accepted_lines(parsed))
    return raw_files.load_report(parsed)


def quarantine_lines(store: Store, parsed: DataFrame) -> DataFrame:
    """Quarantine the rejects from parsed files. Returns all rows, materialized for reuse."""
    parsed = materialize(parsed)
    quarantine_rows(store, REJECTED_LINES, raw_files.rejections(parsed))
    return parsed


def register_tickers(store: Store, df: DataFrame) -> DataFrame:
    """Insert the valid, unregistered symbols in ``df`` into the ticker table. Returns the new rows."""
    with store.transaction() as txn:
        new_tickers = find_unregistered_symbols(df, txn.read(TICKERS)).withColumn(
            "ticker_name", F.lit(None)
        )
        return txn.append(
            TICKERS, with_id_and_created_at(txn, TICKERS, new_tickers, TICKERS.key)
        )


def clean_feed(store: Store, feed: DataFrame) -> DataFrame:
    """Quarantine invalid deliveries and return the valid ones, cast to the store's column types."""
    quarantine_rows(store, REJECTED_DELIVERIES, deliveries.rejected_deliveries(feed))
    return deliveries.get_accepted_deliveries(feed)


def merge_feed(store: Store, feed: DataFrame) -> DataFrame:
    """Upsert the feed in delivery order. Returns every stored bar with its merge outcome."""
    with store.transaction() as txn:
        existing = txn.read(DAILY_PRICES).withColumn("outcome", F.lit("untouched"))
        merged = _merge_deliveries(txn, feed).select(*existing.columns)
        untouched = existing.join(merged, list(DAILY_PRICES.key), "left_anti")
        return replace_id_with_symbol(
            merged.unionByName(untouched), txn.read(TICKERS)
        ).drop("id")


def merge_feed_by_date(store: Store, feed: DataFrame) -> DataFrame:
    """Upsert like :func:`merge_feed`, but return a per-date summary whose cost scales with the feed.

    The summary counts the bars ``appended``, ``corrected``, and redelivered but ``unchanged``.
    """
    with store.transaction() as txn:
        merged = _merge_deliveries(txn, feed)
    return merged.groupBy("price_date").agg(
        F.expr("count_if(outcome = 'inserted') AS appended"),
        F.expr("count_if(outcome = 'matched' AND is_changed) AS corrected"),
        F.expr("count_if(NOT is_changed) AS unchanged"),
    )


def restate_from_feed(store: Store, feed: DataFrame) -> DataFrame:
    """Fully overwrite stored bars with their latest deliveries. Returns the changed bars."""
    with store.transaction() as txn:
        incoming = _get_latest_bars(txn, feed)
        restated = upsert.restate_prices(
            txn.read(DAILY_PRICES, near=incoming), incoming
        )
        changed = materialize(restated.filter("changed_measures > 0"))
        txn.upsert(DAILY_PRICES, changed)
        return replace_id_with_symbol(changed, txn.read(TICKERS)).drop(
            "id", "is_delivered"
        )


def back_adjust_prices(store: Store, feed: DataFrame) -> DataFrame:
    """Restate the delivered bars and back-adjust earlier bars that were not redelivered.

    After a split or dividend, vendors often redeliver only recent bars, which would leave a
    discontinuity in the history. Returns the rescaled bars with their factor, before rounding.
    """
    with store.transaction() as txn:
        incoming = _get_latest_bars(txn, feed)
        price_history = txn.read_keys(
            DAILY_PRICES, incoming.select(*TICKER_KEYS).distinct()
        )
        restated = materialize(upsert.restate_prices(price_history, incoming))
        rescaled = materialize(upsert.carry_back(restated))
        rounded = rescaled.withColumns(
            {name: to_price(F.col(name)) for name in PRICE_COLUMNS}
        )
        changed = restated.filter("changed_measures > 0"), rounded.filter("factor != 1")
        txn.upsert(DAILY_PRICES, DataFrame.union(*map(DAILY_PRICES.conform, changed)))
        return replace_id_with_symbol(rescaled, txn.read(TICKERS)).drop("id", "volume")


def stored_bars(store: Store) -> DataFrame:
    """Return the price table with symbols in place of ids."""
    with store.transaction() as snapshot:
        return replace_id_with_symbol(
            snapshot.read(DAILY_PRICES), snapshot.read(TICKERS)
        ).drop("id")


def merge_lines(txn: Store, lines: DataFrame) -> DataFrame:
    """Upsert the accepted lines of raw files in line order, using :func:`upsert_bars`.

    Returns the bars that are new or changed.
    """
    bars = upsert.collapse_bars(lines, ["line_no"])
    return upsert_bars(txn, bars, keys_from=lines, only_changed=True)


def upsert_bars(
    txn: Store,
    bars: DataFrame,
    overwrite: Column | bool = False,
    keys_from: DataFrame | None = None,
    only_changed: bool = False,
) -> DataFrame:
    """Upsert one row per registered symbol and date, and return the ``upsert_prices`` result.

    Only partitions that the bars fall into are read. New bars are appended, so a new day of N bars
    writes N rows, and a partition is rewritten only if an existing bar in it changes. Reloading the
    same bars writes nothing. ``bars`` is scanned twice, first for its keys alone, so that only the
    stored bars with matching keys are shuffled for the join.

    ``keys_from`` is a cheaper DataFrame with the same symbols and dates, and may contain duplicates.
    With ``only_changed``, unchanged bars are excluded from the result.
    """
    symbols = select_ticker_symbols(txn.read(TICKERS))
    lookups = [partial(are_few, symbols), partial(txn.last_id, DAILY_PRICES)]
    can_broadcast, last_id = run_concurrently(txn.spark, lookups)
    symbol_lookup = symbols.distinct()
    ticker_index = with_surrogate_ids(symbols, 0, TICKERS.key)
    if can_broadcast:
        symbols, symbol_lookup, ticker_index = map(
            F.broadcast, (symbols, symbol_lookup, ticker_index)
        )
    key_source = bars if keys_from is None else keys_from
    keys = materialize(key_source.join(symbols, "symbol").select(*DAILY_PRICES.key))
    lookups = [partial(dates_of, keys), partial(txn.read_keys, DAILY_PRICES, keys)]
    dates, existing = run_concurrently(txn.spark, lookups)

    stored = existing.filter(is_in_dates(dates)).join(symbol_lookup, "ticker_id")
    incoming = _assign_price_ids(bars, ticker_index, dates, last_id)
    merged = upsert.upsert_prices(stored, incoming, overwrite, deliveries.BAR_KEYS)
    merged = materialize(merged.filter("is_changed") if only_changed else merged)
    changed = merged.filter("is_changed")
    corrected_keys = changed.filter("outcome = 'matched'").select(*DAILY_PRICES.key)
    txn.replace_keys(DAILY_PRICES, corrected_keys, changed)
    return merged


def _merge_deliveries(txn: Store, feed: DataFrame) -> DataFrame:
    def upsert_accepted() -> DataFrame:
        accepted = deliveries.get_accepted_deliveries(feed)
        bars = materialize(upsert.collapse_bars(accepted, deliveries.DELIVERY_ORDER))
        register_tickers(txn, bars)
        return upsert_bars(txn, bars)

    merged, _ = run_concurrently(
        txn.spark, [upsert_accepted, partial(clean_feed, txn, feed)]
    )
    return merged


def _assign_price_ids(
    bars: DataFrame, ticker_index: DataFrame, dates: list[str], last_id: int
) -> DataFrame:
    """Add each bar's ticker id and the surrogate id to use if the bar is inserted.

    Each ticker is allocated a contiguous range of unused ids, one per date in ``dates``. Numbering
    therefore shuffles only the tickers (``ticker_index``), not their bars.
    """
    range_start = last_id + 1 + (F.col("id") - 1) * len(dates)
    indexed = join_by_date(
        bars.join(ticker_index, "symbol"), build_date_index(bars.sparkSession, dates)
    )
    return indexed.withColumn("id", range_start + F.col("day_no")).drop("day_no")


def _get_latest_bars(txn: Store, feed: DataFrame) -> DataFrame:
    latest = deliveries.get_latest_deliveries(deliveries.get_accepted_deliveries(feed))
    return materialize(resolve_ticker_ids(latest, txn.read(TICKERS)))
