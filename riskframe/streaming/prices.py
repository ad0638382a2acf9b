"""Streaming price table updates. Each batch appends new bars and rewrites only for corrections."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.operators import raw_files, upsert
from riskframe.operators.feed import BAR_KEYS, DELIVERY_ORDER
from riskframe.operators.tickers import replace_id_with_symbol
from riskframe.plans import ingest
from riskframe.schemas import (
    DAILY_PRICES,
    PRICE_FEED,
    REJECTED_DELIVERIES,
    REJECTED_LINES,
    STORED_MEASURE_TYPES,
    TICKERS,
    Table,
)
from riskframe.sources.raw_folder import (
    list_raw_files,
    read_listed_files,
    stream_listing,
)
from riskframe.sources.store import Store
from riskframe.streaming.runner import start_job


def _delivery_struct_ddl(measures: tuple[str, ...]) -> str:
    types = {**PRICE_FEED.columns, **STORED_MEASURE_TYPES}
    return f"struct<{','.join(f'{name}:{types[name]}' for name in DELIVERY_ORDER + measures)}>"


# The first and last delivery seen for each bar, and whether the stream inserted the bar.
# Each batch appends one row per bar, which incorporates that bar's earlier rows.
DELIVERED_BARS = Table(
    "delivered_bars",
    {
        "symbol": "string",
        "price_date": "date",
        "first": _delivery_struct_ddl(upsert.KEPT_ON_MATCH),
        "last": _delivery_struct_ddl(upsert.UPDATED_ON_MATCH),
        "from_feed": "boolean",
    },
    file_order=BAR_KEYS,
    grouped_by="symbol",
    dated_by="price_date",
)

# Once a bar has this many rows in DELIVERED_BARS, the next row replaces them.
MAX_LOGGED_ROWS = 4

LOADED_FILES = Table(
    "loaded_files",
    {
        "symbol": "string",
        "is_new": "boolean",
        **dict.fromkeys(
            ("accepted_lines", "rejected_lines", "inserted_bars"), "bigint"
        ),
    },
)

# How often a running job sweeps the folder for files that Spark's file stream skips.
SWEEP_INTERVAL_SECONDS = 3_600

# Files that Spark's file stream skips and that a sweep has already loaded.
_SWEPT_FILES = Table("picked_files", {"stored_name": "string"})


def start_price_upsert(
    store: Store, feed: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of deliveries into the price table as if they had arrived in fetch order."""
    logs = [TICKERS, REJECTED_DELIVERIES]
    return start_job(
        store, DELIVERED_BARS, feed, _merge_deliveries, trigger_interval, logs
    )


def start_file_ingest(
    store: Store,
    raw_dir: str,
    files_per_batch: int,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load each file that appears in a raw folder once, and record its counts in ``loaded_files``.

    Spark's file stream skips files that are empty or have a hidden name, such as ``.DJI.csv``.
    The job lists the folder for those at startup, then at most every ``SWEEP_INTERVAL_SECONDS``.
    Other batches need no listing beyond Spark's own.
    """

    def process_batch(draft: Store, listing: DataFrame) -> None:
        nonlocal last_sweep_time
        _load_files(raw_dir, draft, listing)
        if time.monotonic() - last_sweep_time >= SWEEP_INTERVAL_SECONDS:
            last_sweep_time = _load_skipped_files(draft, raw_dir)

    with store.transaction() as setup:
        last_sweep_time = _load_skipped_files(setup, raw_dir)
    stream = stream_listing(store.spark, raw_dir, files_per_batch)
    logs = [TICKERS, REJECTED_LINES, LOADED_FILES]
    return start_job(store, LOADED_FILES, stream, process_batch, trigger_interval, logs)


def build_ingest_report(store: Store) -> DataFrame:
    """Join each streamed file's load counts with a summary of its symbol's stored prices."""
    price_stats = (
        store.read(DAILY_PRICES)
        .groupBy("ticker_id")
        .agg(
            F.count("*").alias("stored_bars"),
            F.max("price_date").alias("last_date"),
            F.max_by("close_price", "price_date").alias("last_close"),
        )
    )
    report = store.read(LOADED_FILES).join(
        replace_id_with_symbol(price_stats, store.read(TICKERS)), "symbol", "left"
    )
    return report.fillna({"stored_bars": 0})


def _merge_deliveries(draft: Store, batch: DataFrame) -> None:
    incoming = upsert.as_ends(ingest.clean_feed(draft, batch), DELIVERY_ORDER)
    ingest.register_tickers(draft, incoming)

    existing = draft.read_keys(DELIVERED_BARS, incoming.select(*BAR_KEYS))
    first_and_last = upsert.outermost_ends(
        incoming.unionByName(existing, allowMissingColumns=True),
        F.max("from_feed").alias("from_feed"),
        (F.count("from_feed") >= MAX_LOGGED_ROWS).alias("is_crowded"),
    )
    # A bar inserted by the feed must reflect its earliest delivery, which may arrive out of order.
    merged = ingest.upsert_bars(
        draft, upsert.with_measures(first_and_last), overwrite=F.col("from_feed")
    )
    keys_to_compact = merged.filter("is_crowded").select(*BAR_KEYS)
    from_feed = F.expr("coalesce(from_feed, outcome = 'inserted')")
    draft.replace_keys(
        DELIVERED_BARS, keys_to_compact, merged.withColumn("from_feed", from_feed)
    )


def _load_skipped_files(draft: Store, raw_dir: str) -> float:
    """Load files the stream skips and no earlier sweep loaded. Return the monotonic end time."""
    draft.create(_SWEPT_FILES)
    skipped = list_raw_files(draft.spark, raw_dir, only_unstreamed=True)
    unprocessed = skipped.join(draft.read(_SWEPT_FILES), "stored_name", "left_anti")
    if not unprocessed.isEmpty():
        _load_files(raw_dir, draft, draft.append(_SWEPT_FILES, unprocessed))
    return time.monotonic()


def _load_files(raw_dir: str, draft: Store, listing: DataFrame) -> None:
    parsed = ingest.quarantine_lines(
        draft, raw_files.parse_files(read_listed_files(listing, raw_dir))
    )
    new_tickers = ingest.register_tickers(draft, raw_files.loaded_symbols(parsed))
    merged = ingest.merge_lines(draft, raw_files.accepted_lines(parsed))

    inserted = merged.filter("outcome = 'inserted'").groupBy("symbol").count()
    loaded = raw_files.load_report(parsed).filter("status = 'loaded'")
    loaded = loaded.join(inserted, "symbol", "left").join(new_tickers, "symbol", "left")
    counts = loaded.selectExpr(
        "symbol",
        "id IS NOT NULL AS is_new",
        "accepted_lines",
        " + ".join(f"{fault}_lines" for fault in raw_files.LINE_FAULTS)
        + " AS rejected_lines",
        "coalesce(count, 0) AS inserted_bars",
    )
    draft.append(LOADED_FILES, counts)
