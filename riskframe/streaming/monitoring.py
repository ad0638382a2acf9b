"""Hourly health metrics for the vendor feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.dates import dates_of, is_in_dates, utc_date, utc_hour
from riskframe.schemas import Table
from riskframe.sources.store import Store
from riskframe.streaming.runner import start_job

# A bar is late if it is fetched more than this many days after its date.
LATE_AFTER_DAYS = 1

FEED_HOURS = Table(
    "feed_hours",
    {
        "window_start": "timestamp",
        **dict.fromkeys(
            ("deliveries", "symbols", "late_bars", "missing_closes"), "bigint"
        ),
        "newest_date": "date",
    },
    key=("window_start",),
)

# The delivery fields needed for the metrics. A replay in a later batch adds a duplicate row.
FEED_ARRIVALS = Table(
    "feed_arrivals",
    {
        "fetch_date": "date",
        "window_start": "timestamp",
        "delivery_id": "bigint",
        "symbol": "string",
        "price_date": "date",
        "lacks_close": "boolean",
    },
    file_order=("fetch_date",),
    dated_by="fetch_date",
)


def start_feed_freshness(
    store: Store, feed: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of deliveries, symbols, late bars and missing closes per UTC hour.

    Without a watermark, stateful deduplication would retain every delivery id indefinitely. A
    replay has the same fetch time as its original, though, so it is enough to log arrivals and
    recompute the hours that each batch affects.
    """
    arrivals = feed.withColumns(
        {
            "fetch_date": utc_date(F.col("fetched_at")),
            "window_start": utc_hour(F.col("fetched_at")),
            "lacks_close": F.col("close_price").isNull() | F.isnan("close_price"),
        }
    )
    conformed = FEED_ARRIVALS.conform(arrivals)
    return start_job(
        store,
        FEED_HOURS,
        conformed,
        _update_hourly_counts,
        trigger_interval,
        [FEED_ARRIVALS],
    )


def _update_hourly_counts(draft: Store, batch: DataFrame) -> None:
    appended = draft.append(FEED_ARRIVALS, batch.distinct())
    fetch_dates = dates_of(appended, "fetch_date")
    arrivals = draft.read(FEED_ARRIVALS, near=appended).filter(
        is_in_dates(fetch_dates, "fetch_date")
    )
    # Broadcast the hours: their number is bounded, and shuffling by hour would skew on busy hours.
    affected_hours = appended.select("window_start").distinct()
    deliveries = arrivals.join(
        F.broadcast(affected_hours), "window_start", "left_semi"
    ).distinct()
    hourly_metrics = deliveries.groupBy("window_start").agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_if(F.datediff("fetch_date", "price_date") > LATE_AFTER_DAYS).alias(
            "late_bars"
        ),
        F.count_if("lacks_close").alias("missing_closes"),
        F.max("price_date").alias("newest_date"),
    )
    draft.replace_keys(FEED_HOURS, affected_hours, hourly_metrics)
