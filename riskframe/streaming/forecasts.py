"""Live forecasts, and alerts for price moves that far exceed their forecast."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.models.scoring import predict_windows
from riskframe.operators import periods, recent_windows, skew
from riskframe.operators.feed import get_accepted_deliveries, get_latest_deliveries
from riskframe.operators.forecasts import (
    find_forecast_breaches,
    filter_next_day_forecasts,
)
from riskframe.operators.recent_windows import SYMBOL
from riskframe.operators.returns import compute_log_returns
from riskframe.operators.series import TICKER_KEYS
from riskframe.schemas import (
    METRIC_TYPE,
    PRICE_TYPE,
    VOLATILITY_FORECASTS,
    VOLATILITY_MODELS,
    Table,
)
from riskframe.session import materialize
from riskframe.sources.partitions import period_start
from riskframe.sources.store import Store
from riskframe.streaming.risk import CLOSE_COLUMNS
from riskframe.streaming.runner import (
    AffectedKeys,
    ensure_summary_table,
    read_periods,
    start_job,
    with_period,
)

FORECAST_BOARD = Table(
    "forecast_board",
    {
        "symbol": "string",
        "feature_rows": "bigint",
        "forecast_date": "date",
        "predicted_volatility": "double",
    },
    key=SYMBOL,
    grouped_by="symbol",
)

# The latest delivery of each bar within each batch.
FORECAST_BOARD_BARS = Table(
    "forecast_board_bars",
    {
        "symbol": "string",
        "price_date": "date",
        "fetched_at": "timestamp",
        "delivery_id": "bigint",
        "close_price": PRICE_TYPE,
        "volume": "bigint",
    },
    file_order=SYMBOL,
    dated_by="price_date",
)

_VOLUME_SUMMARIES = Table(
    "forecast_board_volumes",
    recent_windows.SUMMARY_COLUMNS,
    key=recent_windows.PERIOD,
    file_order=SYMBOL,
    grouped_by="symbol",
)

BREACH_ALERTS = Table(
    "forecast_alerts",
    {
        "forecast_id": "bigint",
        "ticker_id": "bigint",
        "forecast_date": "date",
        "price_date": "date",
        "predicted_volatility": METRIC_TYPE,
        "realised": "double",
    },
    key=("forecast_id",),
    grouped_by="ticker_id",
    dated_by="forecast_date",
)

# Event log of both inputs. Each row is either a forecast or a close, with its date in event_date.
BREACH_EVENTS = Table(
    "alert_events",
    {**VOLATILITY_FORECASTS.columns, **CLOSE_COLUMNS, "event_date": "date"},
    file_order=TICKER_KEYS,
    dated_by="event_date",
)

# One row per ticker and period with events, holding the boundary closes other periods may need.
_PERIOD_BOUNDARIES = Table(
    "alert_period_edges",
    {"ticker_id": "bigint", "period": "date", "edges": periods.BOUNDARY_CLOSES_TYPE},
    key=periods.PERIOD_KEYS,
    grouped_by="ticker_id",
)


def start_forecast_board(
    store: Store,
    feed: DataFrame,
    model_store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update a symbol's forecast whenever the feed delivers one of its bars.

    Each batch uses the current models in the model store. A correction that invalidates a symbol's
    window deletes its forecast. A batch rereads only the periods it has bars for and those covering
    its symbols' latest windows; other periods contribute through their summaries.
    """
    ensure_summary_table(
        store, _VOLUME_SUMMARIES, FORECAST_BOARD_BARS, _summarize_volumes
    )
    process_batch = partial(_update_forecasts, model_store.root)
    logs = [FORECAST_BOARD_BARS]
    return start_job(
        store,
        FORECAST_BOARD,
        get_accepted_deliveries(feed),
        process_batch,
        trigger_interval,
        logs,
    )


def start_breach_alerts(
    store: Store,
    forecasts: DataFrame,
    bars: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one alert for each forecast that the following price move far exceeded.

    A stream-stream join could not retract a match when a late bar splits the underlying return.
    Instead, both streams are logged by period, and each batch recomputes the alerts of the periods
    it adds events to, and of adjacent periods whose surrounding closes it changes.
    """
    closes = bars.filter("close_price > 0").select(*CLOSE_COLUMNS)
    events = filter_next_day_forecasts(forecasts).unionByName(
        closes, allowMissingColumns=True
    )
    events = events.withColumn("event_date", F.coalesce("forecast_date", "price_date"))
    store.create(_PERIOD_BOUNDARIES)
    return start_job(
        store, BREACH_ALERTS, events, _update_alerts, trigger_interval, [BREACH_EVENTS]
    )


def _update_forecasts(model_root: str, draft: Store, batch: DataFrame) -> None:
    latest = get_latest_deliveries(FORECAST_BOARD_BARS.conform(batch))
    affected_periods = with_period(draft.append(FORECAST_BOARD_BARS, latest)).select(
        *recent_windows.PERIOD
    )
    new_summaries = materialize(
        _summarize_volumes(read_periods(draft, FORECAST_BOARD_BARS, affected_periods))
    )
    draft.upsert(_VOLUME_SUMMARIES, new_summaries)

    affected_symbols = AffectedKeys(new_summaries, "symbol")
    models = affected_symbols.read(draft.at(model_root), VOLATILITY_MODELS)
    summaries = affected_symbols.read(draft, _VOLUME_SUMMARIES).join(
        models, "symbol", "left_semi"
    )
    volume_stats = materialize(recent_windows.compute_volume_stats(summaries))
    recent_periods = volume_stats.selectExpr(
        "symbol", "explode(recent_periods) AS period"
    )
    bars = get_latest_deliveries(
        read_periods(draft, FORECAST_BOARD_BARS, recent_periods)
    )
    windows = recent_windows.build_latest_windows(bars, volume_stats)
    draft.replace_keys(
        FORECAST_BOARD, affected_symbols.keys, predict_windows(windows, models)
    )


def _summarize_volumes(logged: DataFrame) -> DataFrame:
    return recent_windows.summarize_volumes(with_period(get_latest_deliveries(logged)))


def _update_alerts(draft: Store, batch: DataFrame) -> None:
    period = period_start("event_date").alias("period")
    close = F.struct("price_date", "close_price").alias("close")
    affected_periods = _update_period_boundaries(
        draft, draft.append(BREACH_EVENTS, batch).select(*TICKER_KEYS, period, close)
    )

    event_log = draft.read(
        BREACH_EVENTS, near=affected_periods.selectExpr("period AS event_date")
    )
    events = skew.salted_join(
        event_log.select("*", period),
        affected_periods,
        periods.PERIOD_KEYS,
        "id",
        "left_semi",
    )
    adjacent_closes = affected_periods.select(*TICKER_KEYS, F.inline("surroundings"))
    closes = (
        events.select(*CLOSE_COLUMNS)
        .union(adjacent_closes)
        .filter("close_price > 0")
        .distinct()
    )
    forecasts = materialize(
        VOLATILITY_FORECASTS.conform(events).filter("id IS NOT NULL")
    )
    forecast_keys = forecasts.select(*TICKER_KEYS, "forecast_date").distinct()
    draft.replace_keys(
        BREACH_ALERTS,
        forecast_keys,
        find_forecast_breaches(forecasts, compute_log_returns(closes)),
    )


def _update_period_boundaries(draft: Store, new_events: DataFrame) -> DataFrame:
    """Update boundary closes and return the periods with new events or changed ``surroundings``."""
    tickers = new_events.select(*TICKER_KEYS).distinct()
    stored = draft.read_keys(_PERIOD_BOUNDARIES, tickers)
    stored_closes = stored.selectExpr(
        *periods.PERIOD_KEYS, "explode_outer(edges) AS close", "false AS is_new"
    )
    close = F.when(F.col("close.close_price") > 0, F.col("close"))
    merged = (
        stored_closes.union(new_events.selectExpr("*", "true"))
        .groupBy(*periods.PERIOD_KEYS)
        .agg(
            periods.edges(F.when(~F.col("is_new"), close)).alias("old_edges"),
            periods.edges(close).alias("edges"),
            F.max("is_new").alias("is_new"),
        )
    )
    old_adjacent, new_adjacent = map(periods.surroundings, ("old_edges", "edges"))
    columns = {
        "surroundings": new_adjacent,
        "is_due": F.col("is_new") | (old_adjacent != new_adjacent),
    }
    merged = materialize(merged.withColumns(columns))
    draft.replace_keys(_PERIOD_BOUNDARIES, tickers, merged)
    return merged.filter("is_due").select(*periods.PERIOD_KEYS, "surroundings")
