"""Streaming jobs that maintain ticker and portfolio risk metrics from stored price bars.

A late bar changes returns in the middle of a price history, so closes are appended to log tables
instead of being held in streaming state. Each micro-batch reads back only the periods for which it
contains bars. For all other periods, the ticker job uses per-period summaries, and the portfolio
job uses their boundary closes and each portfolio's lowest returns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.dates import dates_of, build_date_index, is_in_dates
from riskframe.operators import periods, tails
from riskframe.operators.holdings import compute_net_positions
from riskframe.operators.portfolios import STEP_KEYS, PositionBook
from riskframe.operators.returns import compute_return_steps
from riskframe.operators.series import PORTFOLIO_KEYS, TICKER_KEYS, window_by_date
from riskframe.schemas import (
    DAILY_PRICES,
    PORTFOLIO_HOLDINGS,
    PRICE_TYPE,
    WEIGHT_TOTAL_TYPE,
    Table,
)
from riskframe.session import run_concurrently, materialize, get_parallelism
from riskframe.sources.store import Store
from riskframe.streaming.runner import (
    AffectedKeys,
    ensure_summary_table,
    read_periods,
    start_job,
    with_period,
)

CLOSE_COLUMNS = {"ticker_id": "bigint", "price_date": "date", "close_price": PRICE_TYPE}

TICKER_METRICS = Table(
    "ticker_figures",
    {
        "ticker_id": "bigint",
        "n_returns": "bigint",
        "last_date": "date",
        **dict.fromkeys(("rolling_vol", "parametric_var_95", "sharpe_ratio"), "double"),
        "periods": f"array<struct<period:date,summary:{periods.SUMMARY_TYPE}>>",
    },
    key=TICKER_KEYS,
    grouped_by="ticker_id",
)
TICKER_CLOSES = Table(
    "ticker_closes", CLOSE_COLUMNS, file_order=TICKER_KEYS, dated_by="price_date"
)

PORTFOLIO_BOARD = Table(
    "portfolio_risk_board",
    {
        "portfolio_id": "bigint",
        "n_returns": "bigint",
        "last_date": "date",
        **dict.fromkeys(("last_return", "var_95", "var_99"), "double"),
    },
    key=PORTFOLIO_KEYS,
    grouped_by="portfolio_id",
)
PORTFOLIO_BOARD_CLOSES = Table(
    "portfolio_risk_closes",
    CLOSE_COLUMNS,
    file_order=TICKER_KEYS,
    dated_by="price_date",
)
_CLOSE_BOUNDARIES = Table(
    "portfolio_risk_period_edges",
    {"ticker_id": "bigint", "period": "date", "edges": periods.BOUNDARY_CLOSES_TYPE},
    key=periods.PERIOD_KEYS,
    file_order=TICKER_KEYS,
    dated_by="period",
)
_RETURN_TAILS = Table(
    "portfolio_risk_tails",
    tails.COLUMNS,
    key=PORTFOLIO_KEYS,
    file_order=PORTFOLIO_KEYS,
    grouped_by="portfolio_id",
)

# One row per step (pair of dates) common to all of a portfolio's members at write time, with the
# member count and the sum of their weighted returns. The sum is a valid portfolio return only while
# that count still covers all members.
PORTFOLIO_STEPS = Table(
    "portfolio_risk_steps",
    {
        "portfolio_id": "bigint",
        **dict.fromkeys(STEP_KEYS, "date"),
        "portfolio_return": "double",
        "takers": "bigint",
    },
    key=(*PORTFOLIO_KEYS, *STEP_KEYS),
    file_order=PORTFOLIO_KEYS,
    grouped_by="portfolio_id",
    dated_by="price_date",
)

# The positions used for those sums, stored twice to support lookups by ticker and by portfolio.
_POSITIONS_BY_TICKER = Table(
    "portfolio_risk_positions",
    {"portfolio_id": "bigint", "ticker_id": "bigint", "weight": WEIGHT_TOTAL_TYPE},
    file_order=TICKER_KEYS,
    grouped_by="ticker_id",
)
_POSITIONS_BY_PORTFOLIO = Table(
    "portfolio_risk_portfolios",
    _POSITIONS_BY_TICKER.columns,
    file_order=PORTFOLIO_KEYS,
    grouped_by="portfolio_id",
)


def start_ticker_risk(
    store: Store, bars: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each ticker's volatility, parametric VaR and Sharpe ratio."""
    closes = bars.filter("close_price > 0")
    return start_job(
        store,
        TICKER_METRICS,
        closes,
        _update_tickers,
        trigger_interval,
        [TICKER_CLOSES],
    )


def read_ticker_board(store: Store) -> DataFrame:
    """Read the metrics published by :func:`start_ticker_risk` for tickers that have returns."""
    return store.read(TICKER_METRICS).filter("n_returns > 0").drop("periods")


def start_portfolio_risk(
    store: Store, bars: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each portfolio's latest return and historical VaR.

    Positions are snapshotted the first time the job starts.

    A bar can change returns only on its own date and on its ticker's next date. Each micro-batch
    re-aggregates those dates for the affected portfolios, using their members' closes in those
    periods, and writes the returns that changed. New returns are merged into a portfolio's tail
    incrementally; its full history of sums is read only if ``tails.update_return_tails`` cannot
    merge them.
    """
    with store.transaction() as draft:
        ensure_summary_table(
            draft,
            _CLOSE_BOUNDARIES,
            PORTFOLIO_BOARD_CLOSES,
            _aggregate_close_boundaries,
        )
        draft.create(_RETURN_TAILS)
        if not draft.has(_POSITIONS_BY_TICKER):
            draft.create(PORTFOLIO_STEPS)
            draft.replace(
                _POSITIONS_BY_TICKER,
                compute_net_positions(draft.read(PORTFOLIO_HOLDINGS)),
            )
        if not draft.has(_POSITIONS_BY_PORTFOLIO):
            draft.replace(_POSITIONS_BY_PORTFOLIO, draft.read(_POSITIONS_BY_TICKER))
    log_tables = [PORTFOLIO_BOARD_CLOSES]
    return start_job(
        store, PORTFOLIO_BOARD, bars, _update_portfolios, trigger_interval, log_tables
    )


def _update_tickers(draft: Store, batch: DataFrame) -> None:
    incoming_closes = with_period(materialize(TICKER_CLOSES.conform(batch)))
    stored_closes = read_periods(
        draft, TICKER_CLOSES, incoming_closes.select(*periods.PERIOD_KEYS)
    )

    def update_metrics(stored_metrics: DataFrame) -> DataFrame:
        return periods.with_running_risk(
            periods.update_period_summaries(
                stored_metrics, stored_closes.unionByName(incoming_closes)
            )
        )

    writes = [
        lambda: draft.append(TICKER_CLOSES, incoming_closes),
        lambda: draft.rewrite(TICKER_METRICS, incoming_closes, update_metrics),
    ]
    run_concurrently(draft.spark, writes)


def _update_portfolios(draft: Store, batch: DataFrame) -> None:
    incoming_closes = materialize(PORTFOLIO_BOARD_CLOSES.conform(batch))
    affected_tickers = AffectedKeys(incoming_closes, "ticker_id")
    lookups = [
        lambda: _combine_with_stored_closes(draft, incoming_closes, affected_tickers),
        lambda: _read_affected_positions(draft, affected_tickers),
    ]
    closes, book = run_concurrently(draft.spark, lookups)
    changed_sums = _compute_changed_sums(draft, book, closes)
    boundaries = _aggregate_close_boundaries(
        closes, F.bool_or("is_new").alias("has_new")
    ).filter("has_new")
    writes = [
        lambda: draft.append(PORTFOLIO_BOARD_CLOSES, closes.filter("is_new")),
        lambda: draft.upsert(_CLOSE_BOUNDARIES, materialize(boundaries)),
        lambda: _update_portfolio_board(draft, materialize(changed_sums)),
    ]
    run_concurrently(draft.spark, writes)


def _combine_with_stored_closes(
    draft: Store, incoming_closes: DataFrame, affected_tickers: AffectedKeys
) -> DataFrame:
    """Union incoming and surrounding stored closes, deduplicate, and flag new rows with ``is_new``.

    Periods with no incoming close are represented by their boundary closes. ``is_moved`` marks a
    close whose return step changed because either it or the previous close is new.
    """
    affected_periods = with_period(incoming_closes).select(*periods.PERIOD_KEYS)
    boundary_closes = affected_tickers.read(draft, _CLOSE_BOUNDARIES).select(
        *TICKER_KEYS, F.inline("edges")
    )
    stored_closes = (
        read_periods(draft, PORTFOLIO_BOARD_CLOSES, affected_periods)
        .select(*CLOSE_COLUMNS)
        .union(boundary_closes)
    )
    combined = stored_closes.selectExpr("*", "false AS is_new").union(
        incoming_closes.selectExpr("*", "true")
    )
    grouped_by_key = combined.repartition(
        get_parallelism(draft.spark), *TICKER_KEYS
    ).groupBy(*DAILY_PRICES.key)
    deduplicated = grouped_by_key.agg(F.expr("min(struct(is_new, close_price)) AS bar"))
    step_changed = F.col("bar.is_new") | F.lag("bar.is_new", default=False).over(
        window_by_date(TICKER_KEYS)
    )
    return materialize(
        deduplicated.select(*DAILY_PRICES.key, "bar.*", step_changed.alias("is_moved"))
    )


def _read_affected_positions(
    draft: Store, affected_tickers: AffectedKeys
) -> PositionBook:
    """Read all positions of the portfolios that hold any of the ``affected_tickers``."""
    affected_portfolios = AffectedKeys(
        affected_tickers.read(draft, _POSITIONS_BY_TICKER), "portfolio_id"
    )
    return PositionBook(
        materialize(affected_portfolios.read(draft, _POSITIONS_BY_PORTFOLIO))
    )


def _aggregate_close_boundaries(closes: DataFrame, *totals: Column) -> DataFrame:
    boundaries = periods.edges(F.struct("price_date", "close_price")).alias("edges")
    return with_period(closes).groupBy(*periods.PERIOD_KEYS).agg(boundaries, *totals)


def _compute_changed_sums(
    draft: Store, book: PositionBook, closes: DataFrame
) -> DataFrame:
    """Compute the step sums changed by the new closes.

    ``old_takers`` is the stored member count, or 0 if the sum is not stored yet. A retracted sum has
    ``takers`` of 0. While bars are missing, steps shared by only some members far outnumber the
    returns, so they are filtered out in the task that aggregates them.
    """
    changed_dates = dates_of(closes.filter("is_moved"))
    affected_periods = (
        with_period(build_date_index(draft.spark, changed_dates))
        .select("period")
        .distinct()
    )
    period_starts = F.broadcast(affected_periods.toDF("price_date"))
    held_tickers = AffectedKeys(book.positions, "ticker_id")
    affected_portfolios = AffectedKeys(book.positions, "portfolio_id")
    boundaries = held_tickers.read(draft, _CLOSE_BOUNDARIES)
    boundary_closes = boundaries.join(
        F.broadcast(affected_periods), "period", "left_anti"
    ).select(*TICKER_KEYS, F.inline("edges"))
    stored_closes = draft.read(PORTFOLIO_BOARD_CLOSES, near=period_starts)
    bars = stored_closes.union(boundary_closes).union(
        closes.filter("is_new").select(*CLOSE_COLUMNS)
    )
    recomputed_sums = _compute_common_step_sums(
        book, held_tickers.among(bars), changed_dates
    )

    partition_keys = affected_portfolios.keys.crossJoin(period_starts)
    stored_returns = affected_portfolios.among(
        draft.read(PORTFOLIO_STEPS, near=partition_keys).filter(
            is_in_dates(changed_dates)
        )
    )
    entry_counts = (
        book.members(boundaries)
        .groupBy(*PORTFOLIO_KEYS)
        .agg(F.count("*").alias("takers"))
    )
    stored_counts = stored_returns.unionByName(
        entry_counts, allowMissingColumns=True
    ).selectExpr(*PORTFOLIO_STEPS.key, "DOUBLE(NULL)", "0L", "takers AS old_takers")
    combined = recomputed_sums.selectExpr(
        *PORTFOLIO_STEPS.columns, "0L AS old_takers"
    ).union(stored_counts.repartition(get_parallelism(draft.spark), *PORTFOLIO_KEYS))
    totals = (
        F.sum(name).alias(name) for name in ("portfolio_return", "takers", "old_takers")
    )
    return (
        combined.groupBy(*PORTFOLIO_STEPS.key)
        .agg(*totals)
        .filter("takers != old_takers")
    )


def _compute_common_step_sums(
    book: PositionBook, bars: DataFrame, dates: list[str]
) -> DataFrame:
    """Aggregate each portfolio's entry step and its steps ending on ``dates`` that all members share."""
    steps = compute_return_steps(bars, with_entries=True).filter(
        F.isnull("price_date") | is_in_dates(dates)
    )
    member_days = book.member_days(steps, "previous_date", "log_return")
    step_sums = book.sum_members(
        member_days,
        STEP_KEYS,
        {"portfolio_return": "weight * log_return", "takers": "1"},
    )
    n_members = F.max("takers").over(Window.partitionBy(*PORTFOLIO_KEYS))
    return step_sums.withColumn("n_members", n_members).filter("takers = n_members")


def _update_portfolio_board(draft: Store, changed_sums: DataFrame) -> None:
    """Write the changed sums, appending new ones, and refresh the affected portfolios' metrics."""
    affected_portfolios = AffectedKeys(changed_sums, "portfolio_id")
    superseded_keys = changed_sums.filter("old_takers > 0").select(*PORTFOLIO_STEPS.key)
    merged_tails, _ = run_concurrently(
        draft.spark,
        [
            lambda: materialize(
                tails.update_return_tails(
                    affected_portfolios.read(draft, _RETURN_TAILS), changed_sums
                )
            ),
            lambda: draft.replace_keys(
                PORTFOLIO_STEPS, superseded_keys, changed_sums.filter("takers > 0")
            ),
        ],
    )
    portfolios_to_recompute = AffectedKeys(
        affected_portfolios.keys.join(merged_tails, "portfolio_id", "left_anti"),
        "portfolio_id",
    )
    updated_tails = materialize(
        merged_tails.union(
            tails.compute_return_tails(
                portfolios_to_recompute.read(draft, PORTFOLIO_STEPS)
            )
        )
    )
    metrics = tails.compute_latest_risk(updated_tails)
    writes = [
        lambda: draft.upsert(_RETURN_TAILS, updated_tails),
        lambda: draft.replace_keys(
            PORTFOLIO_BOARD, updated_tails.select(*PORTFOLIO_KEYS), metrics
        ),
    ]
    run_concurrently(draft.spark, writes)
