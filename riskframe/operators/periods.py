"""Per-period summaries of a ticker's closes, used to compute metrics without rereading the closes.

Each summary depends only on its own period, so a new or late-arriving bar updates one summary
regardless of history length. Returns across period boundaries are derived from adjacent summaries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions import statistics as stats
from riskframe.operators.features import VOLATILITY_WINDOW
from riskframe.operators.series import TICKER_KEYS, window_by_date
from riskframe.schemas import PRICE_TYPE
from riskframe.session import get_parallelism

PERIOD_KEYS = (*TICKER_KEYS, "period")

# Count, mean and sum of squared deviations of a sample.
MOMENTS_TYPE = "struct<n:bigint,mean:double,squares:double>"

# A period's return moments, first close, latest closes (newest first) and last date.
SUMMARY_TYPE = f"struct<inside:{MOMENTS_TYPE},first_close:double,latest_closes:array<double>,last_date:date>"

# A period's first two closes and its last close, ordered by date.
BOUNDARY_CLOSES_TYPE = f"array<struct<price_date:date,close_price:{PRICE_TYPE}>>"


def update_period_summaries(
    stored_summaries: DataFrame, closes: DataFrame
) -> DataFrame:
    """Upsert period summaries and return each ticker's ``periods``, newest first.

    ``stored_summaries`` is a previous result. ``closes`` must contain every positive close of the
    tickers and periods to recompute, with a ``period`` that increases with ``price_date``.
    Duplicates are allowed.
    """
    daily_close = "struct(price_date, DOUBLE(close_price) AS close) AS day"
    combined = closes.selectExpr(*PERIOD_KEYS, daily_close).unionByName(
        stored_summaries.selectExpr(*TICKER_KEYS, "inline(periods)"),
        allowMissingColumns=True,
    )
    grouped = (
        combined.repartition(get_parallelism(combined.sparkSession), *TICKER_KEYS)
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.expr("sort_array(collect_set(day), false) AS days"),
            F.expr("first(summary, true) AS summary"),
        )
    )
    new_summary = (
        f"struct({moments_sql(_log_returns_sql('days.close'))}, element_at(days, -1).close,"
        f" slice(days.close, 1, {VOLATILITY_WINDOW + 1}), days[0].price_date)"
    )
    summary = (
        f"IF(size(days) > 0, CAST({new_summary} AS {SUMMARY_TYPE}), summary) AS summary"
    )
    sorted_periods = F.expr(
        "sort_array(collect_list(struct(period, summary)), false) AS periods"
    )
    return (
        grouped.selectExpr(*PERIOD_KEYS, summary)
        .groupBy(*TICKER_KEYS)
        .agg(sorted_periods)
    )


def with_running_risk(summaries: DataFrame) -> DataFrame:
    """Add each ticker's running risk metrics to the output of :func:`update_period_summaries`.

    A ticker with a single close has ``n_returns`` 0 and null metrics.
    """
    boundary_return = (
        "ln(p.summary.first_close / get(periods, i + 1).summary.latest_closes[0])"
    )
    boundary_returns = f"array_compact(transform(periods, (p, i) -> {boundary_return}))"
    latest_closes = (
        f"slice(flatten(periods.summary.latest_closes), 1, {VOLATILITY_WINDOW + 1})"
    )
    merged = summaries.selectExpr(
        "*",
        f"{moments_sql(boundary_returns, others='periods.summary.inside')} AS whole",
        f"{moments_sql(_log_returns_sql(latest_closes))} AS latest",
    )
    mean = F.when(F.col("whole.n") > 0, F.col("whole.mean"))
    stddev = deviation("whole")
    return merged.select(
        *summaries.columns,
        F.col("whole.n").alias("n_returns"),
        F.expr("periods[0].summary.last_date AS last_date"),
        F.when(F.col("latest.n") == VOLATILITY_WINDOW, deviation("latest")).alias(
            "rolling_vol"
        ),
        (mean + stats.normal_quantile(0.95) * stddev).alias("parametric_var_95"),
        stats.annualised_sharpe_ratio(mean, stddev, stats.RISK_FREE_RATE).alias(
            "sharpe_ratio"
        ),
    )


def edges(closes: Column) -> Column:
    """Aggregate (date, close) structs into a ``BOUNDARY_CLOSES_TYPE`` array, ignoring nulls."""
    sorted_closes = F.sort_array(F.collect_set(closes))
    return F.array_union(F.slice(sorted_closes, 1, 2), F.slice(sorted_closes, -1, 1))


def surroundings(edges_column: str) -> Column:
    """Return the last close before each period and the first two closes after it.

    Requires the boundary closes of all of a ticker's periods. Combined with a period's own closes,
    the result is enough to compute the first return on or after any date in that period.
    """
    ticker_window = window_by_date(TICKER_KEYS, "period")
    preceding = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    following = ticker_window.rowsBetween(1, Window.unboundedFollowing)
    closes_before, closes_after = (
        F.flatten(F.collect_list(edges_column).over(w)) for w in (preceding, following)
    )
    return F.concat(F.slice(closes_before, -1, 1), F.slice(closes_after, 1, 2))


def moments_sql(values: str, others: str = "array()") -> str:
    """Build SQL for the moments of the ``values`` array, merged with the moments in ``others``.

    Uses the pairwise update of Chan, Golub and LeVeque (1983), which avoids catastrophic
    cancellation and gives exactly zero variance for constant values.
    """
    partial_moments = f"concat({others}, transform({values}, v -> CAST(struct(1, v, 0) AS {MOMENTS_TYPE})))"
    delta = "(b.mean - a.mean)"
    weight = "(b.n / greatest(a.n + b.n, 1))"
    sum_squares = f"a.squares + b.squares + {delta} * {delta} * a.n * {weight}"
    merged = f"struct(a.n + b.n AS n, a.mean + {delta} * {weight} AS mean, {sum_squares} AS squares)"
    return f"aggregate({partial_moments}, CAST(struct(0, 0, 0) AS {MOMENTS_TYPE}), (a, b) -> {merged})"


def deviation(moments_column: str) -> Column:
    """Compute the sample standard deviation from a ``MOMENTS_TYPE`` column."""
    return F.expr(f"sqrt(try_divide({moments_column}.squares, {moments_column}.n - 1))")


def _log_returns_sql(closes: str) -> str:
    """Build SQL for the log returns of an array of closes ordered newest first."""
    current, previous = (
        f"slice({closes}, {start}, size({closes}) - 1)" for start in (1, 2)
    )
    return f"zip_with({current}, {previous}, (close, before) -> ln(close / before))"
