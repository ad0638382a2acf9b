"""Daily log returns of individual tickers and of the whole universe.

Missing closes are handled in one of two ways. With *per-symbol* alignment, a return is computed
from the ticker's own previous positive close, skipping gaps. With *strict* alignment, a group of
tickers shares one calendar, the union of their bar dates. A date is kept only if every ticker has
a positive close on it and on the previous date, so one missing close drops two dates for the group.

Strict alignment never has to build that calendar. Define a *step* as two consecutive bars of a
ticker, both with positive closes. If all tickers share a step, none has a bar in between, so its
two dates are adjacent in the shared calendar; the converse also holds. A date is therefore kept
exactly when the ticker count of a step ending on it equals the group size, a simple aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.series import TICKER_KEYS, join_by_date
from riskframe.session import get_parallelism

STRICT = "strict"
PER_SYMBOL = "per_symbol"
ALIGNMENTS = (STRICT, PER_SYMBOL)


def is_strict(align: str) -> bool:
    if align not in ALIGNMENTS:
        raise ValueError(f"align must be one of {ALIGNMENTS}, got {align!r}")
    return align == STRICT


def compute_return_steps(
    bars: DataFrame, keys: Sequence[str] = TICKER_KEYS, with_entries: bool = False
) -> DataFrame:
    """Return the bars that end a step, adding ``previous_date`` and ``log_return``.

    ``with_entries`` adds an entry step with null dates and return for each ticker's first bar.
    Every ticker has one, so counting rows per step also yields the total ticker count.
    """
    partitioned = bars.repartition(get_parallelism(bars.sparkSession), *keys)
    return compute_steps_within_partitions(partitioned, keys, with_entries)


def compute_steps_within_partitions(
    bars: DataFrame, keys: Sequence[str], with_entries: bool = False
) -> DataFrame:
    """Like :func:`compute_return_steps`, but without a shuffle.

    Expects ``bars`` to be already partitioned by a subset of ``keys``.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY price_date)"
    lagged = bars.selectExpr(
        "*",
        f"lag(price_date) {over_clause} AS previous_date",
        f"lag(DOUBLE(close_price)) {over_clause} AS previous_close",
    )
    is_step = "close_price > 0 AND previous_close > 0"
    if with_entries:
        is_step += " OR previous_date IS NULL"
        lagged = lagged.withColumn(
            "price_date", F.expr("nvl2(previous_date, price_date, NULL)")
        )
    return lagged.filter(is_step).selectExpr(
        *bars.columns,
        "previous_date",
        "ln(DOUBLE(close_price) / previous_close) AS log_return",
    )


def compute_log_returns(
    bars: DataFrame, keys: Sequence[str] = TICKER_KEYS, align: str = PER_SYMBOL
) -> DataFrame:
    """Add ``previous_date`` and ``log_return``, keeping only bars that have a return."""
    if is_strict(align):
        return join_by_date(
            compute_return_steps(bars, keys), aggregate_aligned_dates(bars, keys)
        )
    return compute_return_steps(bars.filter("close_price > 0"), keys)


def aggregate_aligned_dates(
    bars: DataFrame, keys: Sequence[str] = TICKER_KEYS, *aggregates: Column
) -> DataFrame:
    """Return the dates where all tickers have a strictly aligned return, with any ``aggregates``."""
    n_tickers = bars.agg(F.count_distinct(*keys)).scalar()
    grouped_steps = compute_return_steps(bars, keys).groupBy(
        "price_date", "previous_date"
    )
    step_totals = grouped_steps.agg(F.count("*").alias("takers"), *aggregates)
    return step_totals.filter(F.col("takers") == n_tickers).drop(
        "previous_date", "takers"
    )


def complete_dates(bars: DataFrame, keys: Sequence[str] = TICKER_KEYS) -> DataFrame:
    """Count tickers without a positive close per bar date, and flag dates with an aligned return."""
    n_tickers = bars.agg(F.count_distinct(*keys)).scalar()
    close_counts = bars.groupBy("price_date").agg(
        F.count_if(F.col("close_price") > 0).alias("n_closes")
    )
    aligned_dates = aggregate_aligned_dates(bars, keys).withColumn(
        "aligned", F.lit(True)
    )
    return close_counts.join(aligned_dates, "price_date", "left").select(
        "price_date",
        "n_closes",
        (n_tickers - F.col("n_closes")).alias("n_missing"),
        (F.col("n_closes") == n_tickers).alias("is_complete"),
        F.col("aligned").isNotNull().alias("has_return"),
    )


def compute_market_returns(returns: DataFrame) -> DataFrame:
    """Compute the equal-weighted mean return across all tickers for each date."""
    return returns.groupBy("price_date").agg(F.avg("log_return").alias("market_return"))
