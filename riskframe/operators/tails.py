"""Incremental state for exact historical VaR: each portfolio's return count and lowest returns.

This *tail* holds about 5% of the history, and new returns can be merged into it. It buffers a few
more returns than the VaR needs, because the required size grows with the history (Yi et al.,
"Efficient maintenance of materialized top-k views", 2003).

``sums`` always holds a portfolio's aggregates per return interval, including member entry rows.
Each row has a ``portfolio_return`` and a count of contributing members (``takers``). A row counts
as a return if it has a date and all members contribute to it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions import statistics as stats
from riskframe.operators.risk import CONFIDENCE_LEVELS, var_columns
from riskframe.operators.series import PORTFOLIO_KEYS

# Extra returns buffered per tail. Each covers twenty days, even if no new return enters the tail.
RESERVE = 16

COLUMNS = {
    "portfolio_id": "bigint",
    "n_members": "bigint",
    "n_returns": "bigint",
    "latest": "struct<price_date:date,portfolio_return:double>",
    "lowest": "array<double>",
}


def compute_return_tails(sums: DataFrame) -> DataFrame:
    """Compute each portfolio's tail from all of its ``sums``. It is empty if there are no returns."""
    with_counts = sums.withColumn(
        "n_members", F.max("takers").over(Window.partitionBy(*PORTFOLIO_KEYS))
    )
    return _trim_tails(
        with_counts.groupBy(*PORTFOLIO_KEYS, "n_members").agg(*_return_aggregates())
    )


def update_return_tails(tails: DataFrame, changed_sums: DataFrame) -> DataFrame:
    """Incrementally update ``tails`` from ``changed_sums``, which must include ``old_takers``.

    A portfolio is omitted if it needs a full recompute: it has no tail yet, it gains a member, one
    of its returns is retracted, or its reserve is exhausted.
    """
    changes = changed_sums.join(
        tails.select(*PORTFOLIO_KEYS, "n_members"), "portfolio_id"
    )
    updates = changes.groupBy(*PORTFOLIO_KEYS).agg(
        F.struct(*_return_aggregates()).alias("added"),
        F.expr("any(price_date IS NULL OR old_takers = n_members) AS is_disturbed"),
    )
    # A truncated tail cannot accept a return above its maximum: lower ones may have been dropped.
    tail_predicate = "size(lowest) = n_returns OR r <= try_element_at(lowest, -1)"
    merged = tails.join(updates.filter("NOT is_disturbed"), "portfolio_id").selectExpr(
        *("portfolio_id", "n_members", "n_returns + added.n_returns AS n_returns"),
        "greatest(latest, added.latest) AS latest",
        f"sort_array(lowest || filter(added.lowest, r -> {tail_predicate})) AS lowest",
    )
    return _trim_tails(
        merged.filter(F.size("lowest") >= F.least(_required_tail_size(), "n_returns"))
    )


def compute_latest_risk(tails: DataFrame) -> DataFrame:
    """Compute the latest return and historical VaR for each portfolio with at least one return."""
    return tails.filter("n_returns > 0").select(
        "portfolio_id",
        "n_returns",
        F.col("latest.price_date").alias("last_date"),
        F.col("latest.portfolio_return").alias("last_return"),
        *var_columns(F.col("lowest"), F.col("n_returns")),
    )


def _return_aggregates() -> list[Column]:
    is_return = F.expr("takers = n_members AND price_date IS NOT NULL")
    return [
        F.count_if(is_return).alias("n_returns"),
        F.max(F.when(is_return, F.struct("price_date", "portfolio_return"))).alias(
            "latest"
        ),
        stats.collect_sorted_values(F.when(is_return, F.col("portfolio_return"))).alias(
            "lowest"
        ),
    ]


def _required_tail_size() -> Column:
    tail_fraction = stats.tail_probability(min(CONFIDENCE_LEVELS) / 100)
    return F.ceil((F.col("n_returns") - 1) * tail_fraction).cast("int") + 1


def _trim_tails(tails: DataFrame) -> DataFrame:
    return tails.withColumn(
        "lowest", F.slice("lowest", 1, _required_tail_size() + RESERVE)
    )
