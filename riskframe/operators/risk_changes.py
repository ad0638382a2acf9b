"""Attribution of the change in a portfolio's Value-at-Risk between runs.

Changes are applied in sequence: corrected closes, then new bars, then new weights. Each state is
aligned independently, since a correction or a new bar can also remove dates from a portfolio's
series. Metrics are rounded to the risk history's precision, so the effects sum exactly to the
total change.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.portfolios import STEP_KEYS, PositionBook
from riskframe.operators.returns import compute_steps_within_partitions
from riskframe.operators.risk import CONFIDENCE_LEVELS, risk_summary
from riskframe.operators.series import PORTFOLIO_KEYS, TICKER_KEYS
from riskframe.schemas import DAILY_PRICES
from riskframe.session import materialize, get_parallelism

EFFECT_COLUMNS = ("correction_effect", "new_bar_effect", "weight_effect")

_METRIC_TYPE = "decimal(18,6)"

# One bit flag per price version. Each state maps to a price version and a weight column.
_STORED, _CORRECTED, _MERGED = _VERSIONS = 1, 2, 4
_STATES = {
    "stored": (_STORED, "old_weight"),
    "corrected": (_CORRECTED, "old_weight"),
    "extended": (_MERGED, "old_weight"),
    "reweighted": (_MERGED, "weight"),
}


def attribute_var_change(
    prices: DataFrame, incoming: DataFrame, positions: DataFrame
) -> DataFrame:
    """Decompose the change in historical VaR from merging ``incoming`` bars and updating weights.

    ``incoming`` has one row per ticker and date, and ``positions`` has both ``old_weight`` and
    ``weight``. Returns one row per portfolio and confidence level. A state without returns has a
    null VaR, which makes both adjacent effects null.
    """
    book = PositionBook(materialize(positions))
    states = list(_STATES)
    held_tickers = book.positions.select("ticker_id").distinct()
    returns = _compute_returns_by_state(
        book, _build_versioned_steps(prices, incoming, held_tickers)
    )
    summaries = risk_summary(returns, (*PORTFOLIO_KEYS, "state"))
    rounded_vars = (
        F.expr(f"CAST(var_{n} AS {_METRIC_TYPE}) AS var_{n}") for n in CONFIDENCE_LEVELS
    )
    by_portfolio = summaries.groupBy(*PORTFOLIO_KEYS).pivot("state", states)
    pivoted = by_portfolio.agg(
        F.first(F.struct("n_returns", *rounded_vars), ignorenulls=True)
    )

    def build_attribution(level: int) -> Column:
        state_vars = [F.col(f"{state}.var_{level}") for state in states]
        transitions = zip(EFFECT_COLUMNS, state_vars, state_vars[1:])
        return F.struct(
            F.lit(level).alias("confidence_pct"),
            F.zeroifnull(f"{states[0]}.n_returns").alias("returns_before"),
            F.zeroifnull(f"{states[-1]}.n_returns").alias("returns_after"),
            state_vars[0].alias("var_before"),
            *(
                (after - before).cast(_METRIC_TYPE).alias(name)
                for name, before, after in transitions
            ),
            state_vars[-1].alias("var_after"),
        )

    all_portfolios = (
        book.positions.select(*PORTFOLIO_KEYS)
        .distinct()
        .join(pivoted, "portfolio_id", "left")
    )
    return all_portfolios.select(
        *PORTFOLIO_KEYS, F.inline(F.array(*map(build_attribution, CONFIDENCE_LEVELS)))
    )


def _build_versioned_steps(
    prices: DataFrame, incoming: DataFrame, held_tickers: DataFrame
) -> DataFrame:
    """Build the distinct return steps of ``held_tickers``, each with a ``versions`` bitmask.

    Most steps are identical in all price versions, so they are joined to positions only once.
    """
    join_keys = list(DAILY_PRICES.key)
    old, new = (
        bars.select(*join_keys, F.struct("close_price").alias(side))
        for side, bars in {"old": prices, "new": incoming}.items()
    )
    joined = old.join(new, join_keys, "full").join(
        held_tickers, "ticker_id", "left_semi"
    )
    bars = (
        joined.repartition(get_parallelism(prices.sparkSession), *TICKER_KEYS)
        .withColumn("version", F.explode(F.lit(list(_VERSIONS))))
        .filter(f"version = {_MERGED} OR old IS NOT NULL")
    )
    close_expr = (
        f"IF(version = {_STORED}, old, coalesce(new, old)).close_price AS close_price"
    )
    closes = bars.selectExpr(*join_keys, "version", close_expr)
    steps = compute_steps_within_partitions(
        closes, (*TICKER_KEYS, "version"), with_entries=True
    )
    version_mask = F.bit_or("version").cast("byte").alias("versions")
    return steps.groupBy(*TICKER_KEYS, *STEP_KEYS, "log_return").agg(version_mask)


def _compute_returns_by_state(book: PositionBook, ticker_steps: DataFrame) -> DataFrame:
    """Compute each portfolio's strictly aligned returns for every ``state`` in a single pass."""
    member_days = book.member_days(
        ticker_steps, "previous_date", "log_return", "versions"
    )
    terms = {
        f"takers_{version}": f"IF(versions & {version} > 0, 1, 0)"
        for version in _VERSIONS
    }
    aligned_cols = []
    for state, (version, weight) in _STATES.items():
        terms[state] = f"IF(versions & {version} > 0, {weight} * log_return, NULL)"
        member_count = F.col(f"takers_{version}")
        is_common = member_count == F.max(member_count).over(
            Window.partitionBy(*PORTFOLIO_KEYS)
        )
        aligned_cols.append(F.when(is_common, F.col(state)).alias(state))
    sums = book.sum_members(member_days, STEP_KEYS, terms).select(
        *PORTFOLIO_KEYS, *aligned_cols
    )
    # Unlike an unpivot, this preserves the partitioning by portfolio.
    state_structs = (
        F.expr(f"struct('{s}' AS state, {s} AS portfolio_return)") for s in _STATES
    )
    by_state = sums.select(*PORTFOLIO_KEYS, F.inline(F.array(*state_structs)))
    return by_state.filter("portfolio_return IS NOT NULL")
