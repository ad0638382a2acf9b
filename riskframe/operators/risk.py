"""Value-at-Risk, Sharpe ratio and drawdown of return series.

Unless stated otherwise, ``returns`` is the output of ``portfolios.portfolio_returns``. It is already
partitioned by portfolio, so the aggregations and windows here add no shuffle, and quantiles can be
exact because a series has one value per date.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions import statistics as stats
from riskframe.functions.measures import equal_weight
from riskframe.operators.holdings import rebalance_equally
from riskframe.operators.portfolios import portfolio_returns
from riskframe.operators.returns import (
    aggregate_aligned_dates,
    is_strict,
    compute_log_returns,
)
from riskframe.operators.series import (
    PORTFOLIO_KEYS,
    TICKER_KEYS,
    as_of_join,
    window_by_date,
    pack_series,
)
from riskframe.schemas import WEIGHT_TOTAL_TYPE
from riskframe.session import materialize

# The confidence levels at which Value-at-Risk is published, in percent.
CONFIDENCE_LEVELS = (95, 99)

# Number of returns in the rolling Sharpe window: about one quarter.
ROLLING_SHARPE_WINDOW = 60

# The 95th percentile of the chi-squared distribution with one degree of freedom.
CHI_SQUARED_CRITICAL_VALUE = 3.841459


def var_columns(
    sorted_returns: Column, n_returns: Column | int | None = None, prefix: str = ""
) -> list[Column]:
    """Build the ``var_95`` and ``var_99`` columns from an array of returns sorted ascending."""
    return [
        stats.historical_var(sorted_returns, level / 100, n_returns).alias(
            f"{prefix}var_{level}"
        )
        for level in CONFIDENCE_LEVELS
    ]


def risk_summary(
    returns: DataFrame,
    keys: Sequence[str] = PORTFOLIO_KEYS,
    value_column: str = "portfolio_return",
    subjects: DataFrame | None = None,
    risk_free_rate: float = stats.RISK_FREE_RATE,
) -> DataFrame:
    """Compute historical VaR, parametric VaR and the Sharpe ratio over each series' full history.

    If ``subjects`` is given, every key in it gets a row, even if it has no returns.
    """
    return_col = F.col(value_column)
    grouped = returns.groupBy(*keys).agg(
        F.count(return_col).alias("n_returns"),
        stats.collect_sorted_values(return_col).alias("ascending"),
        stats.parametric_var(return_col).alias("parametric_var_95"),
        stats.sharpe_ratio(return_col, risk_free_rate).alias("sharpe_ratio"),
    )
    summary = grouped.select(
        *keys,
        "n_returns",
        *var_columns(F.col("ascending")),
        "parametric_var_95",
        "sharpe_ratio",
    )
    if subjects is None:
        return summary
    all_keys = subjects.select(*keys).distinct()
    return all_keys.join(summary, list(keys), "left").fillna({"n_returns": 0})


def compute_universe_risk(
    prices: DataFrame, tickers: DataFrame, align: str
) -> DataFrame:
    """Return a one-row :func:`risk_summary` for an equal-weight portfolio of all registered tickers.

    Strict alignment uses the stored four-decimal weight. Per-symbol alignment uses the exact
    weight, as it is meant for large universes where the stored weight would round to zero.
    """
    n_tickers = F.nullif(F.count("*"), F.lit(0))
    total = F.sum("log_return").alias("total")
    if is_strict(align):
        weight_expr = equal_weight(n_tickers).cast("double")
        sums = aggregate_aligned_dates(prices, TICKER_KEYS, total)
    else:
        weight_expr = 1 / n_tickers
        sums = compute_log_returns(prices).groupBy("price_date").agg(total)
    weight = tickers.agg(weight_expr).scalar()
    return risk_summary(
        sums.withColumn("portfolio_return", F.col("total") * weight), keys=()
    )


def compute_var_by_confidence(
    returns: DataFrame, levels: Sequence[int] = CONFIDENCE_LEVELS
) -> DataFrame:
    """Compute historical VaR, parametric VaR and expected shortfall per portfolio and level."""
    return_col = F.col("portfolio_return")
    sorted_returns = F.col("ascending")
    grouped = returns.groupBy("portfolio_id").agg(
        stats.collect_sorted_values(return_col).alias("ascending"),
        *[
            stats.parametric_var(return_col, level / 100).alias(f"normal_{level}")
            for level in levels
        ],
    )
    level_structs = [
        F.struct(
            F.lit(level).alias("confidence_pct"),
            stats.historical_var(sorted_returns, level / 100).alias("historical_var"),
            F.col(f"normal_{level}").alias("parametric_var"),
            stats.expected_shortfall(sorted_returns, level / 100).alias(
                "expected_shortfall"
            ),
        )
        for level in levels
    ]
    return grouped.select("portfolio_id", F.inline(F.array(*level_structs)))


def rolling_sharpe(
    returns: DataFrame,
    window: int = ROLLING_SHARPE_WINDOW,
    risk_free_rate: float = stats.RISK_FREE_RATE,
) -> DataFrame:
    """Compute the Sharpe ratio of the last ``window`` returns; null until the window is full.

    Spark recomputes a sliding window aggregate for every row, so the window is built from short
    blocks shared between rows. Its variance is the within-block plus the between-block variance;
    unlike a difference of running sums, this is exactly zero for constant returns.
    """
    block_size = max(
        size for size in range(1, math.isqrt(window) + 1) if window % size == 0
    )
    date_window = window_by_date(PORTFOLIO_KEYS)
    block_window = date_window.rowsBetween(1 - block_size, 0)
    block_stats = returns.select(
        "portfolio_id",
        "price_date",
        F.row_number().over(date_window).alias("row_no"),
        F.avg("portfolio_return").over(block_window).alias("mean"),
        F.var_pop("portfolio_return").over(block_window).alias("variance"),
    ).withColumn("phase", F.col("row_no") % block_size)
    strided_window = window_by_date([*PORTFOLIO_KEYS, "phase"]).rowsBetween(
        1 - window // block_size, 0
    )
    variance = F.avg("variance").over(strided_window) + F.var_pop("mean").over(
        strided_window
    )
    stddev = F.sqrt(F.try_divide(variance * window, F.lit(window - 1)))
    sharpe = stats.annualised_sharpe_ratio(
        F.avg("mean").over(strided_window), stddev, risk_free_rate
    )
    is_full = F.col("row_no") >= window
    return block_stats.select(
        "portfolio_id", "price_date", F.when(is_full, sharpe).alias("rolling_sharpe")
    )


def compute_rolling_var(
    returns: DataFrame, window: int = stats.TRADING_DAYS
) -> DataFrame:
    """Compute historical VaR over the ``window`` returns before each date and flag breaches.

    Windows for consecutive days overlap heavily, so days are processed in batches. The shared
    returns are sorted once per batch, and each day then sorts only their lower tail (``core``)
    together with the few remaining returns in its own window.
    """
    batch_size = math.isqrt(window)
    tail_length = stats.tail_length(window, min(CONFIDENCE_LEVELS) / 100)
    # Returns are never null. Marking the column non-nullable lets Spark sort primitive arrays.
    non_nullable = returns.fillna({"portfolio_return": 0.0})
    series = pack_series(non_nullable, PORTFOLIO_KEYS, "portfolio_return").filter(
        F.size("price_date") > window
    )
    batches = series.selectExpr(
        "*", f"explode(sequence(1, size(price_date) - {window}, {batch_size})) AS start"
    ).selectExpr(
        "portfolio_id",
        f"slice(portfolio_return, start, {batch_size - 1}) AS leaving",
        f"slice(sort_array(slice(portfolio_return, start + {batch_size - 1}, {window - batch_size + 1})),"
        f" 1, {tail_length}) AS core",
        f"slice(portfolio_return, start + {window}, {batch_size}) AS entering",
        f"slice(price_date, start + {window}, {batch_size}) AS dates",
    )
    daily = batches.selectExpr("*", "posexplode(dates) AS (i, price_date)").selectExpr(
        "portfolio_id",
        "price_date",
        "entering[i] AS portfolio_return",
        f"sort_array(core || slice(leaving, i + 1, {batch_size}) || slice(entering, 1, i)) AS ascending",
    )
    breach_flags = {
        f"breach_{level}": F.col("portfolio_return") < F.col(f"var_{level}")
        for level in CONFIDENCE_LEVELS
    }
    daily_var = daily.select("*", *var_columns(F.col("ascending"), window)).drop(
        "ascending"
    )
    return daily_var.withColumns(breach_flags)


def compute_month_end_risk(returns: DataFrame) -> DataFrame:
    """Compute expanding-window risk metrics as of each portfolio's last return in every month."""
    return_col = F.col("portfolio_return")
    date_window = window_by_date(PORTFOLIO_KEYS)
    expanding_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    monthly = (
        returns.withColumn(
            "running_sharpe", stats.sharpe_ratio(return_col, window=expanding_window)
        )
        .groupBy("portfolio_id", F.trunc("price_date", "month"))
        .agg(
            F.max("price_date").alias("price_date"),
            F.max_by("running_sharpe", "price_date").alias("sharpe_ratio"),
            F.collect_list(return_col).alias("month_returns"),
        )
    )
    sorted_returns = F.sort_array(
        F.flatten(F.collect_list("month_returns").over(expanding_window))
    )
    return monthly.withColumn("ascending", sorted_returns).select(
        "portfolio_id",
        F.col("price_date").alias("calc_date"),
        F.size("ascending").cast("long").alias("n_returns"),
        *var_columns(F.col("ascending")),
        "sharpe_ratio",
    )


def compute_drawdowns(returns: DataFrame) -> DataFrame:
    """Compute total return and maximum drawdown per portfolio; the initial value counts as a peak."""
    expanding_window = window_by_date(PORTFOLIO_KEYS).rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative = returns.withColumn(
        "level", F.sum("portfolio_return").over(expanding_window)
    )
    drawdown = F.col("level") - F.greatest(
        F.max("level").over(expanding_window), F.lit(0.0)
    )
    return (
        cumulative.withColumn("fall", drawdown)
        .groupBy("portfolio_id")
        .agg(
            F.expm1(F.max_by("level", "price_date")).alias("total_return"),
            F.expm1(F.min("fall")).alias("max_drawdown"),
            F.when(F.min("fall") < 0, F.min_by("price_date", "fall")).alias(
                "trough_date"
            ),
        )
    )


def backtest_var(returns: DataFrame, risk_history: DataFrame) -> DataFrame:
    """Compute breach counts and rates against the latest stored VaR dated before each return."""
    var_names = [f"var_{level}" for level in CONFIDENCE_LEVELS]
    published_var = (
        risk_history.dropna(subset=var_names)
        .groupBy("portfolio_id", "calc_date")
        .agg(*[F.max_by(name, "id").cast("double").alias(name) for name in var_names])
    )
    joined = as_of_join(
        returns,
        published_var,
        PORTFOLIO_KEYS,
        "price_date",
        "calc_date",
        same_day=False,
    )
    breach_counts = [
        F.count_if(F.col("portfolio_return") < F.col(f"var_{level}")).alias(
            f"breaches_{level}"
        )
        for level in CONFIDENCE_LEVELS
    ]
    breach_rates = {
        f"breach_rate_{level}": F.col(f"breaches_{level}") / F.col("n_days")
        for level in CONFIDENCE_LEVELS
    }
    grouped = joined.filter("calc_date IS NOT NULL").groupBy("portfolio_id")
    return grouped.agg(F.count("*").alias("n_days"), *breach_counts).withColumns(
        breach_rates
    )


def run_breach_tests(rolling_var: DataFrame) -> DataFrame:
    """Test the breaches from :func:`compute_rolling_var`, per portfolio and confidence level.

    ``coverage_ratio`` tests whether the breach rate matches the expected rate (Kupiec, 1995), and
    ``clustering_ratio`` whether consecutive days' breaches are independent (Christoffersen, 1998).
    Both are likelihood-ratio statistics, and the VaR is ``rejected`` if either is significant at 5%.
    """
    over_clause = "OVER (PARTITION BY portfolio_id ORDER BY price_date)"
    level_structs = ", ".join(
        f"struct({level} AS confidence_pct, breach_{level} AS breach,"
        f" lag(breach_{level}) {over_clause} AS after_breach)"
        for level in CONFIDENCE_LEVELS
    )
    daily = rolling_var.selectExpr("portfolio_id", f"array({level_structs}) AS levels")
    breach = F.col("breach")
    prev_breach = F.col("after_breach")

    def log_likelihood(condition: Column, rate: Column | None = None) -> Column:
        """Return the breach log-likelihood of matching days at ``rate`` (default: observed rate)."""
        n_breaches = F.count_if(condition & breach)
        n_non_breaches = F.count_if(condition & ~breach)
        rate = (
            F.try_divide(n_breaches, n_breaches + n_non_breaches)
            if rate is None
            else rate
        )
        return F.zeroifnull(n_breaches * F.log(rate)) + F.zeroifnull(
            n_non_breaches * F.log(1 - rate)
        )

    all_days = F.lit(True)
    expected_rate = 1 - F.col("confidence_pct") / 100
    markov_log_likelihood = log_likelihood(prev_breach) + log_likelihood(~prev_breach)
    grouped = daily.select("portfolio_id", F.inline("levels")).groupBy(
        *PORTFOLIO_KEYS, "confidence_pct"
    )
    return grouped.agg(
        F.count("*").alias("n_days"),
        F.count_if(breach).alias("breaches"),
        (
            2 * (log_likelihood(all_days) - log_likelihood(all_days, expected_rate))
        ).alias("coverage_ratio"),
        (2 * (markov_log_likelihood - log_likelihood(prev_breach.isNotNull()))).alias(
            "clustering_ratio"
        ),
    ).withColumn(
        "rejected",
        F.greatest("coverage_ratio", "clustering_ratio") > CHI_SQUARED_CRITICAL_VALUE,
    )


def preview_equal_weight_rebalance(
    prices: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compute each portfolio's turnover and its risk before and after an equal-weight rebalance."""
    rebalanced = materialize(rebalance_equally(positions))
    returns = portfolio_returns(
        prices, rebalanced, weights={"stored": "old_weight", "equal": "weight"}
    )
    return_cols = {name: F.col(name) for name in ("stored", "equal")}
    metrics = returns.groupBy("portfolio_id").agg(
        F.count("*").alias("n_returns"),
        *[
            stats.collect_sorted_values(col).alias(name)
            for name, col in return_cols.items()
        ],
        *[
            stats.sharpe_ratio(col).alias(f"{name}_sharpe")
            for name, col in return_cols.items()
        ],
    )
    weight_change = F.sum(F.abs(F.col("weight") - F.col("old_weight"))).cast(
        WEIGHT_TOTAL_TYPE
    )
    turnover = rebalanced.groupBy("portfolio_id").agg(
        weight_change.alias("weight_moved")
    )
    return turnover.join(metrics, "portfolio_id", "left").select(
        "portfolio_id",
        F.coalesce("n_returns", F.lit(0)).alias("n_returns"),
        "weight_moved",
        *[
            stats.historical_var(col).alias(f"{name}_var_95")
            for name, col in return_cols.items()
        ],
        *[f"{name}_sharpe" for name in return_cols],
    )
