"""Attribute each portfolio's Value-at-Risk to its holdings.

Both measures compare one member's series with its portfolio's, so they use array arithmetic on a
single row per member and never need to collect a portfolio's members in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions import statistics as stats
from riskframe.operators.portfolios import PositionBook
from riskframe.operators.returns import compute_return_steps
from riskframe.operators.series import PORTFOLIO_KEYS, pack_series

CONFIDENCE = 0.95


def var_contributions(prices: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute each member's marginal and component parametric VaR.

    The components sum to the portfolio VaR. A member's mean and its covariance with the portfolio
    are both linear in its returns, so its marginal VaR is a single dot product with a per-portfolio
    array of daily loadings.
    """
    book = PositionBook(positions)
    return_col = F.col("portfolio_return")
    denominator = (F.count(return_col) - 1) * F.stddev_samp(return_col)
    aggs = [
        F.count(return_col).alias("n"),
        F.avg(return_col).alias("mean"),
        F.try_divide(F.lit(stats.normal_quantile(CONFIDENCE)), denominator).alias(
            "slope"
        ),
        stats.varies(return_col).alias("varies"),
    ]
    packed = pack_series(
        book.returns(prices), PORTFOLIO_KEYS, "portfolio_return", totals=aggs
    )
    loadings = packed.filter("varies").selectExpr(
        "portfolio_id",
        "price_date",
        "transform(portfolio_return, p -> 1 / n + slope * (p - mean)) AS loading",
    )
    products = F.zip_with("log_return", "loading", lambda r, loading: r * loading)
    marginals = book.member_series(
        loadings, compute_return_steps(prices), "log_return"
    ).select(
        "portfolio_id",
        "ticker_id",
        "weight",
        stats.array_sum(products).alias("marginal_var_95"),
    )
    return marginals.withColumn(
        "component_var_95", F.col("weight") * F.col("marginal_var_95")
    )


def incremental_var(prices: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute each portfolio's historical VaR with and without each member, on the same dates."""
    book = PositionBook(positions.withColumn("weight", F.col("weight").cast("double")))
    series = pack_series(
        book.returns(prices), PORTFOLIO_KEYS, "portfolio_return"
    ).withColumn(
        "var_95", stats.historical_var(F.sort_array("portfolio_return"), CONFIDENCE)
    )
    returns_ex_member = F.expr(
        "zip_with(portfolio_return, log_return, (p, r) -> p - weight * r)"
    )
    members = book.member_series(series, compute_return_steps(prices), "log_return")
    return members.withColumn("rest", F.sort_array(returns_ex_member)).select(
        "portfolio_id",
        "ticker_id",
        "var_95",
        stats.historical_var(F.col("rest"), CONFIDENCE).alias("var_95_without"),
    )
