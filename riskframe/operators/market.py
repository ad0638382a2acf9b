"""Market-wide analytics: stress days, tail quantiles and per-ticker market exposure.

``returns`` is the per-symbol output of ``returns.compute_log_returns`` unless stated otherwise.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from riskframe.functions import statistics as stats
from riskframe.operators import arrays, skew
from riskframe.operators.returns import compute_market_returns
from riskframe.operators.series import TICKER_KEYS, join_by_date, pack_series
from riskframe.session import materialize

MIN_RETURNS = 60
STRESS_DAYS = 10

# Pooled groups grow with the data, so their quantiles come from a mergeable sketch whose rank
# error is at most 1 / QUANTILE_ACCURACY.
TAIL_QUANTILES = {"q01": 0.01, "q05": 0.05, "q50": 0.5}
QUANTILE_ACCURACY = 2_000


def compute_market_beta(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Fit an OLS regression of each ticker's returns on the equal-weighted market returns."""
    ticker_return = F.col("log_return")
    market_return = F.col("market_return")
    covariance = F.covar_pop(ticker_return, market_return)
    beta = F.when(
        stats.varies(market_return), F.try_divide(covariance, F.var_pop(market_return))
    )
    r_squared = F.when(
        stats.varies(ticker_return),
        F.try_divide(beta * covariance, F.var_pop(ticker_return)),
    )
    by_ticker = join_by_date(returns, compute_market_returns(returns)).groupBy(
        "ticker_id"
    )
    return by_ticker.agg(
        F.count("*").alias("n_returns"),
        beta.alias("beta"),
        (F.avg(ticker_return) - beta * F.avg(market_return)).alias("alpha"),
        r_squared.alias("r_squared"),
    ).filter(F.col("n_returns") >= min_returns)


def compute_stress_day_returns(
    returns: DataFrame, positions: DataFrame, n_days: int = STRESS_DAYS
) -> DataFrame:
    """Compute each portfolio's return at current weights on each of the market's worst ``n_days``.

    Returns on those days are pivoted to one row per ticker, so each position is joined and
    shuffled only once.
    """
    worst_returns = (
        compute_market_returns(returns)
        .orderBy("market_return", "price_date")
        .limit(n_days)
    )
    day_struct = F.struct("market_return", "price_date")
    stress_days = worst_returns.agg(F.sort_array(F.collect_list(day_struct))).scalar()
    ranks = range(1, n_days + 1)
    rank = F.array_position(stress_days["price_date"], F.col("price_date"))
    shocks = returns.withColumn("rank", rank).filter("rank > 0").groupBy("ticker_id")
    shocks = shocks.agg(
        *[F.expr(f"max(IF(rank = {n}, log_return, NULL)) AS r{n}") for n in ranks]
    )
    outcomes_sql = ", ".join(
        f"struct(sum(DOUBLE(weight) * r{n}) AS portfolio_return,"
        f" count_if(r{n} IS NULL) AS missing_tickers)"
        for n in ranks
    )
    position_shocks = skew.salted_join(
        positions, shocks, TICKER_KEYS, "portfolio_id", "left"
    )
    totals = position_shocks.groupBy("portfolio_id").agg(
        F.expr(f"array({outcomes_sql})").alias("outcomes")
    )
    exploded = totals.withColumn("worst", stress_days).selectExpr(
        "*", "posexplode(worst) AS (i, day)"
    )
    return exploded.selectExpr(
        "portfolio_id",
        "day.price_date",
        "i + 1 AS stress_rank",
        "day.market_return",
        "outcomes[i].portfolio_return AS portfolio_return",
        "outcomes[i].missing_tickers AS missing_tickers",
    )


def compute_market_tail_quantiles(returns: DataFrame) -> DataFrame:
    """Compute approximate quantiles of pooled ticker returns, per month and overall (``all``)."""
    monthly_rollup = returns.withColumn("month", F.trunc("price_date", "month")).rollup(
        "month"
    )
    label = F.coalesce(F.substring(F.col("month").cast("string"), 1, 7), F.lit("all"))
    quantiles = _compute_tail_quantiles(monthly_rollup, "log_return", "n_returns")
    return quantiles.select(label.alias("period_label"), "n_returns", *TAIL_QUANTILES)


def compute_daily_return_quantiles(portfolio_returns: DataFrame) -> DataFrame:
    """Compute approximate return quantiles across all portfolios for each date."""
    by_date = portfolio_returns.groupBy("price_date")
    return _compute_tail_quantiles(by_date, "portfolio_return", "n_portfolios")


def build_unit_vectors(returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Mean-center and L2-normalize each ticker's return series into a ``unit`` array.

    Constant series and those with fewer than ``min_returns`` returns are excluded.
    """
    ticker_return = F.col("log_return")
    agg_exprs = [
        F.avg(ticker_return).alias("mean"),
        F.sqrt(F.var_pop(ticker_return) * F.count(ticker_return)).alias("length"),
        (stats.varies(ticker_return) & (F.count(ticker_return) >= min_returns)).alias(
            "usable"
        ),
    ]
    unit_vector = F.transform(
        ticker_return, lambda value: (value - F.col("mean")) / F.col("length")
    )
    return_series = pack_series(
        returns, TICKER_KEYS, "log_return", totals=agg_exprs
    ).filter("usable")
    return return_series.select("ticker_id", "price_date", unit_vector.alias("unit"))


def compute_factor_loadings(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute ticker loadings on the first principal component of :func:`build_unit_vectors`.

    The component comes from the date-by-date Gram matrix, summed across tickers on the executors.
    Unlike the ticker-by-ticker matrix, its size depends only on the number of dates.
    """
    vectors = materialize(build_unit_vectors(returns, min_returns))
    partial_grams = vectors.mapInArrow(
        _compute_gram_matrices, "day_a int, day_b int, product double"
    )
    gram_entries = partial_grams.groupBy("day_a", "day_b").agg(
        F.sum("product").alias("product")
    )
    factor, explained_variance_ratio = _compute_principal_component(
        gram_entries.toArrow()
    )
    exploded = vectors.selectExpr("ticker_id", "inline(arrays_zip(price_date, unit))")
    with_factor = join_by_date(exploded, returns.sparkSession.createDataFrame(factor))
    loading = F.expr("greatest(-1D, least(1D, sum(unit * factor)))").alias("loading")
    loadings = with_factor.groupBy("ticker_id").agg(loading)
    return loadings.withColumn("explained_share", F.lit(explained_variance_ratio))


def _compute_tail_quantiles(
    grouped: GroupedData, value_col: str, count_col: str
) -> DataFrame:
    quantiles = F.percentile_approx(
        value_col, list(TAIL_QUANTILES.values()), QUANTILE_ACCURACY
    )
    summary = grouped.agg(F.count("*").alias(count_col), quantiles.alias("quantiles"))
    quantile_cols = {
        name: F.col("quantiles")[i] for i, name in enumerate(TAIL_QUANTILES)
    }
    return summary.withColumns(quantile_cols).drop("quantiles")


def _compute_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of each batch's Gram matrix.

    Each vector is augmented with a 1 at a trailing sentinel date, so the matrix also contains the
    sum and count of the vectors.
    """
    for batch in batches:
        calendar = arrays.build_calendar(batch["price_date"])
        calendar = np.append(calendar, np.iinfo(np.int32).max).astype(np.int32)
        vectors = arrays.build_date_matrix(
            batch["price_date"], batch["unit"], calendar, 0.0
        )
        vectors[:, -1] = 1.0
        row_idx, col_idx = np.triu_indices(len(calendar))
        product = (vectors.T @ vectors)[row_idx, col_idx]
        yield pa.record_batch(
            {"day_a": calendar[row_idx], "day_b": calendar[col_idx], "product": product}
        )


def _compute_principal_component(gram_entries: pa.Table) -> tuple[pa.Table, float]:
    """Return the first principal component by date and its explained variance ratio.

    The sign is chosen so that the sum of the loadings is non-negative.
    """
    schema = pa.schema({"price_date": pa.date32(), "factor": pa.float64()})
    calendar, col_idx = np.unique(gram_entries["day_b"].to_numpy(), return_inverse=True)
    if len(calendar) < 2:
        return schema.empty_table(), 0.0
    gram = np.zeros((len(calendar), len(calendar)))
    gram[np.searchsorted(calendar, gram_entries["day_a"].to_numpy()), col_idx] = (
        gram_entries["product"]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1], UPLO="U")
    factor = eigenvectors[:, -1]
    vector_sum = gram[:-1, -1]
    n_vectors = gram[-1, -1]
    factor = factor if factor @ vector_sum >= 0 else -factor
    dates = pa.array(calendar[:-1]).cast(pa.date32())
    return pa.table([dates, pa.array(factor)], schema=schema), float(
        eigenvalues[-1] / n_vectors
    )
