"""Scenario-based Value-at-Risk: volatility-scaled historical VaR and Monte Carlo VaR.

Both use the members' log returns on their portfolio's strictly aligned dates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions import statistics as stats
from riskframe.operators import arrays, skew
from riskframe.operators.forecasts import get_latest_forecasts
from riskframe.operators.portfolios import PositionBook
from riskframe.operators.returns import compute_return_steps
from riskframe.operators.risk import var_columns
from riskframe.operators.series import (
    PORTFOLIO_KEYS,
    TICKER_KEYS,
    pack_series,
    unpack_series,
)
from riskframe.session import materialize, get_parallelism

HORIZON_DAYS = 10
N_OUTCOMES = 20_000

# Target number of members per simulation block, and number of outcomes drawn per batch.
BLOCK_MEMBERS = 512
_OUTCOME_BATCH_SIZE = 4_096

# Cap on log returns so that a position's gain does not overflow a double.
_MAX_LOG_RETURN = 600

_OUTCOME_SCHEMA = "portfolio_id long, n_returns long, outcomes array<double>"


def forecast_scaled_var(
    prices: DataFrame, positions: DataFrame, forecast_history: DataFrame
) -> DataFrame:
    """Compute historical VaR with each member's returns scaled to its latest volatility forecast.

    This is the volatility updating of Hull and White (1998). A forecast is an expected absolute
    return, so the scale factor is the forecast divided by the member's mean absolute return.
    Members are scaled only if both are positive; ``scaled_members`` counts those that are.
    """
    forecasts = get_latest_forecasts(forecast_history).selectExpr(
        "ticker_id", "DOUBLE(predicted_volatility) AS forecast"
    )
    book = PositionBook(
        materialize(
            skew.salted_join(positions, forecasts, TICKER_KEYS, "portfolio_id", "left")
        )
    )
    dates = pack_series(book.returns(prices), PORTFOLIO_KEYS)
    members = (
        book.member_series(dates, compute_return_steps(prices), "log_return")
        .withColumn("usual", stats.array_mean(F.transform("log_return", F.abs)))
        .withColumn(
            "scale", F.expr("IF(forecast > 0 AND usual > 0, forecast / usual, NULL)")
        )
    )
    scenario = F.expr("sum(DOUBLE(weight) * coalesce(scale, 1) * log_return)").alias(
        "scenario"
    )
    by_date = unpack_series(members, "log_return").groupBy(
        *PORTFOLIO_KEYS, "price_date"
    )
    metrics = (
        by_date.agg(scenario, F.count("scale").alias("scaled"))
        .groupBy(*PORTFOLIO_KEYS)
        .agg(
            F.count("*").alias("n_returns"),
            F.max("scaled").alias("scaled_members"),
            stats.collect_sorted_values(F.col("scenario")).alias("ascending"),
        )
    )
    return metrics.select("*", *var_columns(F.col("ascending"), prefix="scaled_")).drop(
        "ascending"
    )


def compute_monte_carlo_var(
    prices: DataFrame,
    positions: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    n_outcomes: int = N_OUTCOMES,
    seed: int = 0,
) -> DataFrame:
    """Compute Monte Carlo VaR over ``horizon_days`` for each portfolio with at least two returns.

    Members' log returns are modelled as jointly normal with their sample mean and covariance, and
    an outcome is the weighted sum of their simple returns. Applying one normal draw per date to the
    centred returns reproduces that covariance without building a covariance matrix. A large
    portfolio is split into blocks that share a seed, and so the same draws; their outcomes are summed.
    """
    if horizon_days < 1 or n_outcomes < 2:
        raise ValueError("a simulation needs a day and two outcomes at least")
    book = PositionBook(positions)
    totals = [F.count("*").alias("n_returns"), F.max("n_members").alias("n_members")]
    dates = pack_series(
        book.aligned_returns(prices), PORTFOLIO_KEYS, totals=totals
    ).filter("n_returns > 1")
    dates = materialize(
        dates.withColumn("n_blocks", F.ceil(F.col("n_members") / BLOCK_MEMBERS))
    )
    simulate = partial(_simulate_block, horizon_days, n_outcomes, seed)

    def simulate_portfolios(portfolios: DataFrame) -> DataFrame:
        members = book.member_series(
            portfolios, compute_return_steps(prices), "log_return"
        ).selectExpr(
            *(
                "portfolio_id",
                "n_returns",
                "n_blocks",
                "ticker_id",
                "DOUBLE(weight)",
                "log_return",
            ),
            "pmod(xxhash64(ticker_id), n_blocks) AS block",
        )
        blocks = members.repartition(
            get_parallelism(prices.sparkSession), *PORTFOLIO_KEYS, "block"
        )
        grouped = blocks.groupBy(*PORTFOLIO_KEYS, "block")
        return grouped.applyInArrow(lambda block: simulate(block), _OUTCOME_SCHEMA)

    outcomes = simulate_portfolios(dates.filter("n_blocks = 1"))
    multi_block = dates.filter("n_blocks > 1")
    if not multi_block.isEmpty():
        terms = simulate_portfolios(multi_block).select(
            "*", F.posexplode("outcomes").alias("draw", "term")
        )
        sums = terms.groupBy(*PORTFOLIO_KEYS, "n_returns", "draw").agg(
            F.sum("term").alias("total")
        )
        outcomes = outcomes.union(
            sums.groupBy(*PORTFOLIO_KEYS, "n_returns").agg(F.collect_list("total"))
        )
    sorted_outcomes = outcomes.withColumn("outcomes", F.sort_array("outcomes"))
    return sorted_outcomes.select(
        *PORTFOLIO_KEYS, "n_returns", *var_columns(F.col("outcomes"))
    )


def _simulate_block(
    horizon_days: int, n_outcomes: int, seed: int, block: pa.Table
) -> pa.Table:
    block = block.sort_by("ticker_id")
    returns = arrays.flatten_values(block["log_return"]).reshape(len(block), -1).T
    means = returns.mean(axis=0)
    weights = block["weight"].to_numpy()
    loadings = (returns - means) * np.sqrt(horizon_days / (len(returns) - 1))
    if arrays.first_value(block, "n_blocks") == 1:
        # No other block shares these draws, so use QR: one draw per member, same covariance.
        loadings = np.linalg.qr(loadings, mode="r")
    portfolio_id = arrays.first_value(block, "portfolio_id")
    rng = np.random.default_rng([seed % 2**64, portfolio_id % 2**64])
    outcomes = np.zeros(n_outcomes)
    for batch in np.split(
        outcomes, range(_OUTCOME_BATCH_SIZE, n_outcomes, _OUTCOME_BATCH_SIZE)
    ):
        log_returns = (
            horizon_days * means
            + rng.standard_normal((len(batch), len(loadings))) @ loadings
        )
        batch += np.expm1(np.minimum(log_returns, _MAX_LOG_RETURN)) @ weights
    portfolio = block.select(["portfolio_id", "n_returns"]).slice(0, 1)
    return portfolio.append_column(
        "outcomes", arrays.matrix_to_list_column(outcomes[None])
    )
