"""Per-ticker GARCH(1,1) (Bollerslev, 1986), an alternative forecast of next-day volatility.

Variance targeting fixes the long-run variance at the mean squared return, leaving two parameters.
The likelihood can have several local maxima, so it is maximised by coarse-to-fine grid search.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.dates import forecast_date
from riskframe.operators import arrays
from riskframe.operators.market import MIN_RETURNS
from riskframe.operators.series import TICKER_KEYS, pack_series

MAX_PERSISTENCE = 0.999
GRID_STEP = 0.02

_GRID_REFINEMENTS = 3
_REFINEMENT_FACTOR = 4

# Number of daily variances multiplied before taking a logarithm; small enough to avoid overflow.
_LOG_CHUNK_DAYS = 32

_FIT_COLUMNS = (
    "long_run_variance",
    "alpha",
    "beta",
    "log_likelihood",
    "predicted_deviation",
)


def garch_volatility(returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Return each ticker's fitted parameters and predicted next-day standard deviation."""
    histories = pack_series(returns, TICKER_KEYS, "log_return").select(
        "ticker_id",
        F.size("log_return").cast("long").alias("n_returns"),
        forecast_date(F.array_max("price_date")).alias("forecast_date"),
        "log_return",
    )
    has_nonzero_return = (F.array_min("log_return") < 0) | (
        F.array_max("log_return") > 0
    )
    eligible = histories.filter(
        (F.col("n_returns") >= min_returns) & has_nonzero_return
    )
    fit_schema = ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    fits = eligible.mapInArrow(
        _fit_batches,
        f"ticker_id long, n_returns long, forecast_date date, {fit_schema}",
    )
    return fits.select(
        "ticker_id", "n_returns", *_FIT_COLUMNS[:-1], "forecast_date", _FIT_COLUMNS[-1]
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fits = np.array(
            [_fit_garch(returns) for returns in arrays.row_arrays(batch["log_return"])]
        )
        meta = batch.drop_columns("log_return")
        yield pa.record_batch(
            [*meta.columns, *fits.T], names=[*meta.schema.names, *_FIT_COLUMNS]
        )


def _fit_garch(returns: np.ndarray) -> tuple[float, ...]:
    variance = np.mean(returns**2)
    squares, step = returns**2 / variance, GRID_STEP
    grid = np.arange(0, MAX_PERSISTENCE, step)
    cost, alpha, beta, next_ratio = _grid_search(squares, grid, grid)
    for _ in range(_GRID_REFINEMENTS):
        step /= _REFINEMENT_FACTOR
        offsets = step * np.arange(-_REFINEMENT_FACTOR, _REFINEMENT_FACTOR + 1)
        cost, alpha, beta, next_ratio = _grid_search(
            squares, alpha + offsets, beta + offsets
        )
    log_likelihood = -(cost + len(returns) * np.log(variance)) / 2
    return variance, alpha, beta, log_likelihood, np.sqrt(variance * next_ratio)


def _grid_search(
    squares: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[float, ...]:
    """Return the minimum cost on a grid, its alpha and beta, and the next-day variance ratio.

    The ratio of conditional to long-run variance is ``1 + alpha * s``, where s is the sum of past
    shocks discounted by beta. This needs one recurrence per beta, which recursive doubling
    evaluates in a few passes.
    """
    betas = betas[(betas >= 0) & (betas <= MAX_PERSISTENCE)]
    shock_sums = np.tile(np.append(0.0, squares - 1), (len(betas), 1))
    lag = 1
    while lag < len(squares):
        shock_sums[:, lag:] += betas[:, None] ** lag * shock_sums[:, :-lag]
        lag *= 2
    candidates = []
    chunk_starts = np.arange(0, len(squares), _LOG_CHUNK_DAYS)
    for beta, shock_sum in zip(betas, shock_sums):
        valid_alphas = alphas[(alphas >= 0) & (alphas + beta <= MAX_PERSISTENCE)]
        ratios = 1 + valid_alphas[:, None] * shock_sum
        products = np.multiply.reduceat(ratios[:, :-1], chunk_starts, axis=1)
        costs = np.log(products).sum(axis=1) + np.reciprocal(ratios[:, :-1]) @ squares
        if len(valid_alphas):
            best_idx = costs.argmin()
            candidates.append(
                (costs[best_idx], valid_alphas[best_idx], beta, ratios[best_idx, -1])
            )
    return min(candidates)
