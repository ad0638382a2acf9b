"""Portfolio weight optimisation: risk parity and long-only minimum variance.

Both use the members' sample covariance on the portfolio's strictly aligned dates, with off-diagonal
shrinkage to make the solution unique. In terms of *scaled weights* u (weight times standard
deviation), the variance is ``SHRINKAGE * |u|^2 + |Au|^2``, where A has one column per member and
one row per date. Given the portfolio series ``Au``, each member's optimal weight has a closed form.
The solver therefore applies Newton's method to the dual problem over that series, whose length is
bounded by the number of dates. Each iteration needs only sums over members.

A portfolio that fits in one block is solved within a single task. For larger portfolios, Spark
aggregates the sums across blocks in one job per iteration. No member-by-member matrix is ever
materialised.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators import arrays
from riskframe.operators.market import MIN_RETURNS
from riskframe.operators.portfolios import PositionBook
from riskframe.operators.returns import compute_return_steps
from riskframe.operators.series import PORTFOLIO_KEYS, pack_series
from riskframe.session import materialize, get_parallelism

SHRINKAGE = 0.1
BLOCK_MEMBERS = 4_096
MAX_STEPS = 500

# The solver stops when a Newton step's predicted decrease is below this fraction of the variance.
_TOLERANCE = 1e-20

_BLOCK_KEYS = ("portfolio_id", "block")
_WEIGHT_SCHEMA = (
    "portfolio_id long, ticker_id long, weight double, daily_volatility double"
)
_SEARCH_SCHEMA = (
    "portfolio_id long, point array<double>, move array<double>, value double, gain double,"
    " weight_total double, variance double, done boolean"
)

# Takes each member's overlap (inner product with the portfolio series) and standard deviation.
# Returns its optimal scaled weight, that weight's negative derivative with respect to the overlap,
# and its term of the dual objective.
Objective = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def risk_parity(overlap: np.ndarray, deviation: np.ndarray):
    """Minimise half the variance minus the sum of log weights (Spinu, 2013)."""
    sqrt_discriminant = np.sqrt(overlap**2 + 4 * SHRINKAGE)
    stable_sum = sqrt_discriminant + np.abs(overlap)
    scaled = np.where(overlap > 0, 2 / stable_sum, stable_sum / (2 * SHRINKAGE))
    return (
        scaled,
        scaled / sqrt_discriminant,
        np.log(scaled) + SHRINKAGE * scaled**2 / 2,
    )


def minimum_variance(overlap: np.ndarray, deviation: np.ndarray):
    """Minimise half the variance minus the sum of the weights, subject to non-negative weights."""
    scaled = np.maximum(1 / deviation - overlap, 0.0) / SHRINKAGE
    return scaled, (scaled > 0) / SHRINKAGE, SHRINKAGE * scaled**2 / 2


def optimise_weights(
    prices: DataFrame,
    positions: DataFrame,
    objective: Objective,
    min_dates: int = MIN_RETURNS,
    block_size: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return each portfolio's optimal weights, which sum to one, and the resulting volatility.

    Members with constant returns are excluded.
    """
    book = PositionBook(positions)
    ids = positions.select("portfolio_id")
    dates = pack_series(book.returns(prices), PORTFOLIO_KEYS).filter(
        F.size("price_date") >= min_dates
    )
    sizes = ids.groupBy("portfolio_id").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )

    def select_members(condition: str) -> DataFrame:
        series = dates.join(sizes.filter(condition), "portfolio_id")
        members = book.member_series(series, compute_return_steps(prices), "log_return")
        block_id = F.pmod(F.xxhash64("ticker_id"), "n_blocks").alias("block")
        return members.select("portfolio_id", block_id, "ticker_id", "log_return")

    single_block = select_members("n_blocks = 1").repartition(
        get_parallelism(ids.sparkSession), *PORTFOLIO_KEYS
    )
    weights = single_block.groupBy(*PORTFOLIO_KEYS).applyInArrow(
        lambda members: _solve(members, objective), _WEIGHT_SCHEMA
    )
    if sizes.filter("n_blocks > 1").isEmpty():
        return weights
    return weights.union(
        _solve_across_blocks(select_members("n_blocks > 1"), objective)
    )


class _Block(NamedTuple):
    """Portfolio members with non-constant returns; ``series`` holds their columns of A as rows."""

    tickers: np.ndarray
    deviations: np.ndarray
    series: np.ndarray

    @classmethod
    def of(cls, members: pa.Table) -> "_Block":
        returns = arrays.flatten_values(members["log_return"]).reshape(
            members.num_rows, -1
        )
        has_variance = returns.min(axis=1) < returns.max(axis=1)
        centred = returns[has_variance] - returns[has_variance].mean(
            axis=1, keepdims=True
        )
        norms = np.linalg.norm(centred, axis=1)
        return cls(
            members["ticker_id"].to_numpy()[has_variance],
            norms / np.sqrt(returns.shape[1] - 1),
            np.sqrt(1 - SHRINKAGE) * centred / norms[:, None],
        )

    def sums(self, objective: Objective, point: np.ndarray) -> np.ndarray:
        """Return the partial sums for a Newton step as one vector that is additive across blocks."""
        scaled, sensitivity, dual_terms = objective(
            self.series @ point, self.deviations
        )
        totals = [dual_terms.sum(), scaled @ scaled, (scaled / self.deviations).sum()]
        hessian = (self.series.T * sensitivity) @ self.series
        return np.concatenate([totals, scaled @ self.series, hessian.ravel()])

    def weights(self, objective: Objective, state: "_Search") -> pa.Table:
        scaled = objective(self.series @ state.trial, self.deviations)[0]
        volatility = np.sqrt(np.full(len(scaled), state.variance))
        return pa.table(
            {
                "portfolio_id": np.full(len(scaled), state.portfolio_id, np.int64),
                "ticker_id": self.tickers,
                "weight": scaled / self.deviations / state.weight_total,
                "daily_volatility": volatility / state.weight_total,
            }
        )


class _Search(NamedTuple):
    """Newton solver state: the best series so far, the next step and its predicted decrease."""

    portfolio_id: int
    point: np.ndarray
    move: np.ndarray
    value: float = np.inf
    gain: float = 0.0
    weight_total: float = 0.0
    variance: float = 0.0
    done: bool = False

    @classmethod
    def of(cls, row: pa.Table) -> "_Search":
        return cls(**row.to_pylist()[0])

    @property
    def trial(self) -> np.ndarray:
        return np.add(self.point, self.move)

    def as_row(self) -> pa.Table:
        return pa.Table.from_pylist([self._asdict()])

    def advance(self, sums: np.ndarray) -> "_Search":
        """Run one iteration of backtracking line search.

        If the trial point meets the Armijo condition, accept it and compute the next Newton step.
        Otherwise, halve the step.
        """
        point, size = self.trial, len(self.point)
        (dual_sum, sum_squares, weight_total), series, hessian = np.split(
            sums, [3, 3 + size]
        )
        value = point @ point / 2 + dual_sum
        variance = SHRINKAGE * sum_squares + series @ series
        rounding_tolerance = 1e-13 * (abs(value) + variance)
        if value > self.value - 1e-4 * self.gain + rounding_tolerance:
            return self._replace(move=np.divide(self.move, 2), gain=self.gain / 2)
        step = np.linalg.solve(
            np.eye(size) + hessian.reshape(size, size), series - point
        )
        gain = step @ (series - point)
        done = bool(gain <= _TOLERANCE * variance)
        step = np.zeros(size) if done else step
        return _Search(
            self.portfolio_id, point, step, value, gain, weight_total, variance, done
        )


def _solve(members: pa.Table, objective: Objective) -> pa.Table:
    block = _Block.of(members)
    # Only inner products between members matter, so QR reduces the dimension of small portfolios.
    block = block._replace(series=np.linalg.qr(block.series.T, mode="r").T)
    origin = np.zeros(block.series.shape[1])
    state = _Search(arrays.first_value(members, "portfolio_id"), origin, origin)
    for _ in range(MAX_STEPS):
        state = state.advance(block.sums(objective, state.trial))
        if state.done:
            return block.weights(objective, state)
    raise ArithmeticError(
        f"the weights of portfolio {state.portfolio_id} did not converge"
    )


def _solve_across_blocks(members: DataFrame, objective: Objective) -> DataFrame:
    def init_state(group: pa.Table) -> pa.Table:
        origin = np.zeros(arrays.first_value(group, "n_dates"))
        return _Search(
            arrays.first_value(group, "portfolio_id"), origin, origin
        ).as_row()

    def compute_sums(block: pa.Table, state_row: pa.Table) -> pa.Table:
        state = _Search.of(state_row.drop_columns("block"))
        sums = (
            np.zeros(0) if state.done else _Block.of(block).sums(objective, state.trial)
        )
        ids = np.full(len(sums), state.portfolio_id, np.int64)
        return pa.table(
            {"portfolio_id": ids, "cell": np.arange(len(sums)), "total": sums}
        )

    def advance_state(totals: pa.Table, state_row: pa.Table) -> pa.Table:
        state = _Search.of(state_row)
        if not state.done:
            state = state.advance(totals.sort_by("cell")["total"].to_numpy())
        return state.as_row()

    def compute_weights(block: pa.Table, state_row: pa.Table) -> pa.Table:
        return _Block.of(block).weights(
            objective, _Search.of(state_row.drop_columns("block"))
        )

    members = materialize(members)
    blocks = materialize(
        members.select(*_BLOCK_KEYS, F.size("log_return").alias("n_dates")).distinct()
    )

    def map_blocks(states: DataFrame, func: Callable, schema: str) -> DataFrame:
        block_states = states.join(blocks.select(*_BLOCK_KEYS), "portfolio_id")
        # Re-alias the columns to avoid ambiguous references, as both cogroup sides share a lineage.
        block_states = block_states.toDF(*block_states.columns).groupBy(*_BLOCK_KEYS)
        return (
            members.groupBy(*_BLOCK_KEYS)
            .cogroup(block_states)
            .applyInArrow(func, schema)
        )

    portfolios = (
        blocks.select("portfolio_id", "n_dates").distinct().groupBy(*PORTFOLIO_KEYS)
    )
    states = materialize(portfolios.applyInArrow(init_state, _SEARCH_SCHEMA))
    for _ in range(MAX_STEPS):
        if states.filter("NOT done").isEmpty():
            return map_blocks(states, compute_weights, _WEIGHT_SCHEMA)
        block_sums = map_blocks(
            states, compute_sums, "portfolio_id long, cell long, total double"
        )
        totals = block_sums.groupBy("portfolio_id", "cell").agg(
            F.sum("total").alias("total")
        )
        cogrouped = totals.groupBy(*PORTFOLIO_KEYS).cogroup(
            states.groupBy(*PORTFOLIO_KEYS)
        )
        states = materialize(cogrouped.applyInArrow(advance_state, _SEARCH_SCHEMA))
    raise ArithmeticError("the weights of a wide portfolio did not converge")
