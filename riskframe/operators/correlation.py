"""Pairwise correlations between tickers held in the same portfolio.

Joining ticker pairs to their return series would shuffle two series per pair. Instead, a
portfolio's series are shuffled once into a *tile* of bounded size, where a few matrix
multiplications cover all pairs. A portfolio too large for one tile is split into blocks, and each
pair of blocks forms a tile.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from riskframe.operators import arrays, skew
from riskframe.operators.components import (
    EDGE_SCHEMA,
    contract_to_stars,
    connected_components,
)
from riskframe.operators.market import MIN_RETURNS
from riskframe.operators.series import PORTFOLIO_KEYS, TICKER_KEYS, pack_series
from riskframe.session import get_parallelism

MIN_EDGE_CORRELATION = 0.8
TICKERS_PER_BLOCK = 512

# Guard against catastrophic cancellation: recompute a pair individually when centering leaves at
# most this fraction of the raw sum of squares.
_CANCELLATION_TOLERANCE = 1e-6

_TILE_KEYS = ("portfolio_id", "low_block", "high_block")
_PAIR_SCHEMA = (
    "ticker_a long, ticker_b long, n_dates long, covariance double, correlation double"
)


def held_pair_correlations(
    returns: DataFrame,
    positions: DataFrame,
    min_dates: int = MIN_RETURNS,
    block_tickers: int = TICKERS_PER_BLOCK,
) -> DataFrame:
    """Compute covariance and correlation for each co-held pair over its common return dates."""
    tiles = _group_by_tile(returns, positions, min_dates, block_tickers)
    pairs = tiles.applyInArrow(
        lambda tile: _compute_tile_correlations(tile, min_dates), _PAIR_SCHEMA
    )
    agg_exprs = [
        F.min(name).alias(name) for name in ("n_dates", "covariance", "correlation")
    ]
    return pairs.groupBy("ticker_a", "ticker_b").agg(
        F.count("*").alias("n_portfolios"), *agg_exprs
    )


def build_correlation_edges(
    returns: DataFrame,
    positions: DataFrame,
    min_correlation: float = MIN_EDGE_CORRELATION,
    min_dates: int = MIN_RETURNS,
    block_tickers: int = TICKERS_PER_BLOCK,
) -> DataFrame:
    """Build a reduced edge list that preserves the connectivity of highly correlated co-held pairs.

    Each tile emits at most one edge per ticker, which avoids listing every pair in a cluster.
    """

    def build_tile_edges(tile: pa.Table) -> pa.Table:
        pairs = _compute_tile_correlations(tile, min_dates)
        correlated = pairs.filter(
            pc.greater_equal(pairs["correlation"], min_correlation)
        )
        return contract_to_stars(correlated.select(["ticker_a", "ticker_b"]))

    return _group_by_tile(returns, positions, min_dates, block_tickers).applyInArrow(
        build_tile_edges, EDGE_SCHEMA
    )


def correlation_clusters(
    returns: DataFrame,
    positions: DataFrame,
    min_correlation: float = MIN_EDGE_CORRELATION,
    min_dates: int = MIN_RETURNS,
    block_tickers: int = TICKERS_PER_BLOCK,
) -> DataFrame:
    """Cluster held tickers by the connected components of their correlation graph."""
    edges = build_correlation_edges(
        returns, positions, min_correlation, min_dates, block_tickers
    )
    components = connected_components(edges).toDF("ticker_id", "root")
    held_tickers = (
        positions.select("ticker_id").distinct().join(components, "ticker_id", "left")
    )
    clusters = held_tickers.select(
        "ticker_id", F.coalesce("root", "ticker_id").alias("cluster_id")
    )
    cluster_size = F.count("*").alias("cluster_size")
    with_sizes = skew.with_group_totals(
        clusters, ["cluster_id"], "ticker_id", cluster_size
    )
    return with_sizes.select("ticker_id", "cluster_id", "cluster_size")


def _group_by_tile(
    returns: DataFrame, positions: DataFrame, min_dates: int, block_tickers: int
) -> GroupedData:
    return_series = pack_series(returns, TICKER_KEYS, "log_return").where(
        F.size("log_return") >= min_dates
    )
    position_keys = positions.select("portfolio_id", "ticker_id")
    tiled_positions = skew.replicate_to_tiles(
        position_keys, PORTFOLIO_KEYS, "ticker_id", block_tickers
    )
    ticker_shards = skew.Shards(position_keys, TICKER_KEYS, skew.WIDE_SHARD_ROWS)
    tiles = ticker_shards.fan_out(tiled_positions, return_series, "portfolio_id")
    return tiles.repartition(
        get_parallelism(returns.sparkSession), *_TILE_KEYS
    ).groupBy(*_TILE_KEYS)


def _compute_tile_correlations(tile: pa.Table, min_dates: int) -> pa.Table:
    calendar = arrays.build_calendar(tile["price_date"])
    returns = arrays.build_date_matrix(
        tile["price_date"], tile["log_return"], calendar, np.nan
    )
    tickers = tile["ticker_id"].to_numpy()
    blocks = tile["block"].to_numpy()
    low_block = arrays.first_value(tile, "low_block")
    high_block = arrays.first_value(tile, "high_block")
    left_mask = blocks == low_block
    right_mask = blocks == high_block

    n_dates, covariance, correlation = compute_pairwise_moments(
        returns[left_mask], returns[right_mask], min_dates
    )
    pair_mask = n_dates >= min_dates
    if low_block == high_block:
        pair_mask &= tickers[left_mask, None] < tickers[right_mask]
    row_idx, col_idx = np.nonzero(pair_mask)
    left_ids = tickers[left_mask][row_idx]
    right_ids = tickers[right_mask][col_idx]
    return pa.table(
        {
            "ticker_a": np.minimum(left_ids, right_ids),
            "ticker_b": np.maximum(left_ids, right_ids),
            "n_dates": n_dates[pair_mask].astype(np.int64),
            "covariance": covariance[pair_mask],
            "correlation": pa.array(correlation[pair_mask], from_pandas=True),
        }
    )


def compute_pairwise_moments(
    left: np.ndarray, right: np.ndarray, min_dates: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the common date count, covariance and correlation per ``left``/``right`` row pair.

    NaN represents a missing return in the inputs and an undefined statistic in the outputs.
    """
    (x, has_x), (y, has_y) = _center_returns(left), _center_returns(right)
    n = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    raw_xx = (x * x) @ has_y.T
    raw_yy = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        xy = x @ y.T - sum_x * sum_y / n
        xx = raw_xx - sum_x**2 / n
        yy = raw_yy - sum_y**2 / n
        is_unstable = (xx <= _CANCELLATION_TOLERANCE * raw_xx) | (
            yy <= _CANCELLATION_TOLERANCE * raw_yy
        )
        for i, j in zip(*np.nonzero(is_unstable & (n >= min_dates))):
            pair = np.stack([left[i], right[j]])[:, has_x[i] * has_y[j] > 0]
            pair -= pair[:, :1].copy()
            pair -= pair.mean(axis=1, keepdims=True)
            (xx[i, j], xy[i, j]), (_, yy[i, j]) = pair @ pair.T
        return n, xy / (n - 1), np.clip(xy / np.sqrt(xx * yy), -1.0, 1.0)


def _center_returns(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    valid_mask = ~np.isnan(returns)
    values = np.where(valid_mask, returns, 0.0)
    means = values.sum(axis=1, keepdims=True) / valid_mask.sum(axis=1, keepdims=True)
    return (values - means) * valid_mask, valid_mask.astype(float)
