"""Find highly correlated return histories with locality-sensitive hashing (LSH).

LSH avoids an all-pairs comparison. Each random hyperplane yields one signature bit, and two vectors
differ in that bit with probability proportional to their angle (Charikar, 2002). Tickers that match
on a whole *band* of bits share a bucket. A short fingerprint of additional bits filters out chance
collisions, so histories are shuffled and exact correlations computed only for the remaining pairs.

A large cluster of near duplicates collides in almost every band and has far more pairs than
tickers. A pair is therefore emitted only if it did not collide in the preceding few bands, and
pairs are verified in *tiles* that receive each history once, however many of their pairs need it.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators import arrays, skew
from riskframe.operators.market import MIN_RETURNS, build_unit_vectors
from riskframe.operators.series import TICKER_KEYS
from riskframe.session import materialize, get_parallelism

MIN_CORRELATION = 0.9

# False negative rate for a pair exactly at the threshold; it is lower for more correlated pairs.
MISS_RATE = 0.001

BUCKET_SHARD_ROWS = 1_024
TILE_PAIRS = 8_192

_FINGERPRINT_WORDS = 8
_FINGERPRINT_BITS = 64 * _FINGERPRINT_WORDS
_FINGERPRINT_DEVIATIONS = 4.5
_REMEMBERED_BANDS = 4

_TILE = ("block_a", "block_b", "part")


def choose_band_layout(
    n_vectors: int, min_correlation: float, miss_rate: float
) -> tuple[int, int]:
    """Return (bands, bits per band). Longer bands shrink buckets; more bands preserve recall."""
    bits = max(1, math.ceil(math.log2(max(n_vectors, 1))) - 2)
    collision_prob = min(
        (1 - _bit_flip_probability(min_correlation)) ** bits, 1 - miss_rate
    )
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), bits


def find_correlated_pairs(
    returns: DataFrame,
    min_correlation: float = MIN_CORRELATION,
    min_returns: int = MIN_RETURNS,
    miss_rate: float = MISS_RATE,
    seed: int = 0,
) -> DataFrame:
    """Find ticker pairs whose unit vectors have a dot product of at least ``min_correlation``.

    A few pairs may be missed, but there are no false positives and the correlations are exact.
    """
    vectors = materialize(build_unit_vectors(returns, min_returns))
    bands, bits = choose_band_layout(vectors.count(), min_correlation, miss_rate)
    signatures = vectors.mapInArrow(
        partial(_compute_signatures, bands, bits, seed),
        "ticker_id long, fingerprint array<long>, buckets array<long>",
    )
    candidates = materialize(
        _find_candidate_pairs(materialize(signatures), min_correlation)
    )
    correlations = _compute_exact_correlations(candidates, vectors)
    return correlations.filter(F.col("correlation") >= min_correlation)


def assign_pair_tiles(pairs: DataFrame) -> DataFrame:
    """Assign pairs to tiles of at most ``TILE_PAIRS``, so that pairs in a tile share tickers.

    Both tickers are hashed into blocks, with the block count chosen so tiles average half full.
    """
    n_blocks = F.lit(math.isqrt(2 * pairs.count() // TILE_PAIRS) + 1)
    blocks = {
        f"block_{side}": F.pmod(F.xxhash64(f"ticker_{side}"), n_blocks) for side in "ab"
    }
    row_number = F.row_number().over(
        Window.partitionBy(*blocks).orderBy("ticker_a", "ticker_b")
    )
    return pairs.withColumns(blocks).withColumn("part", F.ceil(row_number / TILE_PAIRS))


def get_tile_tickers(tiled_pairs: DataFrame) -> DataFrame:
    """Return the distinct tickers in each tile from :func:`assign_pair_tiles`."""
    ticker = F.explode(F.array("ticker_a", "ticker_b")).alias("ticker_id")
    return tiled_pairs.select(*_TILE, ticker).distinct()


def _bit_flip_probability(correlation: float) -> float:
    return math.acos(correlation) / math.pi


def _find_candidate_pairs(signatures: DataFrame, min_correlation: float) -> DataFrame:
    words = range(_FINGERPRINT_WORDS)
    band_lags = range(1, _REMEMBERED_BANDS + 1)
    left, right = [
        signatures.selectExpr("*", "posexplode(buckets) AS (band, bucket)").selectExpr(
            "band",
            "bucket",
            f"ticker_id AS ticker_{side}",
            *[f"fingerprint[{word}] AS {side}{word}" for word in words],
            *[f"get(buckets, band - {lag}) AS {side}_before{lag}" for lag in band_lags],
        )
        for side in "ab"
    ]
    flip_prob = _bit_flip_probability(min_correlation)
    mean_distance = _FINGERPRINT_BITS * flip_prob
    max_distance = mean_distance + _FINGERPRINT_DEVIATIONS * math.sqrt(
        mean_distance * (1 - flip_prob)
    )
    hamming_distance = " + ".join(f"bit_count(a{word} ^ b{word})" for word in words)
    collisions = skew.Shards(left, ["band", "bucket"], BUCKET_SHARD_ROWS).fan_out(
        left, right, "ticker_a"
    )
    collided_recently = " OR ".join(
        f"a_before{lag} = b_before{lag}" for lag in band_lags
    )
    new_pairs = collisions.filter(
        f"ticker_a < ticker_b AND ({collided_recently}) IS NOT TRUE"
    )
    candidates = new_pairs.filter(f"{hamming_distance} <= {math.ceil(max_distance)}")
    return candidates.select("ticker_a", "ticker_b").distinct()


def _compute_exact_correlations(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    tiled_pairs = assign_pair_tiles(pairs)
    tile_tickers = materialize(get_tile_tickers(tiled_pairs))
    ticker_shards = skew.Shards(tile_tickers, TICKER_KEYS, skew.WIDE_SHARD_ROWS)
    histories = ticker_shards.fan_out(tile_tickers, vectors, ", ".join(_TILE))
    n_partitions = get_parallelism(pairs.sparkSession)
    # Both sides share lineage, so re-alias the columns to avoid ambiguous references.
    sides = tiled_pairs, histories.toDF(*histories.columns)
    tiles, tile_histories = (
        side.repartition(n_partitions, *_TILE).groupBy(*_TILE) for side in sides
    )
    return tiles.cogroup(tile_histories).applyInArrow(
        _compute_dot_products, "ticker_a long, ticker_b long, correlation double"
    )


def _compute_signatures(
    bands: int, bits: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_planes = _FINGERPRINT_BITS + bands * bits
    for batch in batches:
        calendar = arrays.build_calendar(batch["price_date"])
        # Seed the RNG per date so that all tasks generate the same hyperplanes independently.
        planes = np.empty((len(calendar), n_planes), np.float32)
        for row, day in zip(planes, calendar.astype(np.uint32)):
            np.random.default_rng([seed, day]).standard_normal(
                dtype=np.float32, out=row
            )
        vectors = arrays.build_date_matrix(
            batch["price_date"], batch["unit"], calendar, 0.0
        )
        vectors = vectors.astype(np.float32)
        fingerprints = np.packbits(vectors @ planes[:, :_FINGERPRINT_BITS] > 0, axis=1)
        buckets = np.zeros((len(vectors), bands), np.int64)
        for planes_for_bit in np.split(planes[:, _FINGERPRINT_BITS:], bits, axis=1):
            buckets = 2 * buckets + (vectors @ planes_for_bit > 0)
        yield pa.record_batch(
            {
                "ticker_id": batch["ticker_id"],
                "fingerprint": arrays.matrix_to_list_column(
                    fingerprints.view(np.int64)
                ),
                "buckets": arrays.matrix_to_list_column(buckets),
            }
        )


def _compute_dot_products(pairs: pa.Table, histories: pa.Table) -> pa.Table:
    pairs, histories = pairs.select(["ticker_a", "ticker_b"]), histories.sort_by(
        "ticker_id"
    )
    calendar = arrays.build_calendar(histories["price_date"])
    vectors = arrays.build_date_matrix(
        histories["price_date"], histories["unit"], calendar, 0.0
    )
    a, b = (
        vectors[np.searchsorted(histories["ticker_id"], side)] for side in pairs.columns
    )
    return pairs.append_column(
        "correlation", [np.minimum(np.einsum("ij,ij->i", a, b), 1.0)]
    )
