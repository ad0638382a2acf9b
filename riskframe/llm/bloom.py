"""A split-block Bloom filter (Putze et al., 2007) as a small table, built and probed in SQL.

Each key hashes to one block of eight 64-bit lanes and sets one bit per lane. Each block is a row in
a table of bounded size, which can be broadcast even when the key set itself is too large.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Gives a false positive rate of about 0.1%.
BITS_PER_MEMBER = 16

# About 50 MB as a hash relation. The false positive rate rises beyond 16 million members.
MAX_BLOCKS = 1 << 19

_LANES = 8
_LANE_BITS = 64


def might_match(
    rows: DataFrame, members: DataFrame, key: str, n_members: int
) -> DataFrame:
    """Return the rows whose ``key`` is in ``members``, plus a few false positives.

    ``key`` must have the same type in both DataFrames, and null keys match each other.
    ``n_members`` only sizes the filter, so a bad estimate never causes false negatives. Rows are
    not shuffled and are returned unchanged, including duplicates.
    """
    n_blocks = math.ceil(n_members * BITS_PER_MEMBER / (_LANES * _LANE_BITS))
    n_blocks = min(max(n_blocks, 1), MAX_BLOCKS)
    block_id, masks = _get_bit_positions(F.col(key), n_blocks)
    lanes = (F.bit_or(mask).alias(f"lane_{i}") for i, mask in enumerate(masks))
    bloom_filter = members.groupBy(block_id.alias("block")).agg(*lanes).alias("filter")

    block_id, masks = _get_bit_positions(F.col("probe." + key), n_blocks)
    join_condition = block_id == F.col("filter.block")
    for i, mask in enumerate(masks):
        join_condition &= F.col(f"filter.lane_{i}").bitwiseAND(mask) != 0
    return rows.alias("probe").join(
        F.broadcast(bloom_filter), join_condition, "left_semi"
    )


def _get_bit_positions(key: Column, n_blocks: int) -> tuple[Column, list[Column]]:
    """Return a key's block id and its bit mask for each lane, using two independent hashes."""
    one = F.lit(1).cast("long")
    lane_hash = F.xxhash64(key, F.lit(1))
    shifts = (
        F.shiftright(lane_hash, 8 * i).bitwiseAND(_LANE_BITS - 1) for i in range(_LANES)
    )
    masks = [F.call_function("shiftleft", one, shift.cast("int")) for shift in shifts]
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)), masks
