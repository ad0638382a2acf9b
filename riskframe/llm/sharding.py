"""Balance shards by bytes, tokens and rows simultaneously using vector bin packing.

Each group of rows has a three-dimensional demand vector and is assigned to the shard that maximizes
its dot product with the residual capacity (Panigrahy et al., "Heuristics for Vector Bin Packing",
2011). The heuristic is sequential. To parallelize it, a bounded number of the heaviest groups is
assigned first, and the rest are hashed into buckets ("lanes"), each of which is packed
independently into its own share of the remaining capacity.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import salted_join, text_digest, sanitize_text, with_row_ids
from riskframe.operators.arrays import first_value
from riskframe.operators.ids import with_group_index
from riskframe.session import materialize, get_parallelism

DEMANDS = ("size", "n_tokens", "n_rows")

# Weights for bytes in the dot product; tokens and rows each have weight 1. The weight increases
# while any shard is outside the tolerance of its byte target, so byte balance takes priority.
BYTE_WEIGHTS = (4, 64, 1 << 10, 1 << 20, 1 << 40)
BYTE_TOLERANCE = 0.01

# Groups per shard in each lane: enough for small groups to balance out large ones.
LANE_GROUPS_PER_SHARD = 256

# Maximum number of heavy groups packed up front on the driver. The rest are packed in lanes.
MAX_HEAVY_GROUPS = 50_000

_MAX_SWEEPS = 8
_GROUP = ["digest", "piece"]
_PLACEMENT = "digest binary, piece long, bin int"


def document_metrics(n_tokens: Column | None = None) -> list[Column]:
    """Return the ``digest``, ``size`` and ``n_tokens`` columns required by :func:`assign_shards`.

    Identical texts form a group, and null text is treated as empty. The size is the UTF-8 length
    plus one for a separator. ``n_tokens`` defaults to the word count.
    """
    if n_tokens is None:
        n_tokens = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return [
        text_digest(sanitize_text()),
        (F.zeroifnull(F.octet_length("text")).cast("long") + 1).alias("size"),
        F.zeroifnull(n_tokens).cast("long").alias("n_tokens"),
    ]


def assign_shards(metrics_df: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with ``doc_id`` and the :func:`document_metrics` columns.

    A group stays in one shard unless it exceeds a shard's byte capacity, in which case it is split
    into the fewest pieces that fit. A single text is never split, so an oversized one overfills its
    shard. ``slot`` is the 0-based index within a shard, ordered by ``doc_id`` with nulls first, and
    duplicate rows get distinct slots. The result is independent of input partitioning. Other
    columns are preserved, but an existing ``shard`` or ``slot`` is replaced. Empty input returns an
    empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = with_row_ids(
        metrics_df.select(
            F.struct("*").alias("row"), "doc_id", "digest", "size", "n_tokens"
        )
    ).withColumn("piece", F.lit(0).cast("long"))
    groups = _aggregate_groups(rows)
    totals = groups.agg(*(F.sum(name) for name in DEMANDS)).first()
    capacity = np.array([total or 1 for total in totals]) / n_shards

    # Safe to collect: fewer than n_shards groups can exceed a shard's byte capacity.
    oversized = groups.filter((F.col("size") > capacity[0]) & (F.col("n_rows") > 1))
    if digests := [group.digest for group in oversized.collect()]:
        rows = _split_oversized_groups(rows, F.col("digest").isin(digests), capacity[0])
        groups = _aggregate_groups(rows)

    assigned = salted_join(
        rows, _assign_groups_to_bins(groups, capacity, n_shards), _GROUP, "row_id"
    )
    indexed = with_group_index(
        materialize(assigned), "bin", ["doc_id", "digest", "row_id"], "slot"
    )
    row = F.col("row").withField("shard", F.col("bin")).withField("slot", F.col("slot"))
    return indexed.select(row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame, path: str, n_shards: int, n_tokens: Column | None = None
) -> None:
    """Write documents and their slots to a new Parquet directory, partitioned by ``shard``."""
    metrics_df = docs.select(
        F.struct("*").alias("doc"), "doc_id", *document_metrics(n_tokens)
    )
    doc = (
        F.col("doc").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    assigned = (
        assign_shards(metrics_df, n_shards).select(doc.alias("doc")).select("doc.*")
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def pack_bins(demands: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Return each demand vector's bin, packing largest first. Updates ``residual`` in place.

    Early items are assigned without regard to later ones, so further passes remove and reassign
    each item using the same heuristic. Every move reduces the sum of squared residuals.
    """
    bins = np.full(len(demands), -1)
    order = np.argsort(-demands.sum(axis=1), kind="stable")
    free_bytes = residual[:, 0]
    tolerance = BYTE_TOLERANCE * residual[:, 0].mean()
    for byte_weight in BYTE_WEIGHTS:
        items = list(zip(order, demands[order], demands[order] * (byte_weight, 1, 1)))
        for _ in range(_MAX_SWEEPS):
            previous_bins = bins.copy()
            for item, demand, weighted in items:
                if bins[item] >= 0:
                    residual[bins[item]] += demand
                bins[item] = (residual @ weighted).argmax()
                residual[bins[item]] -= demand
            if np.array_equal(bins, previous_bins):
                break
        # A bin is unbalanced if it overflows or has more free capacity than later items could fill.
        if max(-free_bytes.min(), free_bytes.max() - free_bytes.sum()) <= tolerance:
            break
    return bins


def _aggregate_groups(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in DEMANDS]
    return materialize(rows.withColumn("n_rows", F.lit(1)).groupBy(*_GROUP).agg(*sums))


def _dominant_share(capacity: np.ndarray) -> Column:
    """Return the largest fraction of shard capacity that a group uses in any dimension."""
    return F.greatest(
        *(F.col(name) / float(limit) for name, limit in zip(DEMANDS, capacity))
    )


def _split_oversized_groups(
    rows: DataFrame, is_oversized: Column, shard_bytes: float
) -> DataFrame:
    sort_cols = ["doc_id", "row_id"]
    indexed = with_group_index(
        rows.filter(is_oversized), "digest", sort_cols, "copy", size="n_copies"
    )
    max_rows = F.greatest(F.floor(F.lit(shard_bytes) / F.col("size")), F.lit(1))
    split_rows = indexed.withColumn(
        "piece", F.col("copy") % F.ceil(F.col("n_copies") / max_rows)
    )
    return rows.filter(~is_oversized).union(split_rows.select(*rows.columns))


def _assign_groups_to_bins(
    groups: DataFrame, capacity: np.ndarray, n_shards: int
) -> DataFrame:
    spark = groups.sparkSession
    n_lanes = max(1, math.ceil(groups.count() / (LANE_GROUPS_PER_SHARD * n_shards)))
    # A group is heavy if it needs more than a quarter of one lane's share of a shard.
    heavy = groups.filter(_dominant_share(capacity) * n_lanes > 0.25)
    heavy = (
        heavy.orderBy(_dominant_share(capacity).desc(), *_GROUP)
        .limit(MAX_HEAVY_GROUPS)
        .toArrow()
    )
    residual = np.ones((n_shards, len(DEMANDS)))
    heavy_bins = _build_placements(
        heavy, pack_bins(_normalize_demands(heavy, capacity), residual)
    )
    heavy_bins = spark.createDataFrame(heavy_bins, _PLACEMENT)

    light = groups.join(F.broadcast(heavy_bins), _GROUP, "left_anti")
    lanes = light.withColumn("lane", F.pmod(F.xxhash64(*_GROUP), F.lit(n_lanes)))
    lanes = lanes.repartition(get_parallelism(spark), "lane").groupBy("lane")
    free_capacity = residual.clip(1e-12)
    pack_lane = partial(_pack_lane, capacity, free_capacity / free_capacity.sum(axis=0))
    return heavy_bins.union(
        lanes.applyInArrow(lambda lane: pack_lane(lane), _PLACEMENT)
    )


def _pack_lane(
    capacity: np.ndarray, room_shares: np.ndarray, lane: pa.Table
) -> pa.Table:
    lane = lane.sort_by([(name, "ascending") for name in _GROUP])
    demands = _normalize_demands(lane, capacity)
    # Permute the shard order per lane so that ties do not favour one shard.
    shards = np.random.default_rng(first_value(lane, "lane")).permutation(
        len(room_shares)
    )
    return _build_placements(
        lane, shards[pack_bins(demands, room_shares[shards] * demands.sum(axis=0))]
    )


def _normalize_demands(groups: pa.Table, capacity: np.ndarray) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in DEMANDS]) / capacity


def _build_placements(groups: pa.Table, bins: np.ndarray) -> pa.Table:
    return groups.select(_GROUP).append_column("bin", pa.array(bins, pa.int32()))
