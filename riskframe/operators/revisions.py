"""Version history of each bar's close, with a validity interval per version (SCD Type 2).

This needs each bar's deliveries in order, and they may be heavily skewed towards one bar. So they
are range-partitioned into equal *chunks*, which splits a hot bar into *segments*. Runs of equal
closes are found within each chunk, and only each segment's first and last run are compared across
chunks. Most bars are never revised and are filtered out before that comparison.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.feed import BAR_KEYS, DELIVERY_ORDER
from riskframe.session import materialize, get_parallelism

_PIECE = (*BAR_KEYS, "chunk")
_VERSION = (
    *BAR_KEYS,
    "version_no",
    "close_price",
    "valid_from",
    "valid_to",
    "deliveries",
)


def build_close_versions(deliveries: DataFrame) -> DataFrame:
    """Return one row per version of each bar whose close changed. Replays are deduplicated."""
    runs = _drop_unrevised_bars(_find_runs_per_chunk(deliveries))
    is_boundary_run = (F.col("run_no") == 1) | F.col("valid_to").isNull()
    boundary_runs = _numbered_edges(runs.filter(is_boundary_run))
    boundary_versions = boundary_runs.groupBy(
        *BAR_KEYS, "version_no", "close_price"
    ).agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "chunk").alias("valid_to"),
        F.sum("deliveries").alias("deliveries"),
    )
    first_versions = boundary_runs.filter("run_no = 1").selectExpr(
        *_PIECE, "version_no AS first_version"
    )
    interior_versions = (
        runs.filter(~is_boundary_run)
        .join(first_versions, list(_PIECE))
        .withColumn("version_no", F.col("first_version") + F.col("run_no") - 1)
    )
    versions = boundary_versions.select(*_VERSION).union(
        interior_versions.select(*_VERSION)
    )
    return versions.filter("version_no > 1 OR valid_to IS NOT NULL")


def _find_runs_per_chunk(deliveries: DataFrame) -> DataFrame:
    """Find runs of equal closes per segment; each segment's last run has a null ``valid_to``."""
    n_partitions = get_parallelism(deliveries.sparkSession)
    deduplicated = deliveries.select(
        *BAR_KEYS, *DELIVERY_ORDER, "close_price"
    ).distinct()
    chunked = deduplicated.repartitionByRange(n_partitions, *BAR_KEYS, *DELIVERY_ORDER)
    segments = chunked.withColumn("chunk", F.spark_partition_id()).repartition(
        n_partitions, *_PIECE
    )
    segment_window = Window.partitionBy(*_PIECE)
    ordered_window = segment_window.orderBy(*DELIVERY_ORDER)
    numbered = segments.withColumns(
        {
            "place": F.row_number().over(ordered_window),
            "end": F.count("*").over(segment_window) + 1,
            "repeats": F.lag("close_price")
            .over(ordered_window)
            .eqNullSafe(F.col("close_price")),
        }
    )
    next_run_start = F.coalesce(F.lead("place").over(ordered_window), "end")
    runs = numbered.filter("place = 1 OR NOT repeats").select(
        *_PIECE,
        F.row_number().over(ordered_window).alias("run_no"),
        "close_price",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(ordered_window).alias("valid_to"),
        (next_run_start - F.col("place")).alias("deliveries"),
    )
    # Range boundaries are sampled, so materialize to give every consumer the same chunks.
    return materialize(runs)


def _drop_unrevised_bars(runs: DataFrame) -> DataFrame:
    """Drop bars with a single run, unless they may continue in another chunk."""
    bar_key = F.struct(*BAR_KEYS)
    chunk_bounds = runs.groupBy("chunk").agg(
        F.min(bar_key).alias("first_bar"), F.max(bar_key).alias("last_bar")
    )
    is_revised = F.expr("run_no > 1 OR valid_to IS NOT NULL")
    is_boundary_bar = (bar_key == F.col("first_bar")) | (bar_key == F.col("last_bar"))
    # Safe to broadcast: there is only one row of bounds per chunk.
    runs_with_bounds = runs.join(F.broadcast(chunk_bounds), "chunk")
    return runs_with_bounds.filter(is_revised | is_boundary_bar).select(*runs.columns)


def _numbered_edges(edges: DataFrame) -> DataFrame:
    """Assign version numbers to a bar's boundary runs; a run spanning chunks keeps one version."""
    bar_window = Window.partitionBy(*BAR_KEYS).orderBy("chunk", "run_no")
    is_same_close = (
        F.lag("close_price").over(bar_window).eqNullSafe(F.col("close_price"))
    )
    is_continuation = (F.row_number().over(bar_window) > 1) & is_same_close
    version_increment = (
        F.when(F.col("run_no") > 1, F.col("run_no") - 1)
        .when(is_continuation, 0)
        .otherwise(1)
    )
    valid_to = F.coalesce("valid_to", F.lead("valid_from").over(bar_window))
    with_increments = edges.withColumns(
        {"advance": version_increment, "valid_to": valid_to}
    )
    return with_increments.withColumn("version_no", F.sum("advance").over(bar_window))
