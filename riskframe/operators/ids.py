"""Assign surrogate IDs and global ranks without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators import skew
from riskframe.session import materialize, get_parallelism

_BUCKETS_PER_TASK = 8


def with_surrogate_ids(
    df: DataFrame, last_id: int, key_cols: Sequence[str]
) -> DataFrame:
    """Add a unique ``id`` greater than ``last_id``. ``key_cols`` must uniquely identify each row.

    Rows are hashed into n buckets, each of which assigns IDs with a stride of n. The IDs have few
    gaps and depend only on the keys, so they are deterministic across task retries.
    """
    n_buckets = get_parallelism(df.sparkSession) * _BUCKETS_PER_TASK
    row_index = (
        F.row_number().over(Window.partitionBy("lane").orderBy(*key_cols)).cast("long")
        - 1
    )
    bucketed = df.withColumn("lane", F.pmod(F.xxhash64(*key_cols), F.lit(n_buckets)))
    return bucketed.withColumn(
        "id", row_index * n_buckets + F.col("lane") + last_id + 1
    ).drop("lane")


def with_descending_rank(
    df: DataFrame, metric_col: str, salt_by: str, output_col: str
) -> DataFrame:
    """Add a global descending rank on ``metric_col``, a non-null stored metric; ties share a rank.

    Rows are counted per value, and values are ranked within bands of width 0.1. The metric type
    allows at most 100,000 values per band and 200,000 bands, which bounds both window sizes.
    """
    value_counts = (
        df.groupBy(metric_col)
        .count()
        .withColumn("band", F.floor(F.col(metric_col) * 10))
    )
    band_counts = value_counts.groupBy("band").agg(F.sum("count").alias("count"))
    rows_in_higher_bands = F.sum("count").over(Window.orderBy(F.desc("band"))) - F.col(
        "count"
    )
    offsets = band_counts.select("band", rows_in_higher_bands.alias("offset"))
    band_window = Window.partitionBy("band").orderBy(F.desc(metric_col))
    rank = F.col("offset") + F.sum("count").over(band_window) - F.col("count") + 1
    ranks = value_counts.join(offsets, "band").select(
        metric_col, rank.alias(output_col)
    )
    return skew.salted_join(df, ranks, [metric_col], salt_by)


def range_partition_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition, sort and materialize rows, adding the partition ID as ``slice``.

    ``serial`` increments by one within each partition. Range boundaries are sampled to balance the
    partitions, so the input is read twice. A hot leading key can span multiple partitions, provided
    the remaining ``order_by`` keys distinguish its rows.
    """
    partitioned = df.repartitionByRange(get_parallelism(df.sparkSession), *order_by)
    id_cols = {
        "slice": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.sortWithinPartitions(*order_by).withColumns(id_cols))


def with_group_index(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add a zero-based row index per group without moving each group to a single partition.

    Rows are ordered by ``order_by``, and ``group_col`` must be non-null. If set, ``size`` names an
    additional column for the group's row count.
    """
    partitioned = range_partition_rows(df, [group_col, *order_by])
    group_window = Window.partitionBy(group_col)
    partition_stats = partitioned.groupBy(group_col, "slice").agg(
        F.count("*").alias("n"), F.min("serial").alias("low")
    )
    offset = F.sum("n").over(group_window.orderBy("slice")) - F.col("n") - F.col("low")
    group_size = F.sum("n").over(group_window).alias("total")
    offsets = partition_stats.select(
        group_col, "slice", offset.alias("shift"), group_size
    )
    new_cols = [
        F.expr(f"serial + shift AS {output_col}"),
        *([F.col("total").alias(size)] if size else []),
    ]
    return partitioned.join(materialize(offsets), [group_col, "slice"]).select(
        *df.columns, *new_cols
    )
