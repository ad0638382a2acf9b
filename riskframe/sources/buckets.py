"""Bucketed Parquet datasets, which avoid a shuffle in joins and aggregations on the bucket column.

Spark keeps bucketing metadata only in its catalog, so each call temporarily registers the directory
as an external table to plan the query. Dropping the table does not delete its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.schemas import Table
from riskframe.session import new_scratch_path, get_parallelism

# Multiples of this value modulo 1 form a low-discrepancy sequence: evenly spread at any length.
_GOLDEN_RATIO_CONJUGATE = 0.618034

# With this many candidate keys per bucket, about 1 row in 3,000 has none in its target bucket.
_CANDIDATES_PER_BUCKET = 8


def write_bucketed(df: DataFrame, path: str, table: Table, n_buckets: int) -> None:
    """Write ``df`` to a new directory with one file per bucket."""
    repartitioned = table.conform(df).repartition(n_buckets, table.key[0])
    writer = repartitioned.write.bucketBy(n_buckets, table.key[0]).sortBy(*table.key)
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=path)


def read_bucketed(
    spark: SparkSession, path: str, table: Table, n_buckets: int
) -> DataFrame:
    """Read the output of :func:`write_bucketed` as a DataFrame that is already hash-partitioned."""
    return _read_bucketed_table(spark, path, table.ddl, table.key[0], n_buckets)


def materialize_bucketed(df: DataFrame, key_col: str) -> DataFrame:
    """Write ``df`` to the shared directory as a bucketed table, without a shuffle, and read it back.

    Intended for a few large rows per task. ``key_col`` gets unique keys that balance the buckets.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "buckets")
    n_buckets = min(
        get_parallelism(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    df = _assign_balanced_bucket_keys(df, key_col, n_buckets)
    with _temp_table_name(spark) as table_name:
        writer = df.write.bucketBy(n_buckets, key_col)
        writer.saveAsTable(table_name, format="parquet", path=path, compression="zstd")
    return _read_bucketed_table(
        spark, path, df.schema.toNullable().toDDL(), key_col, n_buckets
    )


def _assign_balanced_bucket_keys(
    df: DataFrame, key_col: str, n_buckets: int
) -> DataFrame:
    """Assign unique keys whose hashes distribute the rows evenly across buckets.

    With about one row per bucket, arbitrary keys would leave a third of the buckets empty and put
    five rows in some. To avoid this skew, each row gets a disjoint range of candidate keys and
    uses the first that hashes to its target bucket.
    """
    partition_id = F.shiftright(key_col, 33)
    row_index = F.col(key_col) % (1 << 33)
    target_bucket = (
        partition_id + F.floor(row_index * n_buckets * _GOLDEN_RATIO_CONJUGATE)
    ) % n_buckets
    n_candidates = _CANDIDATES_PER_BUCKET * n_buckets
    # Cantor pairing maps each (partition_id, row_index) to a unique integer without bounding either.
    first_key = (
        F.shiftright((partition_id + row_index) * (partition_id + row_index + 1), 1)
        + row_index
    ) * n_candidates
    candidate_keys = F.sequence(first_key, first_key + n_candidates - 1)
    matching_keys = F.filter(
        candidate_keys, lambda key: F.pmod(F.hash(key), n_buckets) == target_bucket
    )
    with_ids = df.withColumn(key_col, F.monotonically_increasing_id())
    return with_ids.withColumn(key_col, F.coalesce(F.get(matching_keys, 0), first_key))


def _read_bucketed_table(
    spark: SparkSession, path: str, ddl: str, key_col: str, n_buckets: int
) -> DataFrame:
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({ddl}) USING parquet"
            f" CLUSTERED BY ({key_col}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"riskframe_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
