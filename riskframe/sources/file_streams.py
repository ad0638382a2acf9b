"""Streaming file sources that keep the task count low regardless of the files per micro-batch."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import get_parallelism

# By default, Spark launches one listing task for each file in a micro-batch.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    files_per_batch: int | None = None,
    settings: Mapping[str, int] | None = None,
) -> DataFrame:
    """Stream each file in ``path`` once. Explicit session config takes precedence over ``settings``.

    A running file source reads config from the session that created it, not the streaming query's
    clone. The source is therefore created in a separate session to keep the caller's config intact.
    """
    source_session = spark.newSession()
    source_conf = {
        LISTING_PARALLELISM_KEY: get_parallelism(spark),
        **(settings or {}),
        **spark.conf.getAll,
    }
    for key, value in source_conf.items() - source_session.conf.getAll.items():
        source_session.conf.set(key, value)
    # With the default maxFileAge, Spark skips files more than a week older than the newest one.
    reader = (
        source_session.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", "36500d")
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _rebind_to_session(spark, reader.load(path))


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind another session's DataFrame to ``spark`` so that ``spark.streams`` lists its queries."""
    view_name = f"stream_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
