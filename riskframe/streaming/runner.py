"""Sources and the exactly-once sink shared by all streaming jobs.

Market data can be corrected months later, so no job uses a watermark: late data is never dropped,
and results do not depend on arrival order or batching.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.schemas import Table
from riskframe.session import new_scratch_path, get_parallelism
from riskframe.sources.file_streams import LISTING_PARALLELISM_KEY, stream_files
from riskframe.sources.files import Folder
from riskframe.sources.partitions import period_start
from riskframe.sources.store import Store

REPLAY_BATCHES = 3
MAX_LITERALS = 2_000

# Batches between compactions. Each batch adds a directory to every log partition it writes to.
COMPACTION_BATCHES = 16

# By default, Spark runs one listing task per input directory and shuffles each batch into
# 200 partitions, even on a single machine.
_PARALLELISM_KEYS = (LISTING_PARALLELISM_KEY, "spark.sql.shuffle.partitions")


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir`` using the table's declared schema."""
    return stream_files(spark, input_dir, "parquet", table.ddl, files_per_batch or None)


def replay_as_stream(
    df: DataFrame, table: Table, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream existing rows, unchanged and in no particular order, in about ``n_batches`` batches.

    Rows are assigned to batches by hash, which costs one scan per batch but avoids a shuffle.
    """
    spark = df.sparkSession
    input_dir = new_scratch_path(df.sparkSession, "inbox")
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n_batches))
    for batch_index in range(n_batches):
        df.filter(bucket == batch_index).write.parquet(input_dir, mode="append")
    files_per_batch = math.ceil(len(Folder(spark, input_dir).names()) / n_batches)
    return read_stream(spark, input_dir, table, files_per_batch)


def start_job(
    store: Store,
    target: Table,
    stream: DataFrame,
    apply_batch: Callable[[Store, DataFrame], None],
    trigger_interval: str | None = None,
    log_tables: Sequence[Table] = (),
) -> StreamingQuery:
    """Apply each batch of ``stream`` to the store exactly once to maintain the ``target`` table.

    With a ``trigger_interval`` such as ``"1 minute"`` the job keeps running; without one, it stops
    after processing the available data. Either way, a restart resumes from the checkpoint in the
    store. A batch's writes are committed together with its batch ID, so a batch that Spark replays
    after a crash is not applied twice. ``log_tables`` are the tables that batches append to.
    """
    job_name = f"stream/{target.name}"
    with store.transaction() as setup:
        for table in (target, *log_tables):
            setup.create(table)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with store.transaction() as draft:
            last_committed_id = draft.progress(job_name)
            if last_committed_id is not None and batch_id <= last_committed_id:
                return
            apply_batch(draft, batch)
            draft.record_progress(job_name, batch_id)
            if (batch_id + 1) % COMPACTION_BATCHES == 0:
                for table in log_tables:
                    draft.compact(table)

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _override_parallelism(stream.sparkSession):
        return writer.start(checkpointLocation=f"{store.root}/_streams/{target.name}")


def ensure_summary_table(
    store: Store,
    summary_table: Table,
    log_table: Table,
    summarize: Callable[[DataFrame], DataFrame],
) -> None:
    """Create the ``summary_table`` for ``log_table`` if it does not exist.

    If the log already exists without summaries, it is repartitioned and the summaries are
    backfilled, so the job can resume from its checkpoint without reprocessing input.
    """
    with store.transaction() as draft:
        if draft.has(log_table) and not draft.has(summary_table):
            draft.replace(
                summary_table,
                summarize(draft.replace(log_table, draft.read(log_table))),
            )
        draft.create(summary_table)


def with_period(df: DataFrame) -> DataFrame:
    """Add a ``period`` column identifying the date partition of each row's ``price_date``."""
    return df.withColumn("period", period_start("price_date"))


def read_periods(store: Store, log_table: Table, period_keys: DataFrame) -> DataFrame:
    """Read logged bars for the keys and periods in ``period_keys``, scanning only their partitions."""
    stored_bars = store.read(
        log_table, near=period_keys.withColumnRenamed("period", "price_date")
    )
    return with_period(stored_bars).join(
        period_keys.distinct(), period_keys.columns, "left_semi"
    )


class AffectedKeys:
    """The distinct keys in a batch, used to filter stored tables to the matching rows.

    Only the partitions for those keys are read. A small key set becomes a literal ``IN`` predicate,
    which lets scans skip non-matching row groups; a larger one is matched with a semi join.
    """

    def __init__(self, batch: DataFrame, key: str):
        self.key = key
        self.keys = batch.select(key).distinct()
        self._literals = [
            _sql_literal(value) for (value,) in self.keys.take(MAX_LITERALS + 1)
        ]

    def read(self, store: Store, table: Table) -> DataFrame:
        return self.among(store.read(table, near=self.keys))

    def among(self, df: DataFrame) -> DataFrame:
        if 0 < len(self._literals) <= MAX_LITERALS:
            return df.filter(f"{self.key} IN ({', '.join(self._literals)})")
        return df.join(self.keys, self.key, "left_semi")


def _sql_literal(value: int | str) -> str:
    return (
        f"STRING(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
    )


@contextmanager
def _override_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any unset parallelism configs while a stream starts and clones the session."""
    unset_keys = [
        conf_key
        for conf_key in _PARALLELISM_KEYS
        if spark.conf.get(conf_key, None) is None
    ]
    for conf_key in unset_keys:
        spark.conf.set(conf_key, get_parallelism(spark))
    try:
        yield
    finally:
        for conf_key in unset_keys:
            spark.conf.unset(conf_key)
