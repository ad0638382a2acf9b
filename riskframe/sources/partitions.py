"""Partitioning of stored tables by key group (a hash of the key) and period (a calendar quarter).

All bars for a date share a period, and all bars for a symbol share a key group. A partition has one
or more folders: appends add a folder, and updates rewrite only the folders with affected rows.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.schemas import Table

MIN_KEY_GROUPS = 8
MAX_KEY_GROUPS = 1_024

# Target partition size, which determines how much data a single-row update rewrites.
PARTITION_BYTES = 128 << 20

# Maximum folders per partition before compaction. The open period allows more folders than it has
# days, to absorb daily appends. Earlier periods allow only a few, for late-arriving rows.
MAX_OPEN_PERIOD_FOLDERS = 96
MAX_CLOSED_PERIOD_FOLDERS = 8

# Copying a partition adds a file for the changed rows. Files are compacted at this count.
COPIED_FILES = 4

# Maps partition names to their folders.
PartitionFolders = dict[str, list[str]]

_GROUP, _PERIOD = 0, 1
_PARTITION_COLUMN = "part"
_SEPARATOR = "_"
_PARTITION_PATH_PATTERN = f"([0-9a-f]{{32}}/{_PARTITION_COLUMN}=[^/]*)"
_DATED_PARTITION_PATTERN = re.compile(
    rf"/[0-9a-f]{{32}}/{_PARTITION_COLUMN}=\w+{_SEPARATOR}(\d{{1,5}})Q(\d)$"
)


def key_groups(spark: SparkSession) -> int:
    """Return a table's initial key group count: one per core, clamped to the allowed range.

    The shuffle partition count is tuned for the largest table and would over-partition the others.
    """
    return min(
        max(spark.sparkContext.defaultParallelism, MIN_KEY_GROUPS), MAX_KEY_GROUPS
    )


def compute_split_factor(table: Table, n_groups: int, partition_bytes: int) -> int:
    """Return how many groups to split each key group into, given the current partition size.

    An integer factor nests each new group in an old one, so work planned by group stays disjoint.
    """
    factor = min(partition_bytes // PARTITION_BYTES, MAX_KEY_GROUPS // n_groups)
    return max(factor, 1) if table.grouped_by else 1


def key_group(table: Table, n_groups: int) -> Column:
    key_col = table.grouped_by
    return F.expr(
        f"pmod(xxhash64(CAST({key_col} AS {table.columns[key_col]})), {n_groups})"
    )


def period_start(date_col: str) -> Column:
    """Truncate a date to the first day of its period."""
    return F.trunc(date_col, "quarter")


def period_number(date_col: str) -> Column:
    """Encode a date's year and quarter as a sortable integer, such as 20254 for 2025 Q4."""
    return F.year(date_col) * 10 + F.quarter(date_col)


def group_folders_by_period(folders: list[str]) -> dict[int, list[str]]:
    """Group folders by :func:`period_number`; return ``{}`` if any is not limited to one period."""
    folders_by_period = {}
    for folder in folders:
        if not (match := _DATED_PARTITION_PATTERN.search(folder)):
            return {}
        folders_by_period.setdefault(int("".join(match.groups())), []).append(folder)
    return folders_by_period


def write(
    table: Table,
    n_groups: int,
    df: DataFrame,
    path: str,
    prepartitioned_df: DataFrame | None = None,
) -> None:
    """Write ``df`` to a new folder, with one subfolder per partition if the table is partitioned.

    For partitioned tables, ``prepartitioned_df`` supplies additional rows that are already
    clustered by partition and need no shuffle.
    """
    if not table.is_partitioned:
        sorted_df = (
            df.sortWithinPartitions(*table.file_order) if table.file_order else df
        )
        sorted_df.write.parquet(path)
        return
    partition_name = F.concat_ws(_SEPARATOR, *_partition_columns(table, n_groups))
    partitioned_df = df.withColumn(_PARTITION_COLUMN, partition_name).hint(
        "rebalance", _PARTITION_COLUMN
    )
    if prepartitioned_df is not None:
        partitioned_df = partitioned_df.union(
            prepartitioned_df.withColumn(_PARTITION_COLUMN, partition_name)
        )
    sorted_df = partitioned_df.sortWithinPartitions(
        _PARTITION_COLUMN, *table.file_order
    )
    sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)


def get_partition_name(subfolder: str) -> str:
    return subfolder.rpartition(f"/{_PARTITION_COLUMN}=")[2]


def get_parent_folder(partition_folders: PartitionFolders) -> str:
    """Return the output folder in which :func:`write` created these partitions."""
    return next(iter(partition_folders.values()))[0].rpartition("/")[0]


def find_affected_partitions(
    table: Table, n_groups: int, df: DataFrame, partition_names: set[str]
) -> set[str]:
    """Prune ``partition_names`` to those matching ``df`` on the partitioning columns it contains."""
    if not partition_names:
        return partition_names
    source_cols = {_GROUP: table.grouped_by, _PERIOD: table.dated_by}
    known_dims = [
        dim
        for dim, column in source_cols.items()
        if column is None or column in df.columns
    ]
    partition_cols = _partition_columns(table, n_groups)
    # Safe to collect: the result is bounded by the number of key groups and periods, not rows.
    partition_values = set(
        map(
            tuple,
            df.select(*(partition_cols[dim] for dim in known_dims))
            .distinct()
            .collect(),
        )
    )
    return {
        name
        for name in partition_names
        if tuple(name.split(_SEPARATOR)[dim] for dim in known_dims) in partition_values
    }


def source_folder_column() -> Column:
    """Return a column identifying each scanned row's source folder; empty if unpartitioned."""
    return F.regexp_extract(
        "_metadata.file_path", f"{_PARTITION_PATH_PATTERN}/[^/]*$", 1
    )


def filter_folders(
    partition_folders: PartitionFolders, folder_ids: set[str]
) -> PartitionFolders:
    """Keep each partition's folders whose :func:`source_folder_column` value is in ``folder_ids``."""
    match_folder_id = re.compile(f"(?:{_PARTITION_PATH_PATTERN})?$").search
    return {
        name: [f for f in folders if match_folder_id(f)[0] in folder_ids]
        for name, folders in partition_folders.items()
    }


def spread(partition_folders: PartitionFolders) -> PartitionFolders:
    return {
        name: folders for name, folders in partition_folders.items() if len(folders) > 1
    }


def find_partitions_to_compact(partition_folders: PartitionFolders) -> PartitionFolders:
    """Return the partitions due for compaction. With daily appends, each is compacted once."""
    periods = {
        name: name.rpartition(_SEPARATOR)[2] for name in spread(partition_folders)
    }
    folder_limits = {max(periods.values(), default=None): MAX_OPEN_PERIOD_FOLDERS}
    return {
        name: partition_folders[name]
        for name, period in periods.items()
        if len(partition_folders[name])
        > folder_limits.get(period, MAX_CLOSED_PERIOD_FOLDERS)
    }


def _partition_columns(table: Table, n_groups: int) -> list[Column]:
    date_col = table.dated_by
    group_expr = (
        key_group(table, n_groups).cast("string") if table.grouped_by else F.lit("all")
    )
    period_sql = (
        f"coalesce(year({date_col}) || 'Q' || quarter({date_col}), 'undated')"
        if date_col
        else "'all'"
    )
    return [group_expr.alias("key_group"), F.expr(period_sql).alias("period")]
