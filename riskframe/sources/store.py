"""A folder of Parquet tables with atomic multi-table commits.

Spark writes every change to a new subfolder, using ``partitionBy`` for large tables. A versioned
JSON manifest then lists the subfolders of each partition, and readers use the latest version. So a
read is a plain scan, appends do not rewrite existing rows, a failed job's writes are invisible to
readers, and a job can commit its progress atomically with its output.
Files are never deleted. A store supports one writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.schemas import Table
from riskframe.sources import partitions
from riskframe.sources.buckets import read_bucketed, write_bucketed
from riskframe.sources.files import Folder
from riskframe.sources.keys import KeySet
from riskframe.sources.partitions import PartitionFolders

Progress = int | list[str]

# Manifest key for unpartitioned folders, which may contain any of a table's rows.
_UNPARTITIONED = ""


class MissingTableError(LookupError):
    """Raised when a table does not exist in the store."""


class Store:
    """Transactional access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._version = 0
        self._state: dict = {"tables": {}, "progress": {}}
        self._in_transaction = False

    @property
    def root(self) -> str:
        return self._folder.url

    def at(self, root: str) -> "Store":
        """Return the store at ``root``, reusing this one and its transaction if the roots match."""
        other = Store(self.spark, root)
        return self if other.root == self.root else other

    @contextmanager
    def transaction(self) -> Iterator["Store"]:
        """Yield a draft store that reads its own writes and commits them atomically on exit.

        A nested transaction joins the outer one, so jobs can be composed into larger ones.
        """
        if self._in_transaction:
            yield self
            return
        snapshot = self._current()
        draft = copy.copy(self)
        draft._state, draft._in_transaction = copy.deepcopy(snapshot), True
        yield draft
        if draft._state != snapshot:
            self._folder.create_text(
                _version_file(draft._version + 1), json.dumps(draft._state)
            )
            self._version, self._state = draft._version + 1, draft._state

    def has(self, table: Table) -> bool:
        return table.name in self._current()["tables"]

    def folders(self, table: Table) -> list[str]:
        """Return every folder that currently holds rows of ``table``."""
        return self._urls(self._entry(table)["partitions"])

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded and uncommitted writes, including any in progress."""
        unused = []
        for name, entry in self._current()["tables"].items():
            in_use = set(self._urls(entry["partitions"]))
            parents_in_use = {folder.rpartition("/")[0] for folder in in_use}
            for write_dir in self._folder.contents(name):
                if write_dir in parents_in_use:
                    unused += (
                        set(self._folder.contents(self._relative(write_dir))) - in_use
                    )
                elif write_dir not in in_use:
                    unused.append(write_dir)
        return sorted(unused)

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the table; later changes do not affect the returned DataFrame.

        If ``near`` is given, prune the scan to the partitions matching its keys or dates.
        """
        entry = self._entry(table)
        if entry["spark_buckets"] and entry["partitions"]:
            return read_bucketed(
                self.spark, *self.folders(table), table, entry["spark_buckets"]
            )
        to_scan = (
            entry["partitions"] if near is None else self._reached(table, entry, near)
        )
        return self._scan(table, to_scan)

    def read_keys(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read the rows that match a row of ``keys`` on all of its columns."""
        if not self.folders(table):
            return table.empty(self.spark)
        return KeySet(table, keys).matching(self.read(table, near=keys), "left_semi")

    def key_group(self, table: Table) -> Column:
        """Return an expression for a row's key group number in ``table``."""
        return partitions.key_group(table, self._entry(table)["key_groups"])

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        with self._editing(table):
            pass

    def new_folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}/{uuid.uuid4().hex}"

    def attach(self, table: Table, folder: str) -> None:
        """Register the files in ``folder`` as the table's entire contents, without copying them.

        They are not partitioned, so the first update has to rewrite them all.
        """
        with self._editing(table) as (_, entry):
            unpartitioned = {
                _UNPARTITIONED: [self._relative(Folder(self.spark, folder).url)]
            }
            entry.update(partitions=unpartitioned, spark_buckets=0)

    def adopt(self, table: Table, source: "Store") -> None:
        """Shallow-clone the table from another store. The clone references the source's files."""
        source_entry = source._entry(table)
        urls = {
            name: source._urls({name: paths})
            for name, paths in source_entry["partitions"].items()
        }
        with self._editing(table) as (_, entry):
            entry.update(source_entry, partitions=urls)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, repartitioning it. Return the rows as read back."""
        with self._editing(table) as (draft, entry):
            entry["key_groups"] = max(
                entry["key_groups"], partitions.key_groups(self.spark)
            )
            draft._swap(table, entry, entry["partitions"], df)
            return draft.read(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df``, whose keys must be new to the table. Return its rows as read back."""
        with self._editing(table) as (draft, entry):
            written = self._write(table, entry, df)
            appended = self._scan(table, written)
            if entry["spark_buckets"]:
                draft.replace(table, draft.read(table).union(appended))
            else:
                draft._enlist(table, entry, written)
                draft._merge(
                    table,
                    entry,
                    partitions.find_partitions_to_compact(entry["partitions"]),
                )
            return appended

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert ``df`` on the table's key. ``df`` is evaluated several times."""
        self.replace_keys(table, df.select(*table.key), df)

    def replace_keys(self, table: Table, keys: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching ``keys`` and insert ``df``, which has those keys or new ones.

        ``keys`` has a subset of the table's columns and is evaluated several times. Only folders
        that may contain a match are rewritten, so rows with new keys cost no more than an append.
        If the keys can be broadcast, the other rows in those folders are copied without a shuffle.
        """
        with self._editing(table) as (draft, entry):
            key_set = KeySet(table, keys)
            affected = self._holding(table, entry, key_set)
            if affected or not keys.isEmpty() or not df.isEmpty():
                affected = entry["partitions"] if entry["spark_buckets"] else affected
                existing = self._scan(table, affected)
                unmatched = (
                    key_set.matching(existing, "left_anti") if affected else existing
                )
                if _is_compacted(affected, existing) and key_set.are_broadcast:
                    draft._swap(table, entry, affected, df, gathered=unmatched)
                else:
                    draft._swap(
                        table, entry, affected, unmatched.union(table.conform(df))
                    )
                draft._merge(
                    table,
                    entry,
                    partitions.find_partitions_to_compact(entry["partitions"]),
                )

    def rewrite(self, table: Table, near: DataFrame, transform: Callable) -> None:
        """Rewrite the partitions that :meth:`read` selects for ``near``, applying ``transform``."""
        with self._editing(table) as (draft, entry):
            affected = self._reached(table, entry, near)
            draft._swap(table, entry, affected, transform(self._scan(table, affected)))

    def compact(self, table: Table) -> None:
        """Compact each partition that appends have fragmented across several folders."""
        with self._editing(table) as (draft, entry):
            draft._merge(table, entry, partitions.spread(entry["partitions"]))

    def bucket(self, table: Table, n_buckets: int) -> None:
        """Keep the table in ``n_buckets`` Spark buckets by its first key column; 0 disables this.

        Operations keyed on that column then need no shuffle in sessions with as many shuffle
        partitions. The trade-off is that the table is one folder, rewritten on every change.
        """
        with self._editing(table) as (draft, entry):
            df = draft.read(table)
            entry["spark_buckets"] = n_buckets
            draft.replace(table, df)

    def last_id(self, table: Table) -> int:
        """Return the high-water mark of the table's ids, or 0 if there is none.

        The previous value is stored and used as a filter, which lets Parquet skip older files.
        """
        with self._editing(table) as (draft, entry):
            new_rows = draft.read(table).filter(F.col("id") > entry["last_id"])
            entry["last_id"] = new_rows.agg(F.max("id")).first()[0] or entry["last_id"]
            return entry["last_id"]

    def progress(self, job: str) -> Progress | None:
        """Return the job's last recorded progress: a batch id or the names of completed steps."""
        return self._current()["progress"].get(job)

    def record_progress(self, job: str, position: Progress | None) -> None:
        """Record a job's progress, or clear it if ``position`` is ``None``."""
        with self.transaction() as draft:
            positions = {**draft._state["progress"], job: position}
            draft._state["progress"] = {
                name: p for name, p in positions.items() if p is not None
            }

    def _current(self) -> dict:
        if self._in_transaction:
            return self._state
        # Versions are consecutive, so exponential search finds the latest without listing files.
        version, stride = self._version, 1
        while stride:
            if self._folder.holds(_version_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._version:
            self._state = json.loads(self._folder.read_text(_version_file(version)))
            self._version = version
        return self._state

    def _entry(self, table: Table) -> dict:
        entry = self._current()["tables"].get(table.name)
        if entry is None:
            raise MissingTableError(f"{self.root} has no table {table.name}")
        return entry

    @contextmanager
    def _editing(self, table: Table) -> Iterator[tuple["Store", dict]]:
        with self.transaction() as draft:
            key_groups = partitions.key_groups(self.spark)
            empty = {
                "partitions": {},
                "key_groups": key_groups,
                "spark_buckets": 0,
                "last_id": 0,
            }
            yield draft, draft._state["tables"].setdefault(table.name, empty)

    def _reached(self, table: Table, entry: dict, df: DataFrame) -> PartitionFolders:
        """Return the existing partitions that may contain the keys and dates in ``df``."""
        existing = entry["partitions"]
        if existing.keys() == {_UNPARTITIONED}:
            return {} if df.isEmpty() else dict(existing)
        names = partitions.find_affected_partitions(
            table, entry["key_groups"], df, set(filter(None, existing))
        )
        if _UNPARTITIONED in existing and (names or not df.isEmpty()):
            names.add(_UNPARTITIONED)
        return {name: existing[name] for name in names}

    def _holding(self, table: Table, entry: dict, key_set: KeySet) -> PartitionFolders:
        """Return the affected folders, scanning for the keys where a row could be in several."""
        affected = self._reached(table, entry, key_set.rows)
        has_mixed_layout = _UNPARTITIONED in affected and len(affected) > 1
        if candidates := affected if has_mixed_layout else partitions.spread(affected):
            scan = self._scan(table, candidates).withColumn(
                "folder", partitions.source_folder_column()
            )
            matches = (
                key_set.matching(scan, "left_semi")
                .select("folder")
                .distinct()
                .collect()
            )
            affected |= partitions.filter_folders(
                candidates, {folder for (folder,) in matches}
            )
        return {name: folders for name, folders in affected.items() if folders}

    def _merge(self, table: Table, entry: dict, to_compact: PartitionFolders) -> None:
        if to_compact:
            self._swap(
                table,
                entry,
                to_compact,
                self._scan(table, to_compact).hint("rebalance"),
            )

    def _swap(
        self,
        table: Table,
        entry: dict,
        to_replace: PartitionFolders,
        df: DataFrame,
        gathered: DataFrame | None = None,
    ) -> None:
        """Write ``df`` and any ``gathered`` rows, superseding ``to_replace`` in the manifest."""
        if entry["spark_buckets"]:
            folder = self.new_folder(table)
            write_bucketed(df, folder, table, entry["spark_buckets"])
            written = {_UNPARTITIONED: [self._relative(folder)]}
        else:
            written = self._write(table, entry, df, gathered)
        removed = {folder for folders in to_replace.values() for folder in folders}
        retained = {
            n: [f for f in paths if f not in removed]
            for n, paths in entry["partitions"].items()
        }
        entry["partitions"] = {
            name: folders for name, folders in retained.items() if folders
        }
        self._enlist(table, entry, written)

    def _enlist(self, table: Table, entry: dict, written: PartitionFolders) -> None:
        """Add a write's folders to the manifest, and split the key groups if they are too large."""
        for name, folders in written.items():
            entry["partitions"].setdefault(name, []).extend(folders)
        if written and _UNPARTITIONED not in written:
            mean_bytes = self._folder.size(
                partitions.get_parent_folder(written)
            ) // len(written)
            if (
                factor := partitions.compute_split_factor(
                    table, entry["key_groups"], mean_bytes
                )
            ) > 1:
                entry["key_groups"] *= factor
                self._merge(table, entry, entry["partitions"])

    def _write(
        self,
        table: Table,
        entry: dict,
        df: DataFrame,
        gathered: DataFrame | None = None,
    ) -> PartitionFolders:
        url = self.new_folder(table)
        partitions.write(table, entry["key_groups"], table.conform(df), url, gathered)
        if not table.is_partitioned:
            return {_UNPARTITIONED: [self._relative(url)]}
        folders = map(self._relative, self._folder.contents(self._relative(url)))
        return {partitions.get_partition_name(folder): [folder] for folder in folders}

    def _scan(self, table: Table, partition_folders: PartitionFolders) -> DataFrame:
        if not partition_folders:
            return table.empty(self.spark)
        return self.spark.read.schema(table.ddl).parquet(*self._urls(partition_folders))

    def _relative(self, folder: str) -> str:
        return folder.removeprefix(f"{self.root}/")

    def _urls(self, partition_folders: PartitionFolders) -> list[str]:
        folders = [
            folder
            for name in sorted(partition_folders)
            for folder in partition_folders[name]
        ]
        return [
            folder if ":/" in folder else f"{self.root}/{folder}" for folder in folders
        ]


def _is_compacted(partition_folders: PartitionFolders, scan: DataFrame) -> bool:
    """Return whether the data is partitioned and has too few files to need compaction."""
    if not partition_folders or _UNPARTITIONED in partition_folders:
        return False
    return len(scan.inputFiles()) < partitions.COPIED_FILES * len(partition_folders)


def _version_file(version: int) -> str:
    return f"_versions/{version:012d}.json"
