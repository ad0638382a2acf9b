"""Jobs that create, load and validate the core tables, plus write helpers shared by other jobs."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators import quality
from riskframe.operators.ids import with_surrogate_ids
from riskframe.schemas import CORE_TABLES, TICKERS, Table
from riskframe.session import run_concurrently
from riskframe.sources.store import Store


class SchemaError(ValueError):
    """Raised when incoming rows do not match the target table's schema."""


class ConstraintError(ValueError):
    """Raised when a write would violate a constraint on the core tables."""


def create_store(store: Store) -> None:
    """Create the five core tables if they do not exist."""
    with store.transaction() as txn:
        for table in CORE_TABLES:
            txn.create(table)


def import_tables(store: Store, sources: Mapping[Table, DataFrame]) -> None:
    """Append source rows as is, including ids, skipping rows identical to those already stored.

    Nothing is committed if a source has a mismatched schema or the result violates a constraint.
    """
    for table, df in sources.items():
        if dict(df.dtypes) != dict(table.columns):
            raise SchemaError(
                f"{table.name} needs ({table.ddl}), got {df.schema.simpleString()}"
            )

    def append_missing_rows(txn: Store, table: Table) -> None:
        txn.append(table, find_missing_rows(sources[table], txn.read(table)))

    with store.transaction() as txn:
        create_store(txn)
        run_concurrently(
            store.spark, [partial(append_missing_rows, txn, table) for table in sources]
        )
        violations = check_constraints(txn).filter("n_rows > 0").collect()
        if violations:
            details = [
                "{}: {} in {} rows, such as {}".format(*row)
                for row in sorted(violations)
            ]
            raise ConstraintError("; ".join(details))


def check_constraints(store: Store) -> DataFrame:
    """Return one row per core table constraint, with the number of rows that violate it."""
    tickers = store.read(TICKERS)
    checks = [
        quality.constraint_violations(t, store.read(t), tickers) for t in CORE_TABLES
    ]
    return reduce(DataFrame.union, checks)


def profile_store(store: Store) -> DataFrame:
    """Return row, null and distinct counts for every column of the core tables."""
    return reduce(
        DataFrame.union, [quality.column_profile(t, store.read(t)) for t in CORE_TABLES]
    )


def find_missing_rows(
    incoming: DataFrame, existing: DataFrame, join_keys: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows not in ``existing``, using a null-safe anti join. Duplicates are preserved."""
    condition = " AND ".join(
        f"offered.{name} <=> known.{name}" for name in join_keys or incoming.columns
    )
    return incoming.alias("offered").join(
        existing.alias("known"), F.expr(condition), "left_anti"
    )


def with_id_and_created_at(
    txn: Store, table: Table, df: DataFrame, unique_key: Sequence[str]
) -> DataFrame:
    """Add new surrogate ids for ``table`` and ``created_at``. Rows must be unique on ``unique_key``."""
    timestamped = df.withColumn("created_at", F.current_timestamp())
    return with_surrogate_ids(timestamped, txn.last_id(table), unique_key)


def quarantine_rows(store: Store, table: Table, rejected: DataFrame) -> None:
    """Append rejected rows to a quarantine table for inspection, skipping those already in it."""
    with store.transaction() as txn:
        txn.create(table)
        new_rejects = find_missing_rows(table.conform(rejected), txn.read(table))
        txn.append(table, new_rejects.hint("rebalance"))
