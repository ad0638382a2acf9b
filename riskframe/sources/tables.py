"""Read-only access to a data folder.

The folder either holds one ``<table>.parquet`` file or folder per table, or is the root of a store.
"""

from pyspark.sql import DataFrame, SparkSession

from riskframe.schemas import Table
from riskframe.session import new_scratch_path
from riskframe.sources.store import Store


def table_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables with their declared schemas. Tables in a store come from a single snapshot."""
    with Store(spark, data_dir).transaction() as snapshot:
        return [
            (
                snapshot.read(table)
                if snapshot.has(table)
                else spark.read.schema(table.ddl).parquet(table_path(data_dir, table))
            )
            for table in tables
        ]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


def read_with_file_schema(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    """Read a table with the schema of its files, so that schema mismatches can be detected."""
    store = Store(spark, data_dir)
    if store.has(table):
        return store.read(table)
    return spark.read.parquet(table_path(data_dir, table))


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a store in the shared scratch folder with shallow clones of the given tables."""
    store = Store(spark, new_scratch_path(spark, "store"))
    with Store(spark, data_dir).transaction() as source, store.transaction() as draft:
        for table in tables:
            if source.has(table):
                draft.adopt(table, source)
            else:
                draft.attach(table, table_path(data_dir, table))
    return store
