"""Helpers shared by the tests: building and finding data, running DuckDB, and comparing rows."""

import datetime as dt
import math
import os
from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.schemas import Table
from riskframe.sources.store import Store

Rows = DataFrame | pa.Table | list[dict]


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_duckdb_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        # DuckDB window functions have produced nondeterministic results with multiple threads.
        connection.execute("SET TimeZone = 'UTC'; SET threads = 1")
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def as_dicts(rows: Rows) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def index_by_key(rows: Rows, *key: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = as_dicts(rows)
    result = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert rows match by column name, ignoring row order; only floats use ``tolerance``."""
    actual = as_dicts(actual)
    expected = as_dicts(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert row.keys() == expected_row.keys()
        assert all(
            _is_close(row[name], expected_row[name], tolerance) for name in row
        ), f"{row}\n{expected_row}"


def make_df(
    spark: SparkSession, table: Table, rows: Sequence[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def make_arrow_table(table: Table, rows: Sequence[tuple | dict]) -> pa.Table:
    """Cast rows to the table schema. Decimals and dates may be strings; missing values are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    schema = to_arrow_schema(StructType.fromDDL(table.ddl))
    columns = [
        [_coerce_value(row.get(field.name), field.type) for row in records]
        for field in schema
    ]
    return pa.table(columns, schema=schema)


def write_tables(folder: Path, tables: Mapping[Table, Sequence[tuple | dict]]) -> str:
    folder.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


def count_rows_on_disk(store: Store, table: Table) -> int:
    """Count the rows in all of a table's Parquet files, including superseded rows."""
    files = Path(store.root.removeprefix("file:"), table.name).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def weekdays(count: int, start: str = "2024-01-01") -> list[dt.date]:
    return np.busday_offset(start, np.arange(count), roll="forward").tolist()


def bars(
    closes: Mapping[int, Sequence], dates: Sequence[dt.date] | None = None
) -> list[dict]:
    """Build price rows from closes on ``dates`` (weekdays by default); ``...`` omits a bar."""
    rows = [
        {
            "ticker_id": ticker,
            "price_date": date,
            "close_price": close,
            "volume": 500 + 7 * day,
        }
        for ticker, series in closes.items()
        for day, (date, close) in enumerate(zip(dates or weekdays(len(series)), series))
        if close is not ...
    ]
    return [{"id": row_id, **row} for row_id, row in enumerate(rows, 1)]


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return round(Decimal(str(value)), data_type.scale)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return dt.date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return dt.datetime.fromisoformat(value).replace(tzinfo=dt.UTC)
    return value


def _sort_key(row: dict) -> list[str]:
    values = [row[name] for name in sorted(row)]
    return [
        str(value) for value in values if not isinstance(value, float | list | None)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 10
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*p, tolerance) for p in zip(actual, expected)
        )
    return actual == expected
