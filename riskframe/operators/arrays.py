"""Conversions between Arrow list columns and NumPy arrays, for code that runs on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def flatten_values(column: ListColumn) -> np.ndarray:
    """Recursively flatten a list column to a 1-D array. Dates become days since the epoch."""
    while pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
        column = pc.list_flatten(column)
    if pa.types.is_date32(column.type):
        column = column.cast(pa.int32())
    return column.to_numpy(zero_copy_only=False)


def row_lengths(column: ListColumn) -> np.ndarray:
    return pc.list_value_length(column).to_numpy(zero_copy_only=False)


def row_arrays(column: ListColumn) -> list[np.ndarray]:
    return np.split(flatten_values(column), np.cumsum(row_lengths(column)))[:-1]


def matrix_to_list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def build_calendar(*date_columns: ListColumn) -> np.ndarray:
    """Return the sorted distinct dates in packed date columns, as days since the epoch."""
    return np.unique(
        np.concatenate([flatten_values(column) for column in date_columns])
    )


def build_date_matrix(
    dates: ListColumn, values: ListColumn, calendar: np.ndarray, fill_value: float
) -> np.ndarray:
    """Align packed series in a matrix with one row per series and one column per calendar day."""
    matrix = np.full((len(dates), len(calendar)), fill_value)
    row_idx = np.repeat(np.arange(len(dates)), row_lengths(dates))
    matrix[row_idx, np.searchsorted(calendar, flatten_values(dates))] = flatten_values(
        values
    )
    return matrix


def first_value(group: pa.Table, col_name: str):
    """Return the value of a column that is constant within a group."""
    return group[col_name][0].as_py()
