"""Single-machine reference implementations used to verify the Spark results."""

import importlib.util

import numpy as np

from riskframe.queries.catalog import discover_queries
from riskframe.queries.common_sql import TICKER_RETURNS
from riskframe.queries.features_sql import PREPARE_TRAINING_SEQUENCES
from tests.support import run_duckdb_sql


def get_sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB SQL for each query that defines it, keyed by query name."""
    sql_by_query = {}
    for name, query in discover_queries().items():
        module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(module_name):
            sql_by_query[name] = getattr(
                importlib.import_module(module_name), name.upper(), None
            )
    return {name: sql for name, sql in sql_by_query.items() if sql}


def reference_forward_pass(weights, x) -> float:
    """Run the saved LSTM network on one sample, computing each gate explicitly."""
    weight_iter = iter(np.asarray(weights, float))

    def read_weights(*shape: int) -> np.ndarray:
        return np.fromiter(weight_iter, float, np.prod(shape)).reshape(shape)

    def sigmoid(v: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-v))

    sequence = np.asarray(x)
    for input_size, units in ((3, 32), (32, 16)):
        w = read_weights(input_size, 4 * units)
        u = read_weights(units, 4 * units)
        b = read_weights(4 * units)
        h = np.zeros(units)
        c = np.zeros(units)
        outputs = []
        for x_t in sequence:
            i, f, g, o = np.split(x_t @ w + h @ u + b, 4)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            outputs.append(h)
        sequence = outputs
    return float(
        (
            np.maximum(h @ read_weights(16, 8) + read_weights(8), 0)
            @ read_weights(8, 1)
            + read_weights(1)
        )[0]
    )


def load_valid_models(data_path: str) -> dict[str, np.ndarray]:
    rows = run_duckdb_sql(
        "FROM volatility_models WHERE len(weights) = 7889", data_path
    ).to_pylist()
    models = {row["symbol"]: np.array(row["weights"], float) for row in rows}
    return {
        symbol: weights
        for symbol, weights in models.items()
        if np.isfinite(weights).all()
    }


def load_valid_samples(
    data_path: str,
) -> dict[str, tuple[list, np.ndarray, np.ndarray]]:
    """Load each symbol's null-free samples in date order as ``(dates, inputs, targets)``."""
    sql = f"""
        SELECT symbol, list(COLUMNS(['price_date', 'x', 'y']) ORDER BY price_date)
        FROM ({PREPARE_TRAINING_SEQUENCES}) WHERE list_count(flatten(x)) = 60 GROUP BY symbol"""
    rows = (row.values() for row in run_duckdb_sql(sql, data_path).to_pylist())
    return {symbol: (dates, np.array(x), np.array(y)) for symbol, dates, x, y in rows}


def load_normalized_returns(data_path: str) -> tuple[list[int], np.ndarray]:
    """Load ticker IDs and their mean-centered, L2-normalized returns.

    Tickers with fewer than 60 returns or with constant returns are excluded.
    """
    returns = run_duckdb_sql(
        f"WITH {TICKER_RETURNS} FROM returns", data_path
    ).to_pandas()
    matrix = returns.pivot(index="price_date", columns="ticker_id", values="r")
    matrix = matrix.loc[:, (matrix.count() >= 60) & (matrix.nunique() > 1)]
    centered = (matrix - matrix.mean()).fillna(0).to_numpy().T
    return list(matrix.columns), centered / np.linalg.norm(
        centered, axis=1, keepdims=True
    )
