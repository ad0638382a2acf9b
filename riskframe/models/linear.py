"""Per-ticker ridge regression, used as the baseline for each ticker's neural network.

With three features the normal equations have a closed-form solution, so fitting takes one
aggregation and a few column expressions and runs entirely in the JVM.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.statistics import error_metrics
from riskframe.operators.features import FEATURE_COLUMNS

RIDGE_PENALTY = 1e-6
MIN_FIT_SAMPLES = 20

COEFFICIENTS = ("coef_return", "coef_vol", "coef_volume")

_FEATURE_INDICES = range(len(FEATURE_COLUMNS))


def linear_baseline(
    samples: DataFrame,
    penalty: float = RIDGE_PENALTY,
    min_fit_samples: int = MIN_FIT_SAMPLES,
) -> DataFrame:
    """Regress each ticker's target on its samples' last input row and evaluate on the test split.

    The penalty applies to the three coefficients, not to the intercept.
    """
    input_cols = [f"last_input.{name}" for name in FEATURE_COLUMNS]
    fit_filter = "FILTER (WHERE split <> 'test')"
    agg_exprs = [
        f"count(*) {fit_filter} AS n_fit",
        f"avg(y) {fit_filter} AS mean_y",
        *[f"avg({input_cols[i]}) {fit_filter} AS mean_{i}" for i in _FEATURE_INDICES],
        *[
            f"covar_pop({input_cols[i]}, y) {fit_filter} AS with_y_{i}"
            for i in _FEATURE_INDICES
        ],
        *[
            f"covar_pop({input_cols[i]}, {input_cols[j]}) {fit_filter} AS {_entry(i, j)}"
            for i, j in combinations_with_replacement(_FEATURE_INDICES, 2)
        ],
        "collect_list(struct(last_input, y)) FILTER (WHERE split = 'test') AS tests",
    ]
    ridge = {
        _entry(i, i): F.col(_entry(i, i)) + penalty / F.col("n_fit")
        for i in _FEATURE_INDICES
    }
    determinant = " + ".join(
        f"{_entry(0, j)} * {_cofactor_sql(0, j)}" for j in _FEATURE_INDICES
    )
    coef_exprs = {
        name: F.expr(
            " + ".join(f"{_cofactor_sql(i, j)} * with_y_{j}" for j in _FEATURE_INDICES)
        )
        / F.expr(determinant)
        for i, name in enumerate(COEFFICIENTS)
    }
    fits = (
        samples.groupBy("ticker_id")
        .agg(*map(F.expr, agg_exprs))
        .filter(F.col("n_fit") >= min_fit_samples)
        .withColumns(ridge)
        .withColumns(coef_exprs)
        .withColumn(
            "intercept",
            F.expr(
                f"mean_y - {_weighted_sum_sql([f'mean_{i}' for i in _FEATURE_INDICES])}"
            ),
        )
    )
    model_cols = ["intercept", *COEFFICIENTS]
    test_samples = fits.select("ticker_id", "n_fit", *model_cols, F.inline("tests"))
    metrics = test_samples.groupBy("ticker_id", "n_fit", *model_cols).agg(
        F.count("*").alias("n_test"),
        *error_metrics(
            F.expr(f"intercept + {_weighted_sum_sql(input_cols)} - y"), "test_"
        ),
    )
    return metrics.select(
        "ticker_id", "n_fit", "n_test", *model_cols, "test_mse", "test_mae"
    )


def _entry(row: int, column: int) -> str:
    """Return the column name for an entry of the symmetric covariance matrix (indices modulo 3)."""
    return "cov_{}_{}".format(*sorted((row % 3, column % 3)))


def _cofactor_sql(i: int, j: int) -> str:
    return (
        f"({_entry(i + 1, j + 1)} * {_entry(i + 2, j + 2)}"
        f" - {_entry(i + 1, j + 2)} * {_entry(i + 2, j + 1)})"
    )


def _weighted_sum_sql(values: list[str]) -> str:
    return (
        "("
        + " + ".join(f"{c} * {value}" for c, value in zip(COEFFICIENTS, values))
        + ")"
    )
