"""A pooled volatility model for all tickers, including those with too little history of their own.

The model is linear, in the style of Corsi's heterogeneous autoregression (HAR, 2009): it predicts
the next absolute return from typical absolute returns over several lookback windows. Every feature
is scaled by the ticker's own volatility, so the shared model still gives ticker-specific forecasts.
MLlib fits it in a single pass over the samples.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.statistics import array_mean, error_metrics
from riskframe.operators.features import FEATURE_COLUMNS, SEQUENCE_LENGTH
from riskframe.schemas import Table

POOLED_ERRORS = Table(
    "pooled_errors",
    {
        **dict.fromkeys(("ticker_id", "n_fit", "n_test"), "bigint"),
        **dict.fromkeys(
            ("mean_prediction", "test_mse", "test_mae", "baseline_mse"), "double"
        ),
    },
)

_LOOKBACK_WINDOWS = (5, 10, SEQUENCE_LENGTH)
_FEATURE_COLUMNS = [
    "median_move",
    *[
        f"{name}_{window}"
        for name in ("mean_move", "volume_effect")
        for window in _LOOKBACK_WINDOWS
    ],
]


def with_pooled_features(samples: DataFrame) -> DataFrame:
    """Replace each sample's ``x`` sequence with the pooled model's feature columns."""
    series_cols = {
        "moves": F.transform(
            "x", lambda row: F.abs(row[FEATURE_COLUMNS.index("log_return")])
        ),
        "volumes": F.transform("x", lambda row: row[FEATURE_COLUMNS.index("volume_z")]),
    }
    median = F.sort_array("moves")[SEQUENCE_LENGTH // 2]
    features = {}
    for window in _LOOKBACK_WINDOWS:
        features[f"mean_move_{window}"] = array_mean(F.slice("moves", -window, window))
        mean_volume_z = array_mean(F.slice("volumes", -window, window))
        features[f"volume_effect_{window}"] = F.col("median_move") * mean_volume_z
    with_median = samples.withColumns(series_cols).withColumn("median_move", median)
    return with_median.withColumns(features).drop("x", *series_cols)


def fit_pooled_model(train_df: DataFrame) -> LinearRegressionModel:
    return LinearRegression(labelCol="y", solver="normal").fit(
        _assemble_features(train_df)
    )


def pooled_errors(
    model: LinearRegressionModel, test_df: DataFrame, baseline: float
) -> DataFrame:
    """Compute per-ticker test error metrics for the model and for a constant baseline."""
    predictions = model.transform(_assemble_features(test_df))
    return predictions.groupBy("ticker_id").agg(
        (F.min("sample_no") - 1).alias("n_fit"),
        F.count("*").alias("n_test"),
        F.avg("prediction").alias("mean_prediction"),
        *error_metrics(F.col("prediction") - F.col("y"), "test_"),
        error_metrics(baseline - F.col("y"), "baseline_")[0],
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features").transform(
        df
    )
