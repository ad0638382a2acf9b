"""Queries over the stored forecast history: latest values, rankings, accuracy and alerts.

The history is append-only, so reruns create duplicate ticker and date keys, heavily skewed toward
some tickers. Reruns are deduplicated by aggregation before any per-ticker window is applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.dates import FORECAST_HORIZON_DAYS
from riskframe.operators import skew
from riskframe.operators.ids import with_descending_rank
from riskframe.operators.series import TICKER_KEYS, as_of_join, window_by_date
from riskframe.schemas import WEIGHT_TOTAL_TYPE

BREACH_MULTIPLE = 3

_FORECAST_KEYS = ("ticker_id", "forecast_date")


def filter_next_day_forecasts(history: DataFrame) -> DataFrame:
    next_day = history.filter(F.col("horizon_days") == FORECAST_HORIZON_DAYS)
    return next_day.filter("predicted_volatility IS NOT NULL")


def deduplicate_forecasts(history: DataFrame) -> DataFrame:
    """Keep the most recently stored next-day prediction for each ticker and date."""
    latest_prediction = F.max_by("predicted_volatility", "id").alias(
        "predicted_volatility"
    )
    return (
        filter_next_day_forecasts(history)
        .groupBy(*_FORECAST_KEYS)
        .agg(latest_prediction)
    )


def get_latest_forecasts(history: DataFrame) -> DataFrame:
    """Return each ticker's latest forecast and ``prediction_change`` from its previous date."""
    date_window = window_by_date(TICKER_KEYS, "forecast_date")
    prediction = F.col("predicted_volatility")
    with_changes = deduplicate_forecasts(history).withColumns(
        {
            "prediction_change": prediction - F.lag(prediction).over(date_window),
            "is_newest": F.lead("forecast_date").over(date_window).isNull(),
        }
    )
    return with_changes.filter("is_newest").drop("is_newest")


def rank_forecasts(history: DataFrame) -> DataFrame:
    """Rank all tickers' latest forecasts by descending volatility; ties share a rank."""
    latest = get_latest_forecasts(history)
    ranked = with_descending_rank(
        latest, "predicted_volatility", "ticker_id", "volatility_rank"
    )
    return ranked.select(*latest.columns, "volatility_rank")


def with_realized_outcome(forecasts: DataFrame, returns: DataFrame) -> DataFrame:
    """Add the first absolute return on or after each forecast date.

    ``forecasts`` must have one row per ticker and forecast date.
    """
    abs_returns = returns.selectExpr(
        "ticker_id", "price_date", "abs(log_return) AS realised"
    )
    return as_of_join(
        forecasts, abs_returns, TICKER_KEYS, "forecast_date", "price_date", forward=True
    )


def forecast_accuracy(history: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute per-ticker errors of deduplicated forecasts against realized absolute returns."""
    error = F.col("predicted_volatility").cast("double") - F.col("realised")
    with_outcomes = with_realized_outcome(deduplicate_forecasts(history), returns)
    return with_outcomes.groupBy("ticker_id").agg(
        F.count(error).alias("n_scored"),
        F.count_if(error.isNull()).alias("n_pending"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error * error).alias("mse"),
    )


def find_forecast_breaches(
    history: DataFrame, returns: DataFrame, multiple: int = BREACH_MULTIPLE
) -> DataFrame:
    """Find positive forecasts, including reruns, with an outcome over ``multiple`` times larger."""
    forecasts = filter_next_day_forecasts(history).filter("predicted_volatility > 0")
    outcomes = with_realized_outcome(
        forecasts.select(*_FORECAST_KEYS).distinct(), returns
    )
    with_outcomes = skew.salted_join(forecasts, outcomes, _FORECAST_KEYS, "id")
    breaches = with_outcomes.filter(
        F.col("realised") > F.col("predicted_volatility") * multiple
    )
    return breaches.selectExpr(
        "id AS forecast_id",
        *_FORECAST_KEYS,
        "price_date",
        "predicted_volatility",
        "realised"
    )


def detect_forecast_collapse(history: DataFrame) -> DataFrame:
    """Flag dates where most tickers have the same prediction, which indicates degenerate models."""
    prediction = F.col("predicted_volatility")
    count = F.col("count")
    frequencies = (
        deduplicate_forecasts(history).groupBy("forecast_date", prediction).count()
    )
    daily_stats = frequencies.groupBy("forecast_date").agg(
        F.sum(count).alias("n_tickers"),
        F.count("*").alias("distinct_values"),
        F.min_by(prediction, F.struct(-count, prediction)).alias("common_value"),
        F.max(count).alias("common_count"),
        (F.max(prediction) - F.min(prediction)).alias("spread"),
    )
    is_collapsed = F.expr("common_count >= 2 AND 2 * common_count > n_tickers")
    return daily_stats.withColumn("collapsed", is_collapsed)


def compute_forecast_exposure(positions: DataFrame, history: DataFrame) -> DataFrame:
    """Sum the latest forecasts times absolute weights per portfolio, ignoring diversification."""
    position_forecasts = skew.salted_join(
        positions, get_latest_forecasts(history), TICKER_KEYS, "portfolio_id", "left"
    )
    abs_weight = F.abs("weight")
    exposure = abs_weight * F.col("predicted_volatility")
    is_covered = exposure.isNotNull()
    exposure_sort_key = F.when(is_covered, F.struct(-exposure, "ticker_id"))
    return position_forecasts.groupBy("portfolio_id").agg(
        F.sum(abs_weight).cast(WEIGHT_TOTAL_TYPE).alias("gross_weight"),
        F.sum(F.when(is_covered, abs_weight).otherwise(0))
        .cast(WEIGHT_TOTAL_TYPE)
        .alias("covered_weight"),
        F.sum(exposure).cast("decimal(28,10)").alias("weighted_volatility"),
        F.min_by("ticker_id", exposure_sort_key).alias("top_ticker_id"),
    )
