"""Feature engineering and sample generation for the volatility models.

Training and forecasting share these definitions. Every window is partitioned by ticker, so the
pipeline from bars to samples needs only one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskframe.functions import statistics as stats
from riskframe.functions.dates import forecast_date
from riskframe.operators.portfolios import PositionBook
from riskframe.operators.returns import (
    PER_SYMBOL,
    compute_log_returns,
    compute_return_steps,
)
from riskframe.operators.series import (
    PORTFOLIO_KEYS,
    TICKER_KEYS,
    window_by_date,
    pack_series,
)

# Returns per rolling volatility window, feature rows per sample, and holdout fractions.
VOLATILITY_WINDOW = 5
SEQUENCE_LENGTH = 20
TEST_FRACTION = 0.15
VALIDATION_FRACTION = 0.15

FEATURE_COLUMNS = ("log_return", "rolling_vol", "volume_z")


def log_volume(volume: Column) -> Column:
    """Return ``ln(volume + 1)``, or null for a missing or negative volume."""
    return F.when(volume >= 0, F.log(volume.cast("double") + 1))


def volume_zscore(log_volume_col: Column, window: WindowSpec) -> Column:
    """Return the z-score over ``window``, or null if it has fewer than two distinct values."""
    return F.try_divide(
        log_volume_col - F.avg(log_volume_col).over(window),
        F.stddev_samp(log_volume_col).over(window),
    )


def feature_vector() -> Column:
    return F.array(*FEATURE_COLUMNS)


def with_rolling_volatility(
    returns: DataFrame,
    keys: Sequence[str] = TICKER_KEYS,
    window_size: int = VOLATILITY_WINDOW,
) -> DataFrame:
    """Add ``rolling_vol``, the sample stddev of the last ``window_size`` returns; null if fewer."""
    date_window = window_by_date(keys)
    stddev = F.stddev_samp("log_return").over(
        date_window.rowsBetween(1 - window_size, 0)
    )
    has_full_window = F.row_number().over(date_window) >= window_size
    return returns.withColumn("rolling_vol", F.when(has_full_window, stddev))


def build_volatility_features(
    bars: DataFrame,
    keys: Sequence[str] = TICKER_KEYS,
    align: str = PER_SYMBOL,
    look_ahead: bool = True,
) -> DataFrame:
    """Build one feature row per return that has a rolling volatility.

    With ``look_ahead``, volume is standardized over all of the ticker's feature rows, including
    future ones. Otherwise it is standardized over an expanding window ending at each date.
    """
    frame_end = Window.unboundedFollowing if look_ahead else Window.currentRow
    zscore_window = window_by_date(keys).rowsBetween(
        Window.unboundedPreceding, frame_end
    )
    features = with_rolling_volatility(
        compute_log_returns(bars, keys, align), keys
    ).filter("rolling_vol IS NOT NULL")
    log_volume_col = log_volume(F.col("volume")).alias("log_volume")
    features = features.select(
        *keys, "price_date", "log_return", "rolling_vol", log_volume_col
    )
    return features.withColumn(
        "volume_z", volume_zscore(F.col("log_volume"), zscore_window)
    )


def build_training_sequences(
    features: DataFrame,
    keys: Sequence[str] = TICKER_KEYS,
    gap: int = 1,
    length: int = SEQUENCE_LENGTH,
    include_unlabeled: bool = False,
) -> DataFrame:
    """Build one sample per feature row that has enough preceding rows and a following row.

    ``x`` holds the ``length`` rows ending ``gap`` rows before the current one, oldest first. ``y``
    is the absolute return of the next row, dated ``target_date``. The default gap therefore trains
    a model to predict two rows ahead; 0 gives a true next-day target. ``is_complete`` is false if
    ``x`` contains a null, and ``last_input`` is the last row of ``x``. Spark prunes ``x`` from
    plans that do not use it.

    ``include_unlabeled`` also keeps the remaining rows, with a null ``y``, and sorts each series
    by date. Each ``x`` can then be rebuilt from ``last_input`` over the trailing ``length`` rows,
    including the current one.
    """
    date_window = window_by_date(keys)
    input_window = date_window.rowsBetween(1 - gap - length, -gap)
    samples = features.select(
        *keys,
        "price_date",
        F.lead("price_date").over(date_window).alias("target_date"),
        F.collect_list(feature_vector()).over(input_window).alias("x"),
        F.lag(F.struct(*FEATURE_COLUMNS), gap).over(date_window).alias("last_input"),
        F.abs(F.lead("log_return").over(date_window)).alias("y"),
        (F.count("volume_z").over(input_window) == length).alias("is_complete"),
        (F.row_number().over(date_window) >= length + gap).alias("has_inputs"),
    )
    if include_unlabeled:
        masked = samples.withColumn("y", F.expr("IF(has_inputs, y, NULL)")).drop(
            "has_inputs"
        )
        return masked.sortWithinPartitions(*keys, "price_date")
    return samples.filter("has_inputs AND y IS NOT NULL").drop("has_inputs")


def is_complete(x: Column) -> Column:
    """Check that a stored sample's inputs contain no nulls."""
    return F.forall(x, lambda row: row[FEATURE_COLUMNS.index("volume_z")].isNotNull())


def split_chronologically(
    samples: DataFrame,
    keys: Sequence[str] = TICKER_KEYS,
    test_fraction: float = TEST_FRACTION,
    validation_fraction: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Add ``sample_no`` and ``split``, assigning train, validation and test in date order."""
    date_window = window_by_date(keys)
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sample_no = F.row_number().over(date_window).cast("long")
    n_fit = F.floor(F.count("*").over(unbounded_window) * (1 - test_fraction))
    split = (
        F.when(sample_no <= F.floor(n_fit * (1 - validation_fraction)), "train")
        .when(sample_no <= n_fit, "validation")
        .otherwise("test")
    )
    return samples.withColumns({"sample_no": sample_no, "split": split})


def build_split_samples(
    bars: DataFrame, keys: Sequence[str] = TICKER_KEYS
) -> DataFrame:
    """Build null-free samples from bars and assign each to train, validation or test."""
    samples = build_training_sequences(build_volatility_features(bars, keys), keys)
    return split_chronologically(samples.filter("is_complete"), keys)


def build_next_day_samples(
    bars: DataFrame, keys: Sequence[str] = TICKER_KEYS
) -> DataFrame:
    """Build null-free, one-step-ahead samples that do not change when later bars arrive."""
    samples = build_training_sequences(
        build_volatility_features(bars, keys, look_ahead=False), keys, gap=0
    )
    return samples.filter("is_complete").drop("is_complete")


def build_latest_window(
    features: DataFrame,
    keys: Sequence[str] = TICKER_KEYS,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Collect each ticker's last ``length`` feature rows into ``x``, its next forecast input.

    Tickers with fewer ``feature_rows`` are retained for reporting. ``is_complete`` is false for
    those tickers and for any whose window contains a null.
    """
    date_window = window_by_date(keys)
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = features.withColumns(
        {
            "feature_rows": F.count("*").over(unbounded_window),
            "row_no": F.row_number().over(date_window),
        }
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("price_date", feature_vector().alias("vector")))
    )
    recent_features = numbered.filter(F.col("row_no") > F.col("feature_rows") - length)
    return recent_features.groupBy(*keys, "feature_rows").agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        forecast_date(F.max("price_date")).alias("forecast_date"),
        sorted_rows["vector"].alias("x"),
        (F.count("volume_z") == length).alias("is_complete"),
    )


def build_historical_windows(
    features: DataFrame,
    keys: Sequence[str] = TICKER_KEYS,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Rebuild each complete ``x`` from :func:`build_latest_window` as of its ``forecast_date``.

    Volumes are standardized over all feature rows up to the end of the window. A row's z-score
    therefore differs between windows and never depends on later bars.
    """
    expanding_window = window_by_date(keys).rowsBetween(Window.unboundedPreceding, 0)
    rolling_window = window_by_date(keys).rowsBetween(1 - length, 0)
    windows = features.select(
        *keys,
        forecast_date(F.col("price_date")).alias("forecast_date"),
        F.collect_list(F.array(*FEATURE_COLUMNS[:-1], "log_volume"))
        .over(rolling_window)
        .alias("rows"),
        F.count("log_volume").over(rolling_window).alias("n_volumes"),
        F.avg("log_volume").over(expanding_window).alias("mean"),
        F.stddev_samp("log_volume").over(expanding_window).alias("spread"),
    )
    x_expr = (
        "transform(rows, row -> array(row[0], row[1], (row[2] - mean) / spread)) AS x"
    )
    complete_windows = windows.filter(f"n_volumes = {length} AND spread > 0")
    return complete_windows.selectExpr(*keys, "forecast_date", x_expr)


def build_aligned_windows(
    prices: DataFrame, positions: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build ``x`` from each member's last ``length`` feature rows on its portfolio's aligned dates.

    All members of a portfolio have the same ``feature_rows`` and ``forecast_date``.
    """
    book = PositionBook(positions)
    warmup_rows = VOLATILITY_WINDOW - 1
    aligned_dates = pack_series(book.returns(prices), PORTFOLIO_KEYS).withColumn(
        "feature_rows", F.size("price_date") - warmup_rows
    )
    daily_returns = compute_return_steps(prices).withColumn(
        "log_volume", log_volume(F.col("volume"))
    )
    members = book.member_series(
        aligned_dates.filter(F.col("feature_rows") >= length),
        daily_returns,
        "log_return",
        "log_volume",
    )
    volumes = F.col("volumes")
    mean = F.col("mean_volume")
    has_variance = F.array_min(volumes) < F.array_max(volumes)
    non_null_volumes = F.array_compact(
        F.slice("log_volume", warmup_rows + 1, F.col("feature_rows"))
    )
    with_volume_stats = (
        members.withColumn("volumes", non_null_volumes)
        .withColumn("mean_volume", stats.array_mean(volumes))
        .withColumn(
            "volume_spread", F.when(has_variance, stats.array_stddev(volumes, mean))
        )
    )

    # Spark re-evaluates expressions referenced in a lambda for every element. Keep full-series
    # computations in the higher-order functions' arguments so each lambda reads only a few values.
    volume_z = F.zip_with(
        F.slice("log_volume", -length, length),
        F.array_repeat(F.struct("mean_volume", "volume_spread"), length),
        lambda value, volume_stats: F.try_divide(
            value - volume_stats["mean_volume"], volume_stats["volume_spread"]
        ),
    )
    return_windows = F.array(
        *[F.slice("recent", i + 1, VOLATILITY_WINDOW) for i in range(length)]
    )

    def build_feature_row(returns: Column, zscore: Column) -> Column:
        return F.array(
            returns[warmup_rows],
            stats.array_stddev(returns, stats.array_mean(returns)),
            zscore,
        )

    recent_returns = F.slice("log_return", -length - warmup_rows, length + warmup_rows)
    return with_volume_stats.withColumn("recent", recent_returns).select(
        "portfolio_id",
        "ticker_id",
        F.col("feature_rows").cast("long"),
        forecast_date(F.element_at("price_date", -1)).alias("forecast_date"),
        F.zip_with(return_windows, volume_z, build_feature_row).alias("x"),
    )


def get_latest_aligned_features(prices: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each member's latest feature row from :func:`build_aligned_windows` as columns."""
    feature_cols = {name: F.col("x")[0][i] for i, name in enumerate(FEATURE_COLUMNS)}
    return (
        build_aligned_windows(prices, positions, length=1)
        .withColumns(feature_cols)
        .drop("x")
    )
