"""Build each symbol's latest feature window from its recent bars and per-period summaries.

Of the three features, only the volume z-score looks back more than a few days, and it needs only
the historical mean and standard deviation. The first closes of a history are a warm-up: they yield
no feature rows and are excluded from those statistics. A late or retracted close can shift the
warm-up, so each period stores its ``opening`` volumes apart from the moments of the ``later`` ones.

``bars`` always has one row per symbol and date, with a ``period`` that increases with the date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators import features, periods
from riskframe.operators.features import SEQUENCE_LENGTH, VOLATILITY_WINDOW

SYMBOL = ("symbol",)
PERIOD = (*SYMBOL, "period")

SUMMARY_COLUMNS = {
    "symbol": "string",
    "period": "date",
    "n_closes": "bigint",
    "opening": "array<double>",
    "later": periods.MOMENTS_TYPE,
}


def summarize_volumes(bars: DataFrame) -> DataFrame:
    """Count the positive closes and summarize their log volumes per symbol and period."""
    log_volume = features.log_volume(F.col("volume")).alias("logged")
    daily_volume = F.when(F.col("close_price") > 0, F.struct("price_date", log_volume))
    volumes = F.sort_array(F.collect_list(daily_volume))["logged"].alias("volumes")
    return (
        bars.groupBy(*PERIOD)
        .agg(volumes)
        .selectExpr(
            *PERIOD,
            "BIGINT(size(volumes)) AS n_closes",
            f"slice(volumes, 1, {VOLATILITY_WINDOW}) AS opening",
            f"{periods.moments_sql(_volumes_after_warmup_sql('volumes'))} AS later",
        )
    )


def compute_volume_stats(summaries: DataFrame) -> DataFrame:
    """Merge all of a symbol's summaries into log volume statistics over its ``feature_rows``.

    Returns the ``mean``, the standard deviation (``spread``) and the ``recent_periods`` needed for
    the latest window. Symbols with too few rows for a window or with constant volume are dropped.
    """
    newest_first = Window.partitionBy(*SYMBOL).orderBy(F.desc("period"))
    n_later_closes = F.sum("n_closes").over(newest_first) - F.col("n_closes")
    is_recent = n_later_closes < VOLATILITY_WINDOW + SEQUENCE_LENGTH
    flagged = summaries.filter("n_closes > 0").withColumn("is_recent", is_recent)
    histories = flagged.groupBy(*SYMBOL).agg(
        (F.sum("n_closes") - VOLATILITY_WINDOW).alias("feature_rows"),
        F.expr("collect_list(period) FILTER (WHERE is_recent) AS recent_periods"),
        F.expr("sort_array(collect_list(struct(period, opening, later))) AS parts"),
    )
    merged_moments = periods.moments_sql(
        _volumes_after_warmup_sql("flatten(parts.opening)"), others="parts.later"
    )
    volume_stats = histories.withColumn("whole", F.expr(merged_moments)).select(
        *(*SYMBOL, "feature_rows", "recent_periods", "whole.mean"),
        periods.deviation("whole").alias("spread"),
    )
    return volume_stats.filter(f"feature_rows >= {SEQUENCE_LENGTH} AND spread > 0")


def build_latest_windows(bars: DataFrame, volume_stats: DataFrame) -> DataFrame:
    """Compute the full-history ``features.build_latest_window`` from recent periods' ``bars``."""
    feature_rows = features.build_volatility_features(bars, SYMBOL).join(
        volume_stats, "symbol"
    )
    standardized = feature_rows.withColumn(
        "volume_z", F.expr("(log_volume - mean) / spread")
    )
    windows = features.build_latest_window(standardized, SYMBOL).drop("feature_rows")
    return windows.join(volume_stats.select(*SYMBOL, "feature_rows"), "symbol")


def _volumes_after_warmup_sql(volumes: str) -> str:
    """Build SQL that drops the warm-up values and nulls from an array of volumes."""
    return f"array_compact(slice({volumes}, {VOLATILITY_WINDOW + 1}, size({volumes})))"
