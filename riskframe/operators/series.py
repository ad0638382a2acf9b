"""Building blocks for daily time series.

A series has at most one row per date, so its size is bounded by the calendar regardless of the
number of tickers and portfolios. This makes it safe to hold in a window partition or an array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

TICKER_KEYS = ("ticker_id",)
PORTFOLIO_KEYS = ("portfolio_id",)


def window_by_date(keys: Sequence[str], date_column: str = "price_date") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(date_column)


def pack_series(
    daily: DataFrame,
    keys: Sequence[str],
    *value_cols: str,
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Pack each series into one row of parallel, date-sorted ``price_date`` and value arrays.

    Primitive arrays are much smaller and faster to shuffle than the equivalent rows.
    ``totals`` are additional aggregates to compute in the same pass.
    """
    columns = ["price_date", *value_cols]
    grouped = daily.groupBy(*keys).agg(_collect_sorted_days(value_cols), *totals)
    return grouped.selectExpr("*", *[f"days.{name}" for name in columns]).drop("days")


def unpack_series(packed: DataFrame, *value_cols: str) -> DataFrame:
    """Explode :func:`pack_series` output to one row per date, repeating the other columns."""
    other_cols = [
        name for name in packed.columns if name not in ("price_date", *value_cols)
    ]
    exploded = packed.selectExpr(
        *other_cols, *value_cols, "posexplode(price_date) AS (i, price_date)"
    )
    return exploded.selectExpr(
        *other_cols, "price_date", *[f"{name}[i] AS {name}" for name in value_cols]
    )


def pack_by_day(daily: DataFrame, keys: Sequence[str], *value_cols: str) -> DataFrame:
    """Pack each series into one row of value arrays indexed by day offset from ``first_day``.

    Missing days are padded with null, so any date's value can be looked up directly by index.
    """
    gap_days = "IF(i = 0, 0, datediff(day.price_date, days[i - 1].price_date) - 1)"
    padded_arrays = [
        f"flatten(transform(days, (day, i) -> array_repeat(NULL, {gap_days}) || array(day.{name})))"
        f" AS {name}"
        for name in value_cols
    ]
    grouped = daily.groupBy(*keys).agg(_collect_sorted_days(value_cols))
    return grouped.selectExpr(*keys, "days[0].price_date AS first_day", *padded_arrays)


def build_trading_calendar(daily: DataFrame) -> DataFrame:
    """Return each distinct ``price_date`` with a zero-based ``day_no`` and its adjacent dates."""
    dates = daily.select("price_date").distinct()
    sorted_dates = dates.agg(F.sort_array(F.collect_list("price_date")).alias("dates"))
    return sorted_dates.select(
        "dates", F.posexplode("dates").alias("day_no", "price_date")
    ).select(
        "price_date",
        "day_no",
        F.get("dates", F.col("day_no") - 1).alias("day_before"),
        F.get("dates", F.col("day_no") + 1).alias("day_after"),
    )


def join_by_date(daily: DataFrame, per_date: DataFrame) -> DataFrame:
    """Join on ``price_date``, broadcasting ``per_date`` since it has only one row per date."""
    return daily.join(F.broadcast(per_date), "price_date")


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_date: str,
    state_date: str,
    *,
    forward: bool = False,
    same_day: bool = True,
) -> DataFrame:
    """Join each event to the nearest state with the same key; unmatched events get nulls.

    The nearest state is the latest one before the event or, with ``forward``, the first one after
    it; ``same_day`` allows exact date matches. Both sides must be daily series. They are unioned
    and sorted once, so an event never matches more than one state.
    """
    state_cols = [name for name in states.columns if name not in keys]
    timeline = events.withColumn("moment", F.col(event_date)).unionByName(
        states.select(
            *keys,
            F.col(state_date).alias("moment"),
            F.struct(*state_cols).alias("state"),
        ),
        allowMissingColumns=True,
    )
    is_event = F.col("state").isNull()
    order = [
        F.desc("moment") if forward else F.asc("moment"),
        is_event if same_day else ~is_event,
    ]
    expanding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = timeline.withColumn(
        "nearest", F.last("state", ignorenulls=True).over(expanding_window)
    )
    return matched.filter(is_event).select(*events.columns, "nearest.*")


def _collect_sorted_days(value_cols: Sequence[str]) -> Column:
    fields = ", ".join(["price_date", *value_cols])
    return F.expr(f"sort_array(collect_list(struct({fields}))) AS days")
