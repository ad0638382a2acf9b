"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FORECAST_HORIZON_DAYS = 1

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_SECONDS_PER_HOUR)))


def forecast_date(last_date: Column) -> Column:
    """Return the calendar day after ``last_date``, even if it is not a trading day."""
    return F.date_add(last_date, FORECAST_HORIZON_DAYS)


def dates_of(rows: DataFrame, date: str = "price_date") -> list[str]:
    """Collect the distinct dates in ``rows`` as sorted strings.

    Safe to collect to the driver because there is at most one value per calendar day.
    """
    date_rows = rows.select(date).distinct().selectExpr(f"STRING({date})").collect()
    return sorted(date_str for (date_str,) in date_rows)


def is_in_dates(dates: Sequence[str], date: str = "price_date") -> Column:
    """Build an ``IN`` filter from :func:`dates_of` output, using literals to allow pushdown."""
    return F.expr(f"{date} IN ({_literals(dates)})") if dates else F.lit(False)


def date_array(dates: Sequence[str]) -> Column:
    """Convert :func:`dates_of` output to an ``array<date>`` literal."""
    return F.expr(f"CAST(array({_literals(dates)}) AS array<date>)")


def build_date_index(spark: SparkSession, dates: Sequence[str]) -> DataFrame:
    """Build a DataFrame of zero-based ``day_no`` and ``price_date`` from :func:`dates_of` output."""
    return (
        spark.sql("SELECT 1")
        .select(F.posexplode(date_array(dates)))
        .toDF("day_no", "price_date")
    )


def _literals(dates: Sequence[str]) -> str:
    return ", ".join(f"DATE '{date_str}'" for date_str in dates)
