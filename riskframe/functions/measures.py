"""Convert incoming numeric and string values to the store's column types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.schemas import MAX_SYMBOL_LENGTH, METRIC_TYPE, PRICE_TYPE, WEIGHT_TYPE

# Prices and weights are stored in ticks of 0.0001.
TICKS_PER_UNIT = 10_000

# The smallest magnitude that overflows the price type when rounded to four decimal places.
PRICE_OVERFLOW = 99_999_999.99995

# Strings that represent a missing value in a raw price file.
MISSING_VALUE_MARKERS = ("", "NaN", "nan", "NA", "N/A", "null")

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"


def is_valid_symbol(symbol: Column) -> Column:
    """Check that ``symbol`` is non-empty and within the length limit; false for null."""
    return symbol.isNotNull() & F.length(symbol).between(1, MAX_SYMBOL_LENGTH)


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def price_overflows(price: Column) -> Column:
    """Check whether a double overflows the price type. NaN counts as missing, not overflow."""
    return (F.abs(price) >= PRICE_OVERFLOW) & ~F.isnan(price)


def volume_overflows(volume: Column) -> Column:
    """Check whether a double is outside the signed 64-bit integer range."""
    return ((volume >= 2.0**63) | (volume < -(2.0**63))) & ~F.isnan(volume)


def to_price(value: Column) -> Column:
    """Round a double's shortest decimal representation to the price type, half away from zero.

    Dividing the exact half tick yields the same double that prints as that midpoint. Comparing
    against it breaks ties as the decimal representation would, without casting prices to strings.
    """
    magnitude = F.abs(value)
    floor_ticks = F.floor(magnitude * TICKS_PER_UNIT)
    ticks = floor_ticks + (magnitude >= (floor_ticks + 0.5) / TICKS_PER_UNIT).cast(
        "long"
    )
    signed_ticks = ticks * F.signum(value).cast("long")
    return F.when(
        magnitude < PRICE_OVERFLOW, _ticks_to_price(signed_ticks).cast(PRICE_TYPE)
    )


def to_metric(value: Column) -> Column:
    """Cast a double to the six-decimal metric type of the history tables; null on overflow."""
    return value.try_cast(METRIC_TYPE)


def equal_weight(holdings: Column) -> Column:
    """Return ``1 / holdings`` rounded half up to four decimal places.

    1/32 is the only tie that is exactly representable in binary floating point. It is rounded half
    to even so that the weights match those produced by floating-point tools.
    """
    ticks = F.floor((2 * TICKS_PER_UNIT + holdings) / (2 * holdings))
    return _ticks_to_price(F.when(holdings == 32, ticks - 1).otherwise(ticks)).cast(
        WEIGHT_TYPE
    )


def is_missing_text(text: Column) -> Column:
    return text.isin(*MISSING_VALUE_MARKERS)


def parse_date(text: Column) -> Column:
    """Parse a leading yyyy-MM-dd date, ignoring any trailing time; null if invalid."""
    return F.when(
        text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def parse_price(text: Column) -> Column:
    """Parse a decimal string as a price; null if it is non-numeric or overflows."""
    underflows = _has_exponent(text) & (
        F.abs(text.try_cast("double")) < 0.1 / TICKS_PER_UNIT
    )
    normalised = F.when(underflows, "0").otherwise(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), normalised.try_cast(PRICE_TYPE))


def parse_volume(text: Column) -> Column:
    """Parse a decimal string and truncate it to a long; null if it is non-numeric or overflows."""
    integer_part = F.substring_index(text, ".", 1)
    is_scientific = _has_exponent(text)
    is_below_one = F.when(is_scientific, F.abs(text.try_cast("double")) < 1)
    truncated = (
        F.when(
            is_below_one.otherwise(integer_part.isin("", "+", "-")),
            F.lit(0).cast("long"),
        )
        .when(is_scientific, text.try_cast("decimal(38,18)").try_cast("long"))
        .otherwise(integer_part.try_cast("long"))
    )
    return F.when(text.rlike(_DECIMAL_PATTERN), truncated)


def _has_exponent(text: Column) -> Column:
    return text.contains("e") | text.contains("E")


def _ticks_to_price(ticks: Column) -> Column:
    return ticks.cast("decimal(13,0)") * F.lit(1 / TICKS_PER_UNIT).cast("decimal(4,4)")
