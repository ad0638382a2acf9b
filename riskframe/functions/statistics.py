"""Risk statistics of daily log returns.

Value-at-Risk (VaR) is a signed one-day log return, so a loss is negative. All standard deviations
are sample standard deviations. Undefined metrics are null, never NaN or infinite.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Trading days per year, and the annual risk-free rate, which is spread evenly over them.
TRADING_DAYS = 252
RISK_FREE_RATE = 0.04


def tail_probability(confidence: float) -> float:
    """Return ``1 - confidence``, rounded so floating-point error cannot shift a quantile index."""
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, got {confidence}")
    return round(1 - confidence, 12)


def normal_quantile(confidence: float) -> float:
    """Return the standard normal quantile of the loss tail: about -1.645 at 95% confidence."""
    return NormalDist().inv_cdf(tail_probability(confidence))


def varies(values: Column) -> Column:
    """Check whether a group has at least two distinct values.

    The standard deviation of constant values is exactly zero over a window, but a grouped
    aggregation merges partial results and can be nonzero due to floating-point error.
    """
    return F.min(values) < F.max(values)


def collect_sorted_values(values: Column) -> Column:
    """Collect a series into an ascending array without nulls, bounded by the number of dates."""
    return F.sort_array(F.collect_list(values))


def tail_length(n_returns: int, confidence: float) -> int:
    """Return how many of the lowest returns are needed for the historical VaR of ``n_returns``."""
    return math.ceil((n_returns - 1) * tail_probability(confidence)) + 1


def historical_var(
    sorted_returns: Column,
    confidence: float = 0.95,
    n_returns: Column | int | None = None,
) -> Column:
    """Compute the loss-tail quantile of an ascending array, interpolated at ``(n - 1) * q``.

    If ``n_returns`` is given, the array only needs the lowest :func:`tail_length` returns.
    """
    n = F.size(sorted_returns) if n_returns is None else F.lit(n_returns)
    position = (n - 1) * tail_probability(confidence)
    lower = F.get(sorted_returns, F.floor(position).cast("int"))
    upper = F.get(sorted_returns, F.ceil(position).cast("int"))
    return lower + (upper - lower) * (position - F.floor(position))


def expected_shortfall(sorted_returns: Column, confidence: float = 0.95) -> Column:
    """Average an ascending array of returns up to the position of its historical VaR."""
    count = (
        F.floor((F.size(sorted_returns) - 1) * tail_probability(confidence)).cast("int")
        + 1
    )
    tail = F.slice(sorted_returns, 1, count)
    return F.least(array_mean(tail), F.array_max(tail))


def parametric_var(returns: Column, confidence: float = 0.95) -> Column:
    """Aggregate returns into the VaR of the normal distribution fitted to them."""
    return F.avg(returns) + normal_quantile(confidence) * F.stddev_samp(returns)


def sharpe_ratio(
    returns: Column,
    risk_free_rate: float = RISK_FREE_RATE,
    window: WindowSpec | None = None,
) -> Column:
    """Aggregate returns into the annualised Sharpe ratio; null if they are all equal."""
    mean = F.avg(returns)
    stddev = F.stddev_samp(returns)
    if window is None:
        stddev = F.when(varies(returns), stddev)
    else:
        mean = mean.over(window)
        stddev = stddev.over(window)
    return annualised_sharpe_ratio(mean, stddev, risk_free_rate)


def annualised_sharpe_ratio(
    mean: Column, stddev: Column, risk_free_rate: float
) -> Column:
    """Compute the annualised Sharpe ratio from the mean and standard deviation of daily returns."""
    return math.sqrt(TRADING_DAYS) * F.try_divide(
        mean - risk_free_rate / TRADING_DAYS, stddev
    )


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    return F.try_divide(array_sum(values), F.size(values))


def array_stddev(values: Column, mean: Column) -> Column:
    """Compute the sample standard deviation of an array without nulls.

    The ``mean`` expression is re-evaluated for each element.
    """
    sum_squares = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
    )
    return F.sqrt(F.try_divide(sum_squares, F.size(values) - 1))


def error_metrics(error: Column, prefix: str) -> list[Column]:
    """Aggregate errors into ``<prefix>mse`` and ``<prefix>mae``."""
    return [
        F.avg(error * error).alias(f"{prefix}mse"),
        F.avg(F.abs(error)).alias(f"{prefix}mae"),
    ]
