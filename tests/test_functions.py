"""Test column functions against exact decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.functions import measures, statistics

TICK = Decimal("0.0001")


def apply_column_function(
    spark, function, values: list, data_type: pa.DataType
) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


half_ticks = st.integers(-(10**12) - 2, 10**12 + 2).map(lambda n: (10 * n + 5) / 10**5)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(-2e8, 2e8) | half_ticks, min_size=50, max_size=200))
def test_to_price_rounds_shortest_decimal_representation(spark, samples):
    values = [
        *samples,
        *np.nextafter(samples, np.inf).tolist(),
        *np.nextafter(samples, -np.inf).tolist(),
    ]
    exact = [Decimal(repr(value)).quantize(TICK, ROUND_HALF_UP) for value in values]
    expected = [price if abs(price) < 10**8 else None for price in exact]
    assert (
        apply_column_function(spark, measures.to_price, values, pa.float64())
        == expected
    )


def test_equal_weights_match_floating_point_rounding(spark):
    sizes = list(range(1, 30_001))
    weights = apply_column_function(spark, measures.equal_weight, sizes, pa.int64())
    assert [float(weight) for weight in weights] == [
        round(1 / size, 4) for size in sizes
    ]


def test_parse_price(spark):
    cases = {
        "1.00005": "1.0001",
        "-1.00005": "-1.0001",
        "1.000049999999999999999999999999999999999999999": "1.0000",
        "1.2E+05": "120000",
        "5e-5": "0.0001",
        "1e-999999999": "0",
        "0e99": "0",
        **dict.fromkeys(["1e8", "1e999999999", "inf", "0x10", "1f"]),
        **dict.fromkeys([" 1", "1\n", "١", ".", "-", ""]),
    }
    parsed = apply_column_function(
        spark, measures.parse_price, list(cases), pa.string()
    )
    assert parsed == [text and Decimal(text) for text in cases.values()]


def test_parse_volume(spark):
    cases = {
        "1500.9": 1500,
        "-1.9": -1,
        "+7": 7,
        ".5": 0,
        "-.99999999999999999999": 0,
        "1.25e2": 125,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(["9223372036854775808", "1e19", "1e40", "#VALUE!"]),
    }
    assert apply_column_function(
        spark, measures.parse_volume, list(cases), pa.string()
    ) == list(cases.values())


def test_to_metric_returns_null_on_overflow(spark):
    metrics = apply_column_function(
        spark, measures.to_metric, [0.1234565, 1e4, float("nan")], pa.float64()
    )
    assert metrics == [Decimal("0.123457"), None, None]


@pytest.mark.parametrize("confidence", [0.9, 0.95, 0.99])
def test_historical_var_interpolates_like_numpy(spark, confidence):
    series = [
        np.sort(np.random.default_rng(n).normal(size=n)).tolist() for n in range(1, 130)
    ]

    def compute_var(sorted_returns):
        return statistics.historical_var(sorted_returns, confidence)

    *values, empty_result = apply_column_function(
        spark, compute_var, [*series, []], pa.list_(pa.float64())
    )
    assert values == pytest.approx(
        [np.quantile(returns, 1 - confidence) for returns in series]
    )
    assert empty_result is None


def test_confidence_must_be_between_zero_and_one():
    with pytest.raises(ValueError, match="between 0 and 1"):
        statistics.normal_quantile(95)
