"""Tests for portfolio returns, risk metrics and volatility features on small datasets."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from riskframe.operators import features, risk
from riskframe.operators.holdings import compute_net_positions
from riskframe.operators.portfolios import portfolio_returns
from riskframe.operators.returns import PER_SYMBOL, STRICT, compute_log_returns
from riskframe.plans.tables import create_store
from riskframe.schemas import DAILY_PRICES, PORTFOLIO_HOLDINGS
from tests.support import assert_same_rows, bars, make_df, index_by_key, weekdays

DATES = weekdays(8, "2024-01-03")
FIRST_TICKER_CLOSES = [100, 102, 101, 104, 103, 105, 102, 106]
SECOND_TICKER_CLOSES = [50, 49, 50.5, 51, 50, 52, 53, 52]
EQUAL_WEIGHT_HOLDINGS = [(1, 7, 1, 0.5), (2, 7, 2, 0.5)]
EXPECTED_RETURNS = [
    -0.000200,
    0.010150,
    0.019561,
    -0.014732,
    0.029226,
    -0.004970,
    0.009709,
]


def approx_equal(values):
    return pytest.approx(values, abs=1e-6)


def compute_portfolio_returns(spark, closes: dict, holdings: list, align: str = STRICT):
    prices_df = make_df(spark, DAILY_PRICES, bars(closes, DATES))
    positions_df = compute_net_positions(make_df(spark, PORTFOLIO_HOLDINGS, holdings))
    return portfolio_returns(prices_df, positions_df, align)


def index_by_date(df, column: str) -> dict:
    return {date: row[column] for date, row in index_by_key(df, "price_date").items()}


def test_equal_weight_portfolio_returns_and_risk_metrics(spark):
    returns_df = compute_portfolio_returns(
        spark, {1: FIRST_TICKER_CLOSES, 2: SECOND_TICKER_CLOSES}, EQUAL_WEIGHT_HOLDINGS
    )
    assert index_by_date(returns_df, "portfolio_return") == approx_equal(
        dict(zip(DATES[1:], EXPECTED_RETURNS))
    )
    summary = risk.risk_summary(returns_df).first()
    assert list(summary) == approx_equal(
        [7, 7, -0.011803, -0.014147, -0.017585, 7.237971]
    )
    sharpe_by_date = index_by_date(
        risk.rolling_sharpe(returns_df, window=5), "rolling_sharpe"
    )
    assert [sharpe_by_date[date] for date in DATES[4:]] == approx_equal(
        [None, 8.023057, 6.839699, 6.766165]
    )


@pytest.mark.parametrize("window", [1, 7, 12, 60])
def test_rolling_sharpe_is_accurate_for_low_and_zero_variance_after_outlier(
    spark, window
):
    noise = np.random.default_rng(0).normal(0, 1e-9, 70)
    values = np.array([-18.0, *noise, *[0.1] * 70])
    dates = weekdays(141)
    rows = [(7, date, value) for date, value in zip(dates, values.tolist())]
    returns_df = spark.createDataFrame(
        rows, ["portfolio_id", "price_date", "portfolio_return"]
    )
    expected = dict.fromkeys(dates)
    for end in range(window, len(values) + 1):
        window_returns = values[end - window : end]
        if window_returns.min() < window_returns.max():
            expected[dates[end - 1]] = (
                252**0.5
                * (window_returns.mean() - 0.04 / 252)
                / window_returns.std(ddof=1)
            )
    actual = index_by_date(risk.rolling_sharpe(returns_df, window), "rolling_sharpe")
    assert_same_rows([actual], [expected])


@pytest.mark.parametrize("hole", [..., None, 0])
def test_missing_or_invalid_close_drops_same_day_and_next_day_returns(spark, hole):
    returns_df = compute_portfolio_returns(
        spark,
        {
            1: FIRST_TICKER_CLOSES,
            2: [*SECOND_TICKER_CLOSES[:3], hole, *SECOND_TICKER_CLOSES[4:]],
        },
        EQUAL_WEIGHT_HOLDINGS,
    )
    expected = {
        date: value
        for date, value in zip(DATES[1:], EXPECTED_RETURNS)
        if date not in DATES[3:5]
    }
    assert index_by_date(returns_df, "portfolio_return") == approx_equal(expected)


def test_return_spans_date_missing_for_all_members_regardless_of_other_tickers(spark):
    closes = {1: [100, ..., 110], 2: [50, ..., 55], 3: [1, 1, 1]}
    returns_df = compute_portfolio_returns(
        spark, closes, [*EQUAL_WEIGHT_HOLDINGS, (3, 7, 99, 0.9)]
    )
    assert index_by_date(returns_df, "portfolio_return") == approx_equal(
        {DATES[2]: math.log(1.1)}
    )


def test_per_symbol_alignment_keeps_every_date(spark):
    returns_df = compute_portfolio_returns(
        spark, {1: [100, 110, 121], 2: [50, ..., 55]}, EQUAL_WEIGHT_HOLDINGS, PER_SYMBOL
    )
    expected = {DATES[1]: math.log(1.1) / 2, DATES[2]: math.log(1.1)}
    assert index_by_date(returns_df, "portfolio_return") == approx_equal(expected)


@pytest.mark.parametrize("window", [1, 7, 41])
def test_rolling_var_matches_pandas_rolling_quantile(spark, window):
    returns_pdf = pd.DataFrame({"portfolio_id": 1, "price_date": weekdays(100)})
    returns_pdf["portfolio_return"] = np.random.default_rng(window).normal(size=100)
    actual_pdf = (
        risk.compute_rolling_var(spark.createDataFrame(returns_pdf), window)
        .orderBy("price_date")
        .toPandas()
    )
    lagged_windows = returns_pdf.portfolio_return.shift().rolling(window)
    for column, q in {"var_95": 0.05, "var_99": 0.01}.items():
        assert list(actual_pdf[column]) == approx_equal(
            list(lagged_windows.quantile(q))[window:]
        )


def test_unknown_alignment_raises_value_error(spark):
    with pytest.raises(ValueError, match="align must be"):
        compute_log_returns(DAILY_PRICES.empty(spark), align="loose")


def test_volatility_features_match_hand_computed_values(spark):
    volumes = [1000, 1100, 900, 1200, 1000, 1500, 0, 1300]
    rows = [
        {**bar, "volume": volume}
        for bar, volume in zip(bars({1: FIRST_TICKER_CLOSES}, DATES), volumes)
    ]
    actual = features.build_volatility_features(
        make_df(spark, DAILY_PRICES, rows)
    ).toArrow()
    assert actual["rolling_vol"].to_pylist() == approx_equal(
        [0.018256, 0.023756, 0.028164]
    )
    assert actual["volume_z"].to_pylist() == approx_equal(
        [0.594363, -1.154532, 0.560169]
    )


def test_sample_counts_targets_and_splits(spark):
    closes = {
        num_rows: [100 + day**2 for day in range(num_rows + 5)]
        for num_rows in (21, 22, 30, 121)
    }
    samples_pdf = features.build_split_samples(
        make_df(spark, DAILY_PRICES, bars(closes))
    ).toPandas()
    assert samples_pdf.groupby("ticker_id").size().to_dict() == {22: 1, 30: 9, 121: 100}
    splits = samples_pdf[samples_pdf.ticker_id == 121].sort_values("price_date").split
    assert list(splits) == ["train"] * 72 + ["validation"] * 13 + ["test"] * 15
    sample = samples_pdf[samples_pdf.ticker_id == 22].iloc[0]
    ticker_closes = closes[22]
    assert sample.x[-1][0] == approx_equal(
        math.log(ticker_closes[24] / ticker_closes[23])
    )
    assert (sample.y, sample.split) == (
        approx_equal(math.log(ticker_closes[26] / ticker_closes[25])),
        "test",
    )
