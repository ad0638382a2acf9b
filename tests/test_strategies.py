"""Tests for the weekly backtest, with a daily reference simulation that tracks share counts."""

import math

import numpy as np
import pytest

from riskframe.operators import strategies
from riskframe.schemas import DAILY_PRICES, VOLATILITY_FORECASTS
from tests.support import bars, make_df, index_by_key, run_duckdb_sql, weekdays

EVENTS_SQL = """
SELECT price_date AS day, 'price' AS kind, ticker_id, close_price::DOUBLE AS value, id
FROM daily_prices UNION ALL
SELECT forecast_date, 'signal', ticker_id, predicted_volatility::DOUBLE, id
FROM volatility_forecasts WHERE horizon_days = 1 ORDER BY day, kind DESC, id"""


def load_trading_days(data_dir: str) -> dict:
    """Return each ticker's latest positive price and signal as of each trading day."""
    latest = {"price": {}, "signal": {}}
    snapshots = {}
    for day, event_type, ticker, value, _ in map(
        dict.values, run_duckdb_sql(EVENTS_SQL, data_dir).to_pylist()
    ):
        if value and value > 0:
            latest[event_type][ticker] = value
        if event_type == "price":
            snapshots[day] = dict(latest["price"]), dict(latest["signal"])
    return snapshots


def simulate_strategy(
    snapshots: dict, tickers: set, signal_exponent: int
) -> dict | None:
    shares, nav_history, turnover, previous_week, start_date = {}, [], 0.0, None, None
    for day, (prices, signals) in snapshots.items():
        nav = (
            sum(count * prices[ticker] for ticker, count in shares.items())
            if shares
            else 1.0
        )
        scores = {
            t: signals[t] ** signal_exponent
            for t in tickers
            if t in prices and t in signals
        }
        if day.isocalendar()[:2] != previous_week and scores:
            target_shares = {
                t: nav * s / sum(scores.values()) / prices[t] for t, s in scores.items()
            }
            turnover += (
                sum(
                    abs(n - shares.get(t, 0)) * prices[t]
                    for t, n in target_shares.items()
                )
                / nav
            )
            shares, start_date = target_shares, start_date or day
        previous_week = day.isocalendar()[:2]
        nav_history = nav_history + [nav] * bool(shares)
    returns = np.diff(np.log(nav_history))
    if not len(returns):
        return None
    scaled_excess_return = math.sqrt(252) * (returns.mean() - 0.04 / 252)
    return {
        "start_date": start_date,
        "n_returns": len(returns),
        "final_value": nav_history[-1],
        "var_95": np.quantile(returns, 0.05),
        "sharpe_ratio": (
            scaled_excess_return / returns.std(ddof=1)
            if np.ptp(returns) > 1e-12
            else None
        ),
        "turnover": turnover,
    }


def test_two_week_backtest_matches_hand_computed_values(spark):
    monday, tuesday, *_, next_tuesday = weekdays(7)
    closes = {1: [10, 20, None], 2: [10, 0, 10], 3: [5, 5, 5]}
    prices_df = make_df(
        spark, DAILY_PRICES, bars(closes, [monday, tuesday, next_tuesday])
    )
    forecasts = [
        (1, 1, "2023-12-30", 0.5, 1),
        (2, 1, "2023-12-30", 0.01, 1),
        (3, 1, "2024-01-01", -0.2, 1),
        (4, 2, "2024-01-01", 0.03, 1),
        (5, 2, "2024-01-02", 0.9, 5),
        (6, 3, "2024-01-10", 0.01, 1),
    ]
    positions_df = spark.range(1, 4).selectExpr("7L AS portfolio_id", "id AS ticker_id")

    forecasts_df = make_df(spark, VOLATILITY_FORECASTS, forecasts)
    results = index_by_key(
        strategies.backtest_strategies(prices_df, positions_df, forecasts_df),
        "strategy",
    )

    metrics = {
        name: (row["final_value"], row["turnover"]) for name, row in results.items()
    }
    assert metrics["equal"] == pytest.approx((1.5, 1 + 2 * (2 / 3 - 1 / 2)))
    assert metrics["inverse_forecast"] == pytest.approx((1.75, 1 + 2 * (6 / 7 - 3 / 4)))
    assert {(row["start_date"], row["n_returns"]) for row in results.values()} == {
        (monday, 2)
    }
