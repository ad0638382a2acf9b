"""Tests for Value-at-Risk change attribution against hand-computed values."""

import math

import numpy as np
import pytest

from riskframe.operators.holdings import compute_net_positions, rebalance_equally
from riskframe.operators.portfolios import PositionBook
from riskframe.operators.risk_changes import EFFECT_COLUMNS, attribute_var_change
from riskframe.schemas import DAILY_PRICES, PORTFOLIO_HOLDINGS
from tests.support import bars, make_df, index_by_key


def test_attributes_var_change_to_each_effect(spark):
    stored_bars = bars({1: [100, 90], 2: [100, 100], 3: [100, ..., 80]})
    incoming_bars = bars({1: [..., 80, 40], 2: [..., ..., 100], 3: [..., None]})
    holdings = [(1, 7, 1, 0.2), (2, 7, 2, 0.8), (3, 8, 3, 1), (4, 9, 4, 1)]
    positions_df = rebalance_equally(
        compute_net_positions(make_df(spark, PORTFOLIO_HOLDINGS, holdings))
    )
    price_dfs = (
        make_df(spark, DAILY_PRICES, rows) for rows in (stored_bars, incoming_bars)
    )

    results = index_by_key(
        attribute_var_change(*price_dfs, positions_df), "portfolio_id", "confidence_pct"
    )

    for confidence_pct in (95, 99):
        tail_quantile = np.quantile(
            [math.log(0.8), math.log(0.5)], 1 - confidence_pct / 100
        )
        var_by_state = np.round(
            [
                0.2 * math.log(0.9),
                0.2 * math.log(0.8),
                0.2 * tail_quantile,
                0.5 * tail_quantile,
            ],
            6,
        )
        row = results[7, confidence_pct]
        assert [float(row[name]) for name in EFFECT_COLUMNS] == pytest.approx(
            np.diff(var_by_state)
        )
        assert (
            sum(row[name] for name in EFFECT_COLUMNS)
            == row["var_after"] - row["var_before"]
        )
        assert (row["returns_before"], row["returns_after"]) == (1, 2)

    # A new bar with a null close invalidates portfolio 8's only return; portfolio 9 has no returns.
    columns = "returns_before", "returns_after", *EFFECT_COLUMNS, "var_after"
    assert [results[8, 95][name] for name in columns] == [1, 0, 0, None, None, None]
    assert [results[9, 99][name] for name in columns] == [0, 0, None, None, None, None]


def test_rows_shared_by_all_states_are_joined_to_positions_once(spark, monkeypatch):
    row_counts = []

    def member_days_spy(book, daily, *values, original=PositionBook.member_days):
        row_counts.append(daily.count())
        return original(book, daily, *values)

    monkeypatch.setattr(PositionBook, "member_days", member_days_spy)
    stored_bars = bars({1: range(100, 130)})
    incoming_bars = bars({1: [...] * 29 + [90, 91]})
    positions_df = rebalance_equally(
        compute_net_positions(make_df(spark, PORTFOLIO_HOLDINGS, [(1, 7, 1, 1)]))
    )
    attribute_var_change(
        *(make_df(spark, DAILY_PRICES, rows) for rows in (stored_bars, incoming_bars)),
        positions_df
    )

    # Expect one row per stored bar, one for the correction and one for the new bar.
    assert sum(row_counts) == 32
