"""Property-based tests of return and risk invariants on generated prices and holdings."""

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.operators import attribution, risk
from riskframe.operators.holdings import compute_net_positions
from riskframe.operators.portfolios import portfolio_returns
from riskframe.schemas import DAILY_PRICES, PORTFOLIO_HOLDINGS
from tests.support import assert_same_rows, bars, make_df

# Each example covers many portfolios, so a few examples give sufficient coverage.
property_test_settings = settings(
    max_examples=3, deadline=None, database=None, derandomize=True
)


@st.composite
def markets(draw) -> tuple[list[dict], list[tuple]]:
    """Generate prices with missing, null and non-positive closes, and up to 150 portfolios."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    invalid_closes = [..., ..., ..., None, 0, -1]

    def generate_close():
        return (
            invalid_closes[rng.integers(6)]
            if rng.random() < 0.25
            else int(rng.integers(5, 500))
        )

    prices = bars(
        {ticker: [generate_close() for _ in range(25)] for ticker in range(12)}
    )
    holdings = zip(*rng.integers([0, 0, -3], [150, 14, 9], (330, 3)).T.tolist())
    return prices, [
        (i, *key, weight_tenths / 10)
        for i, (*key, weight_tenths) in enumerate(holdings)
    ]


def make_input_dfs(spark, prices: list[dict], holdings: list[tuple]):
    positions_df = compute_net_positions(make_df(spark, PORTFOLIO_HOLDINGS, holdings))
    return make_df(spark, DAILY_PRICES, prices), positions_df


@property_test_settings
@given(markets())
def test_strict_returns_match_pandas_pivot_with_dropna(spark, market):
    prices_pdf = pd.DataFrame(market[0])
    holdings_pdf = pd.DataFrame(market[1], columns=list(PORTFOLIO_HOLDINGS.columns))
    expected = []
    for portfolio_id, group in holdings_pdf.groupby("portfolio_id"):
        member_prices_pdf = prices_pdf[prices_pdf.ticker_id.isin(group.ticker_id)]
        wide_pdf = member_prices_pdf.pivot(
            index="price_date", columns="ticker_id", values="close_price"
        )
        weights = group.groupby("ticker_id").weight.sum()[wide_pdf.columns]
        expected_returns = (
            np.log(wide_pdf.where(wide_pdf > 0)).diff().dropna() @ weights
        )
        expected += [
            (portfolio_id, date, value) for date, value in expected_returns.items()
        ]
    returns_df = portfolio_returns(*make_input_dfs(spark, *market))
    assert_same_rows(
        returns_df, [dict(zip(returns_df.columns, row)) for row in expected]
    )


@property_test_settings
@given(markets())
def test_returns_are_invariant_to_price_scale_and_row_order(spark, market):
    prices, holdings = market
    rescaled_prices = [
        {
            **bar,
            "close_price": bar["close_price"]
            and bar["close_price"] * (bar["ticker_id"] + 2),
        }
        for bar in reversed(prices)
    ]
    assert_same_rows(
        portfolio_returns(*make_input_dfs(spark, rescaled_prices, holdings[::-1])),
        portfolio_returns(*make_input_dfs(spark, prices, holdings)),
    )


@property_test_settings
@given(markets())
def test_tail_measures_are_ordered_and_components_sum_to_parametric_var(spark, market):
    prices_df, positions_df = make_input_dfs(spark, *market)
    var_pdf = risk.compute_var_by_confidence(
        portfolio_returns(prices_df, positions_df)
    ).toPandas()
    var_95_pdf, var_99_pdf = (
        group.set_index("portfolio_id")
        for _, group in var_pdf.groupby("confidence_pct")
    )
    assert (var_pdf.expected_shortfall <= var_pdf.historical_var).all()
    assert (var_99_pdf.historical_var <= var_95_pdf.historical_var).all()
    contributions_pdf = attribution.var_contributions(
        prices_df, positions_df
    ).toPandas()
    totals = contributions_pdf.groupby("portfolio_id").component_var_95.sum()
    np.testing.assert_allclose(
        totals, var_95_pdf.parametric_var[totals.index], atol=1e-12
    )
