"""Query tests with hand-computed results, covering ties, nulls and boundary conditions."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from riskframe.operators.risk import run_breach_tests
from riskframe.queries.catalog import discover_queries
from riskframe.schemas import CORE_TABLES, PRICE_FEED, TICKERS
from tests.support import assert_same_rows, bars, weekdays, write_tables

SYMBOLS = [(1, "A"), (2, "B"), (3, "C"), (4, "D")]
MON, TUE, WED, THU, FRI = weekdays(5)
SAT = FRI + dt.timedelta(days=1)
LN2 = math.log(2)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on named tables and checks its rows in column order."""

    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list
    ) -> None:
        rows_by_table = {
            table: tables.get(table.name, []) for table in (*CORE_TABLES, PRICE_FEED)
        }
        result_df = discover_queries()[query_name](
            spark, write_tables(tmp_path, rows_by_table | {TICKERS: SYMBOLS})
        )
        expected_rows = [
            {
                name: (
                    Decimal(str(v))
                    if dtype.startswith("decimal") and v is not None
                    else v
                )
                for (name, dtype), v in zip(result_df.dtypes, row, strict=True)
            }
            for row in expected
        ]
        for actual_row, expected_row in zip(
            sorted(result_df.collect(), key=str), expected_rows, strict=True
        ):
            assert_same_rows([actual_row.asDict()], [expected_row])

    return assert_query_result


def add_row_ids(*rows: tuple) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def sharpe_ratio(mean: float, stddev: float) -> float:
    return math.sqrt(252) * (mean - 0.04 / 252) / stddev


def test_allocation_sums_signed_weights_and_share_is_null_for_zero_total(expect):
    holdings = add_row_ids(
        (1, 1, 0.5), (1, 1, 0.25), (1, 2, -0.25), (2, 1, 0.5), (2, 2, -0.5)
    )
    expected = [
        (1, "A", 0.75, 1.5),
        (1, "B", -0.25, -0.5),
        (2, "A", 0.5, None),
        (2, "B", -0.5, None),
    ]
    expect("panel_allocation", expected, portfolio_holdings=holdings)


def test_price_history_averages_daily_closes_not_monthly_averages(expect):
    dates = [
        dt.date(2024, 1, 30),
        dt.date(2024, 1, 31),
        dt.date(2024, 2, 1),
        dt.date(2024, 4, 2),
    ]
    expected = [
        *[("A", "day", day, 1, close) for day, close in zip(dates, (0.0, -2.0, 11.0))],
        ("A", "day", dates[3], 0, None),
        ("A", "month", dt.date(2024, 1, 1), 2, -1.0),
        ("A", "month", dt.date(2024, 2, 1), 1, 11.0),
        ("A", "month", dt.date(2024, 4, 1), 0, None),
        ("A", "year", dt.date(2024, 1, 1), 3, 3.0),
    ]
    expect(
        "panel_price_history",
        expected,
        daily_prices=bars({1: [0, -2, 11, None]}, dates),
    )


def test_risk_panel_groups_by_day_of_month(expect):
    metrics = add_row_ids(
        (1, "2024-01-31", -1), (1, "2025-03-31", -2, -4), (1, "2025-03-31", None)
    )
    expect("panel_risk_metrics", [(1, 31, 3, -1.5, -4.0, None)], risk_metrics=metrics)


def test_volatility_panel_sums_across_reruns_and_horizons(expect):
    forecasts = add_row_ids(
        (1, MON, 0.5, 1), (1, MON, 0.5, 1), (1, TUE, -0.25, 5), (2, MON, None, 1)
    )
    expect(
        "panel_volatility",
        [("A", 3, 0.75), ("B", 1, None)],
        volatility_forecasts=forecasts,
    )


def test_risk_history_keeps_latest_run_per_date_even_if_null(expect):
    metrics = add_row_ids(
        (1, MON, -1, -2, 3), (1, WED, -3, -4, 5), (1, FRI, -9, -9, 9), (1, FRI, None, 1)
    )
    expected = [
        (1, MON, 1, -1, -2, 3, None, None),
        (1, WED, 1, -3, -4, 5, MON, -2),
        (1, FRI, 2, None, 1, None, WED, None),
    ]
    expect("risk_history_by_date", expected, risk_metrics=metrics)


def test_stage_row_counts_at_minimum_history_for_a_sample(expect):
    feed = [(1, "A", MON), (1, "A", MON), (2, "A", SAT), (3, "A", None), (4, "a", MON)]
    prices = bars({1: [1] * 27 + [0], 2: [1] * 26, 3: [1] * 5})
    expected = [
        ("A", 3, 2, 28, 1, 26, 22, 1, 0),
        ("B", 0, 0, 26, 0, 25, 21, 0, 2),
        ("C", 0, 0, 5, 0, 4, 0, 0, 0),
        ("D", *[0] * 8),
    ]
    forecast_reruns = add_row_ids((2, MON), (2, MON))
    tables = {
        "price_feed": feed,
        "daily_prices": prices,
        "volatility_forecasts": forecast_reruns,
    }
    expect("stage_row_counts", expected, **tables)


def test_feed_constraint_violations_at_boundary_values(expect):
    def make_feed_row(symbol, date, price=1.0, volume=1.0, hour=1) -> tuple:
        return symbol, date, price, 1.0, 1.0, 1.0, 1.0, volume, f"2024-02-01T0{hour}:00"

    feed = add_row_ids(
        make_feed_row("A", MON),
        make_feed_row("A", TUE, price=99_999_999.9999, volume=math.nan, hour=2),
        make_feed_row("A", TUE, price=-99_999_999.99995),
        make_feed_row("TENLETTERS", None, volume=-(2.0**63)),
        make_feed_row("ELEVENCHARS", MON, volume=2.0**63),
        make_feed_row("", MON),
    )
    expected = [
        (1, "repeated_key", "A", MON),
        (2, "repeated_key", "A", TUE),
        (3, "price_overflow", "A", TUE),
        (4, "missing_date", "TENLETTERS", None),
        (4, "unknown_symbol", "TENLETTERS", None),
        (5, "long_symbol", "ELEVENCHARS", MON),
        (5, "volume_overflow", "ELEVENCHARS", MON),
        (6, "missing_symbol", "", MON),
    ]
    expect(
        "feed_constraint_violations",
        expected,
        price_feed=feed * 2,
        daily_prices=bars({1: [1]}),
    )


def test_price_audit_uses_inclusive_bounds_and_skips_null_comparisons(expect):
    prices = add_row_ids(
        (1, MON, 1, 2, 1, 2, 0),
        (2, MON, 9, 1, 2, 9, 1),
        (3, MON, 9, None, 1, 9, None),
        (4, MON, None, 2, 1, 0, 1),
    )
    findings_by_symbol = {
        "B": ["inverted_range"],
        "C": ["bad_volume", "missing_price"],
        "D": ["missing_price", "non_positive_price", "outside_range"],
    }
    expected = [
        (symbol, MON, finding)
        for symbol, findings in findings_by_symbol.items()
        for finding in findings
    ]
    expect("stored_price_audit", expected, daily_prices=prices)


BARS_WITH_GAPS = bars({1: [1, 0, ..., 1, 1], 2: [None, 1, 1, 1, 1]})


def test_gaps_are_reported_only_between_valid_closes(expect):
    expect("price_gap_report", [("A", TUE, WED, 2, 1)], daily_prices=BARS_WITH_GAPS)


def test_first_complete_date_has_no_return(expect):
    incomplete_rows = [(day, 1, 1, False, False) for day in (MON, TUE, WED)]
    expected = [*incomplete_rows, (THU, 2, 0, True, False), (FRI, 2, 0, True, True)]
    expect("complete_dates", expected, daily_prices=BARS_WITH_GAPS)


def test_holdings_validation_treats_null_close_as_priced_and_counts_only_net_shorts(
    expect,
):
    holdings = add_row_ids((1, 1, 0.5), (1, 1, -0.5), (1, 2, -0.25), (2, 2, 1))
    expected = [(1, 3, 2, 1, 1, 1, -0.25, 0), (2, 1, 1, 0, 1, 0, 1, 0)]
    expect(
        "holdings_validation",
        expected,
        portfolio_holdings=holdings,
        daily_prices=bars({1: [None]}),
    )


def test_equal_weights_count_unpriced_tickers(expect):
    holdings = add_row_ids((1, 1, 1), (1, 2, 0), (2, 2, 1))
    stddev = math.sqrt(2) * LN2
    expected = [
        (
            1,
            2,
            1,
            -0.9 * LN2,
            -0.45 * LN2,
            sharpe_ratio(0, stddev),
            sharpe_ratio(0, stddev / 2),
        ),
        (2, 0, 0, None, None, None, None),
    ]
    prices = bars({1: [1, 2, 1]})
    expect(
        "equal_versus_stored_weights",
        expected,
        portfolio_holdings=holdings,
        daily_prices=prices,
    )


def test_backfill_uses_expanding_window_through_last_return_of_each_month(expect):
    dates = [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 3, 5)]
    expected = [
        (1, dates[1], 1, LN2, LN2, None),
        (1, dates[2], 2, -0.9 * LN2, -0.98 * LN2, sharpe_ratio(0, math.sqrt(2) * LN2)),
    ]
    holdings = add_row_ids((1, 1, 1))
    prices = bars({1: [1, 2, 1]}, dates)
    expect(
        "risk_history_backfill",
        expected,
        portfolio_holdings=holdings,
        daily_prices=prices,
    )


def test_var_breach_requires_return_strictly_below_latest_prior_complete_snapshot(
    expect,
):
    metrics = add_row_ids((1, TUE, -5, -5), (1, TUE, 0, -0.7), (1, WED, -9, None))
    tables = {
        "portfolio_holdings": add_row_ids((1, 1, 1)),
        "daily_prices": bars({1: [8, 4, 4, 2]}),
    }
    expect(
        "stored_var_backtest", [(1, 2, 1, 0, 0.5, 0.0)], risk_metrics=metrics, **tables
    )


def test_drawdown_counts_initial_value_as_peak_and_has_no_trough_without_decline(
    expect,
):
    holdings = add_row_ids((1, 1, 1), (2, 2, 1))
    prices = bars({1: [8, 2, 16, 8], 2: [1, 1, 2, 3]})
    expected = [(1, 0.0, -0.75, TUE), (2, 2.0, 0.0, None)]
    expect(
        "portfolio_drawdowns",
        expected,
        portfolio_holdings=holdings,
        daily_prices=prices,
    )


def test_var_is_zero_excluding_sole_position_and_unchanged_excluding_zero_weight(
    expect,
):
    holdings = add_row_ids((1, 1, 1), (1, 2, 0), (1, 3, 1))
    prices = bars({1: [1, 2, 1, 9], 2: [1, 5, 7]})
    expected = [(1, 1, -0.9 * LN2, 0.0), (1, 2, -0.9 * LN2, -0.9 * LN2)]
    expect(
        "incremental_var", expected, portfolio_holdings=holdings, daily_prices=prices
    )


def test_beta_requires_sixty_returns_and_r_squared_is_null_for_constant_price(expect):
    closes = {1: [1, 2] * 30 + [1], 2: [5] * 61, 3: [...] * 61 + [1, 2] * 30}
    expected = [("A", 60, 2.0, 0.0, 1.0), ("B", 60, 0.0, 0.0, None)]
    expect("ticker_market_beta", expected, daily_prices=bars(closes))


def test_tied_stress_days_rank_by_date(expect):
    holdings = add_row_ids((1, 2, 0.5), (1, 2, 0.25), (1, 3, 1))
    prices = bars({1: [4, 2, 1], 2: [2, 1]})
    expected = [(1, TUE, 1, -LN2, -0.75 * LN2, 1), (1, WED, 2, -LN2, None, 2)]
    expect(
        "market_stress_days", expected, portfolio_holdings=holdings, daily_prices=prices
    )


def test_saturday_forecast_is_evaluated_against_monday_return(expect):
    forecasts = add_row_ids(
        (1, SAT, 9, 1),
        (1, SAT, -1, 1),
        (1, SAT, None, 1),
        (1, FRI, 9, 5),
        (2, MON, 1, 1),
    )
    expected = [
        ("A", 1, 0, -1 - LN2, 1 + LN2, (1 + LN2) ** 2),
        ("B", 0, 1, None, None, None),
    ]
    prices = bars({1: [2, 2, 2, 2, 2, 1]})
    expect(
        "forecast_accuracy",
        expected,
        volatility_forecasts=forecasts,
        daily_prices=prices,
    )


def test_forecast_collapse_requires_duplicate_value_in_majority_of_tickers(expect):
    values = {MON: [2, 2, 1, 1], TUE: [3, 3, 1], WED: [5]}
    forecasts = add_row_ids(
        *((t, day, v, 1) for day in values for t, v in enumerate(values[day], 1))
    )
    expected = [
        (MON, 4, 2, 1, 2, 1, False),
        (TUE, 3, 2, 3, 2, 2, True),
        (WED, 1, 1, 5, 1, 0, False),
    ]
    expect("forecast_collapse_check", expected, volatility_forecasts=forecasts)


FORECASTS = add_row_ids(
    (1, WED, 2, 1), (1, MON, 5, 1), (1, THU, None, 1), (2, MON, 2, 1), (3, MON, -1, 1)
)


def test_tied_forecasts_share_a_rank(expect):
    expected = [("A", WED, 2, -3, 1), ("B", MON, 2, None, 1), ("C", MON, -1, None, 3)]
    expect("latest_forecast_ranking", expected, volatility_forecasts=FORECASTS)


def test_exposure_uses_absolute_weights_and_breaks_ties_by_lowest_ticker_id(expect):
    holdings = add_row_ids(
        (1, 2, 0.5), (1, 1, -0.75), (1, 1, 0.25), (1, 4, 1), (2, 4, -1)
    )
    expected = [(1, 2, 1, 2, 1), (2, 1, 0, None, None)]
    tables = {"portfolio_holdings": holdings, "volatility_forecasts": FORECASTS}
    expect("portfolio_forecast_exposure", expected, **tables)


def test_var_scaling_requires_positive_forecast_and_nonzero_volatility(expect):
    tables = {
        "portfolio_holdings": add_row_ids((1, 1, 0.5), (1, 2, 1), (1, 3, 1)),
        "daily_prices": bars({1: [1, 2, 1], 2: [3, 3, 3], 3: [1, 2, 1]}),
    }
    expected = [(1, 2, 1, -0.9 * (1 + LN2), -0.98 * (1 + LN2))]
    expect("forecast_scaled_var", expected, volatility_forecasts=FORECASTS, **tables)


def test_price_volume_matrix_preserves_nulls_and_excludes_unpriced_tickers(expect):
    holdings = add_row_ids((1, 2, 0), (1, 1, 1), (1, 3, 1))
    prices = bars({1: [1, ..., 0], 2: [2, None, 3]})
    expected = [
        (1, MON, [1, 2], [500, 500], True),
        (1, TUE, [None, None], [None, 507], False),
        (1, WED, [0, 3], [514, 514], False),
    ]
    expect(
        "portfolio_price_volume_matrix",
        expected,
        portfolio_holdings=holdings,
        daily_prices=prices,
    )


def test_clustered_breaches_are_rejected_despite_expected_breach_rate(spark):
    rows = [(1, date, day >= 38, False) for day, date in enumerate(weekdays(40))]
    breaches_df = spark.createDataFrame(
        rows, ["portfolio_id", "price_date", "breach_95", "breach_99"]
    )
    # Transitions into a breach: 1 of 38 from non-breach days and 1 of 1 from breach days.
    markov_log_likelihood = math.log(1 / 38) + 37 * math.log(37 / 38)
    pooled_log_likelihood = 2 * math.log(2 / 39) + 37 * math.log(37 / 39)
    assert list(map(tuple, sorted(run_breach_tests(breaches_df).collect()))) == [
        pytest.approx(
            (1, 95, 40, 2, 0, 2 * (markov_log_likelihood - pooled_log_likelihood), True)
        ),
        pytest.approx((1, 99, 40, 0, -80 * math.log(0.99), 0, False)),
    ]
