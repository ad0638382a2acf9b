"""Queries on portfolio returns and risk. Dates are strictly aligned unless stated otherwise."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import (
    attribution,
    feed,
    market,
    portfolios,
    risk,
    risk_changes,
)
from riskframe.operators.holdings import rebalance_equally
from riskframe.operators.returns import ALIGNMENTS, PER_SYMBOL, STRICT
from riskframe.operators.tickers import resolve_ticker_ids
from riskframe.plans.portfolios import (
    backfill_risk_history,
    simulate_risk,
    take_risk_snapshot,
)
from riskframe.queries.inputs import RUN_DATE, read_prices_and_positions
from riskframe.schemas import (
    DAILY_PRICES,
    PORTFOLIO_HOLDINGS,
    PRICE_FEED,
    RISK_METRICS,
    TICKERS,
)
from riskframe.sources.tables import read_table, read_tables, create_scratch_store


def portfolio_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's daily returns using constant weights."""
    return portfolios.portfolio_returns(*read_prices_and_positions(spark, data_dir))


def portfolio_date_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the dates dropped from each portfolio because one of its tickers has a gap."""
    return portfolios.summarize_date_alignment(
        *read_prices_and_positions(spark, data_dir)
    )


def risk_summary(spark: SparkSession, data_dir: str, align: str = STRICT) -> DataFrame:
    """Compute one-day Value-at-Risk and annualised Sharpe ratio per portfolio; nothing is stored."""
    prices, positions = read_prices_and_positions(spark, data_dir)
    returns = portfolios.portfolio_returns(prices, positions, align)
    return risk.risk_summary(returns, subjects=positions)


def risk_summary_unaligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`risk_summary` over all dates where any ticker in a portfolio has a return."""
    return risk_summary(spark, data_dir, PER_SYMBOL)


def risk_snapshot(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Append each portfolio's risk metrics to the history and return them in full precision."""
    store = create_scratch_store(
        spark, data_dir, DAILY_PRICES, PORTFOLIO_HOLDINGS, RISK_METRICS
    )
    return take_risk_snapshot(store, run_date)


def risk_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return month-end risk snapshots for each portfolio."""
    return backfill_risk_history(
        create_scratch_store(spark, data_dir, DAILY_PRICES, PORTFOLIO_HOLDINGS)
    )


def universe_equal_weight_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-weight risk for all registered tickers under both date alignment modes."""
    prices, tickers = read_tables(spark, data_dir, DAILY_PRICES, TICKERS)
    summaries = [
        risk.compute_universe_risk(prices, tickers, align).select(
            F.lit(align).alias("alignment"), "*"
        )
        for align in ALIGNMENTS
    ]
    return reduce(DataFrame.union, summaries)


def var_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical and parametric Value-at-Risk and expected shortfall at 95% and 99%."""
    return risk.compute_var_by_confidence(portfolio_daily_returns(spark, data_dir))


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's Sharpe ratio over a rolling window of 60 daily returns."""
    return risk.rolling_sharpe(portfolio_daily_returns(spark, data_dir))


def rolling_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each return with the historical Value-at-Risk of the preceding year of returns."""
    return risk.compute_rolling_var(portfolio_daily_returns(spark, data_dir))


def rolling_var_breach_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run coverage and independence tests on the breaches from :func:`rolling_var`."""
    return risk.run_breach_tests(rolling_var(spark, data_dir))


def stored_var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each portfolio's returns breached its previously stored Value-at-Risk."""
    risk_history = read_table(spark, data_dir, RISK_METRICS)
    return risk.backtest_var(portfolio_daily_returns(spark, data_dir), risk_history)


def portfolio_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's total return and maximum drawdown."""
    return risk.compute_drawdowns(portfolio_daily_returns(spark, data_dir))


def holding_var_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each portfolio's parametric Value-at-Risk into additive components per holding."""
    return attribution.var_contributions(*read_prices_and_positions(spark, data_dir))


def incremental_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's historical Value-at-Risk with and without each holding."""
    return attribution.incremental_var(*read_prices_and_positions(spark, data_dir))


def monte_carlo_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each portfolio's ten-day Value-at-Risk by simulating its holdings' joint returns."""
    return simulate_risk(
        create_scratch_store(spark, data_dir, DAILY_PRICES, PORTFOLIO_HOLDINGS)
    )


def approx_portfolio_loss_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 1st, 5th and 50th percentiles of returns across portfolios for each date."""
    return market.compute_daily_return_quantiles(
        portfolio_daily_returns(spark, data_dir)
    )


def risk_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute Value-at-Risk changes to feed corrections, new bars and equal-weight rebalancing."""
    prices, positions = read_prices_and_positions(spark, data_dir)
    deliveries, tickers = read_tables(spark, data_dir, PRICE_FEED, TICKERS)
    accepted = feed.get_accepted_deliveries(deliveries)
    closes = accepted.select(*feed.BAR_KEYS, *feed.DELIVERY_ORDER, "close_price")
    price_updates = resolve_ticker_ids(feed.get_latest_deliveries(closes), tickers)
    return risk_changes.attribute_var_change(
        prices, price_updates, rebalance_equally(positions)
    )
