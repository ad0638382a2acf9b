"""Queries that validate, rebalance and optimise portfolio weights."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import allocation, holdings, risk
from riskframe.operators.portfolios import align_weights as priced_positions
from riskframe.plans import portfolios
from riskframe.queries.inputs import read_prices_and_positions
from riskframe.schemas import DAILY_PRICES, PORTFOLIO_HOLDINGS, TICKERS
from riskframe.sources.tables import read_tables, create_scratch_store


def holdings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each portfolio's duplicate, unpriced and short tickers; sum total and priced weight."""
    holdings_df, prices = read_tables(spark, data_dir, PORTFOLIO_HOLDINGS, DAILY_PRICES)
    return holdings.validate_holdings(holdings_df, prices)


def align_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights used in risk metrics, summing duplicates and dropping unpriced tickers."""
    positions = priced_positions(*read_prices_and_positions(spark, data_dir))
    return positions.select("portfolio_id", "ticker_id", "weight")


def set_equal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign equal weights in the all-ticker portfolio and return its holdings."""
    return portfolios.set_equal_weights(create_scratch_store(spark, data_dir, TICKERS))


def rebalance_portfolios_equally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance each portfolio to equal weights and return holdings with old and new weights."""
    return portfolios.rebalance_portfolios(
        create_scratch_store(spark, data_dir, PORTFOLIO_HOLDINGS)
    )


def net_repeated_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net duplicate holdings into one row per portfolio and ticker, and return the table."""
    store = create_scratch_store(spark, data_dir, PORTFOLIO_HOLDINGS)
    last_id = store.last_id(PORTFOLIO_HOLDINGS)
    portfolios.net_repeated_holdings(store)
    original_id_expr = f"IF(id <= {last_id}, id, NULL) AS kept_id"
    return store.read(PORTFOLIO_HOLDINGS).selectExpr(
        "portfolio_id", "ticker_id", "weight", original_id_expr
    )


def equal_versus_stored_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an equal-weight rebalance: each portfolio's turnover and risk before and after."""
    return risk.preview_equal_weight_rebalance(
        *read_prices_and_positions(spark, data_dir)
    )


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights that give each portfolio's holdings equal risk contributions."""
    prices, positions = read_prices_and_positions(spark, data_dir)
    return allocation.optimise_weights(prices, positions, allocation.risk_parity)


def minimum_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-only weights that minimise each portfolio's variance."""
    prices, positions = read_prices_and_positions(spark, data_dir)
    return allocation.optimise_weights(prices, positions, allocation.minimum_variance)
