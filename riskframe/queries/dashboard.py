"""Queries that feed dashboards: panel aggregates, matrices and CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import matrices, panels
from riskframe.operators.holdings import compute_net_positions
from riskframe.operators.tickers import replace_id_with_symbol, with_symbol
from riskframe.plans import exports, ingest
from riskframe.queries.inputs import MATRIX_SYMBOLS
from riskframe.schemas import (
    CORE_TABLES,
    DAILY_PRICES,
    PORTFOLIO_HOLDINGS,
    PRICE_FEED,
    RISK_METRICS,
    TICKERS,
    VOLATILITY_FORECASTS,
)
from riskframe.session import new_scratch_path
from riskframe.sources.tables import read_table, read_tables, create_scratch_store


def panel_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's weight and its share of the portfolio's total weight."""
    holdings, tickers = read_tables(spark, data_dir, PORTFOLIO_HOLDINGS, TICKERS)
    allocation = with_symbol(
        panels.panel_allocation(compute_net_positions(holdings)),
        tickers,
        "portfolio_id",
    )
    return allocation.select("portfolio_id", "symbol", "weight", "weight_share")


def panel_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's average close by day, month and year."""
    prices, tickers = read_tables(spark, data_dir, DAILY_PRICES, TICKERS)
    return replace_id_with_symbol(panels.panel_price_history(prices), tickers)


def panel_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's average stored Value-at-Risk and Sharpe ratio by day of the month."""
    return panels.panel_risk_metrics(read_table(spark, data_dir, RISK_METRICS))


def risk_history_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's stored risk metrics by date, deduplicated to the latest run."""
    return panels.risk_history_by_date(read_table(spark, data_dir, RISK_METRICS))


def panel_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's predicted volatility summed over all stored runs."""
    forecasts, tickers = read_tables(spark, data_dir, VOLATILITY_FORECASTS, TICKERS)
    return replace_id_with_symbol(panels.panel_volatility(forecasts), tickers)


def portfolio_price_volume_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's closes and volumes as date-by-symbol matrices, one row per date."""
    sources = DAILY_PRICES, TICKERS, PORTFOLIO_HOLDINGS
    prices, tickers, holdings = read_tables(spark, data_dir, *sources)
    return matrices.build_portfolio_matrices(
        prices, tickers, compute_net_positions(holdings)
    )


def named_symbol_matrix(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = MATRIX_SYMBOLS
) -> DataFrame:
    """Pivot the closes and volumes for every date into one column per requested symbol."""
    store = create_scratch_store(spark, data_dir, DAILY_PRICES, TICKERS)
    return exports.named_symbol_matrix(store, symbols)


def wide_symbol_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all closes and volumes as wide tables, one column per symbol, and read each cell back."""
    export_dir = new_scratch_path(spark, "exports")
    exports.write_matrices(
        create_scratch_store(spark, data_dir, DAILY_PRICES, TICKERS), export_dir
    )
    return exports.read_matrix_cells(spark, export_dir)


def export_dashboard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dashboard exports and return control totals computed from the files."""
    export_dir = new_scratch_path(spark, "exports")
    exports.write_exports(
        create_scratch_store(spark, data_dir, *CORE_TABLES), export_dir
    )
    return exports.audit_exports(spark, export_dir)


def export_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all bars sorted by date and symbol, and read them back with row numbers."""
    return _export_and_read_back(spark, data_dir, exports.PRICES)


def update_price_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all bars, merge the feed, re-export the changed quarters, and read all rows back."""
    store = create_scratch_store(spark, data_dir, TICKERS)
    export_dir = new_scratch_path(spark, "exports")
    prices, feed = read_tables(spark, data_dir, DAILY_PRICES, PRICE_FEED)
    store.replace(DAILY_PRICES, prices)
    exports.write_exports(store, export_dir, [exports.PRICES], only_changed=True)
    ingest.merge_feed_by_date(store, feed)
    exports.write_exports(store, export_dir, [exports.PRICES], only_changed=True)
    return exports.read_export(spark, export_dir, exports.PRICES, numbered=True)


def export_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the risk history sorted by date and id, and read it back with row numbers."""
    return _export_and_read_back(spark, data_dir, exports.RISK_HISTORY)


def export_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all forecasts sorted by date, symbol and id, and read them back with row numbers."""
    return _export_and_read_back(spark, data_dir, exports.FORECASTS)


def export_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all holdings with their symbols, unsorted, and read them back."""
    return _export_and_read_back(spark, data_dir, exports.HOLDINGS)


def _export_and_read_back(
    spark: SparkSession, data_dir: str, export: exports.Export
) -> DataFrame:
    store = create_scratch_store(spark, data_dir, export.source, TICKERS)
    export_dir = new_scratch_path(spark, "exports")
    exports.write_exports(store, export_dir, [export])
    return exports.read_export(spark, export_dir, export, numbered=bool(export.order))
