"""Schemas and constraints for the input and stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

MAX_SYMBOL_LENGTH = 10

# ID of the portfolio that holds all tickers. It is the only one in a single-portfolio setup.
DEFAULT_PORTFOLIO = 0

# Storage types. Statistics are computed in double precision from the stored values.
PRICE_TYPE = "decimal(12,4)"
WEIGHT_TYPE = "decimal(5,4)"
WEIGHT_TOTAL_TYPE = "decimal(18,4)"
METRIC_TYPE = "decimal(10,6)"

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
MEASURE_COLUMNS = (*PRICE_COLUMNS, "volume")
STORED_MEASURE_TYPES = {**dict.fromkeys(PRICE_COLUMNS, PRICE_TYPE), "volume": "bigint"}


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, ordered schema, constraints and storage layout.

    ``key`` is the natural key that upserts match on. A column named ``id`` is a surrogate key,
    and ``ticker_id`` is a foreign key to ``tickers``. Each file is sorted by ``file_order`` to
    enable data skipping on those columns. A store partitions the table by a hash of the
    ``grouped_by`` column and by the period of the ``dated_by`` date column, whichever are set.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    file_order: tuple[str, ...] = ()
    grouped_by: str | None = None
    dated_by: str | None = None

    @property
    def is_partitioned(self) -> bool:
        return bool(self.grouped_by or self.dated_by)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` in order and cast them to the declared types."""
        casts = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*casts)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimiser can recognise as empty."""
        nulls = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        ]
        return spark.range(1).selectExpr(*nulls).filter("false")


PRICE_FEED = Table(
    "price_feed",
    {
        "delivery_id": "bigint",
        "symbol": "string",
        "price_date": "date",
        **dict.fromkeys(PRICE_COLUMNS, "double"),
        "adj_close": "double",
        "volume": "double",
        "fetched_at": "timestamp",
    },
)

WATCHLIST = Table("watchlist", {"symbol": "string", "added_at": "timestamp"})

RAW_PRICE_FILES = Table(
    "raw_price_files",
    {"file_name": "string", "file_text": "string", "saved_at": "timestamp"},
)

# Raw user-supplied weights.
TARGET_WEIGHTS = Table(
    "target_weights", {"portfolio_id": "bigint", "symbol": "string", "weight": "double"}
)

TICKERS = Table(
    "tickers",
    {
        "id": "bigint",
        "symbol": "string",
        "ticker_name": "string",
        "created_at": "timestamp",
    },
    key=("symbol",),
    required=("id", "symbol"),
)

DAILY_PRICES = Table(
    "daily_prices",
    {
        "id": "bigint",
        "ticker_id": "bigint",
        "price_date": "date",
        **STORED_MEASURE_TYPES,
    },
    key=("ticker_id", "price_date"),
    required=("id", "ticker_id", "price_date"),
    file_order=("ticker_id", "price_date"),
    grouped_by="ticker_id",
    dated_by="price_date",
)

PORTFOLIO_HOLDINGS = Table(
    "portfolio_holdings",
    {
        "id": "bigint",
        "portfolio_id": "bigint",
        "ticker_id": "bigint",
        "weight": WEIGHT_TYPE,
    },
    required=("id", "portfolio_id", "ticker_id", "weight"),
    file_order=("portfolio_id",),
    grouped_by="portfolio_id",
)

RISK_METRICS = Table(
    "risk_metrics",
    {
        "id": "bigint",
        "portfolio_id": "bigint",
        "calc_date": "date",
        "var_95": METRIC_TYPE,
        "var_99": METRIC_TYPE,
        "sharpe_ratio": METRIC_TYPE,
        "created_at": "timestamp",
    },
    required=("id", "portfolio_id", "calc_date"),
)

VOLATILITY_FORECASTS = Table(
    "volatility_forecasts",
    {
        "id": "bigint",
        "ticker_id": "bigint",
        "forecast_date": "date",
        "predicted_volatility": METRIC_TYPE,
        "horizon_days": "int",
        "created_at": "timestamp",
    },
    required=("id", "ticker_id", "forecast_date"),
)

# In dependency order: tickers comes before the tables that reference it.
CORE_TABLES = (
    TICKERS,
    DAILY_PRICES,
    PORTFOLIO_HOLDINGS,
    RISK_METRICS,
    VOLATILITY_FORECASTS,
)

VOLATILITY_MODELS = Table(
    "volatility_models",
    {"symbol": "string", "weights": "array<float>", "saved_at": "timestamp"},
    key=("symbol",),
    file_order=("symbol",),
    grouped_by="symbol",
)

TRAINING_SET = Table(
    "training_set",
    {
        "symbol": "string",
        "price_date": "date",
        "x": "array<array<double>>",
        "y": "double",
    },
)

REJECTED_DELIVERIES = Table(
    "rejected_deliveries", {**PRICE_FEED.columns, "reason": "string"}
)

# line_no and line are null when an entire file is rejected.
REJECTED_LINES = Table(
    "rejected_lines",
    {"file_name": "string", "line_no": "int", "line": "string", "reason": "string"},
)
