"""Portfolio weights. Weights are used as stored and are not normalized to sum to one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.measures import equal_weight
from riskframe.operators import skew
from riskframe.operators.series import PORTFOLIO_KEYS, TICKER_KEYS
from riskframe.operators.tickers import select_ticker_symbols
from riskframe.schemas import WEIGHT_TOTAL_TYPE


def compute_net_positions(holdings: DataFrame) -> DataFrame:
    """Aggregate holdings to one row per portfolio and ticker, with the exact sum of weights."""
    net_weight = F.sum("weight").cast(WEIGHT_TOTAL_TYPE).alias("weight")
    return holdings.groupBy("portfolio_id", "ticker_id").agg(net_weight)


def assign_equal_weights(tickers: DataFrame) -> DataFrame:
    """Assign every ticker the same four-decimal ``weight`` and unrounded ``exact_weight``.

    Above 20,000 tickers, ``weight`` rounds to zero and only ``exact_weight`` is usable.
    """
    with_count = select_ticker_symbols(tickers).withColumn(
        "n", tickers.agg(F.count("*")).scalar()
    )
    weights = {"weight": equal_weight(F.col("n")), "exact_weight": 1 / F.col("n")}
    return with_count.withColumns(weights).drop("n")


def rebalance_equally(positions: DataFrame) -> DataFrame:
    """Rebalance each portfolio to equal weights, keeping the previous weight as ``old_weight``."""
    with_counts = skew.with_group_totals(
        positions, PORTFOLIO_KEYS, "ticker_id", F.count("*").alias("n")
    )
    return with_counts.select(
        "portfolio_id",
        "ticker_id",
        equal_weight(F.col("n")).alias("weight"),
        F.col("weight").alias("old_weight"),
    )


def validate_holdings(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Report duplicate, unpriced and short ticker counts and weight totals per portfolio.

    ``priced_weight`` is the weight included in risk metrics.
    """
    positions = holdings.groupBy("portfolio_id", "ticker_id").agg(
        F.count("*").alias("n_rows"), F.sum("weight").alias("weight")
    )
    priced_tickers = (
        prices.select("ticker_id").distinct().withColumn("priced", F.lit(True))
    )
    priced_weight = F.when(F.col("priced"), F.col("weight")).otherwise(0)
    return (
        skew.salted_join(positions, priced_tickers, TICKER_KEYS, "portfolio_id", "left")
        .groupBy("portfolio_id")
        .agg(
            F.sum("n_rows").alias("holding_rows"),
            F.count("*").alias("n_tickers"),
            F.count_if(F.col("n_rows") > 1).alias("repeated_tickers"),
            F.count_if(F.col("priced").isNull()).alias("unpriced_tickers"),
            F.count_if(F.col("weight") < 0).alias("short_tickers"),
            F.sum("weight").cast(WEIGHT_TOTAL_TYPE).alias("total_weight"),
            F.sum(priced_weight).cast(WEIGHT_TOTAL_TYPE).alias("priced_weight"),
        )
    )
