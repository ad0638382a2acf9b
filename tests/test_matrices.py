"""Test shuffle behavior when building portfolio matrices."""

from pyspark.sql import functions as F

from riskframe.operators import matrices
from riskframe.schemas import DAILY_PRICES
from tests.support import bars, make_df


def test_only_multi_block_portfolios_are_shuffled_by_date(spark, monkeypatch):
    tickers_df = spark.range(3).selectExpr("id", "STRING(id) AS symbol")
    holdings = [(7, 0), (7, 1), (7, 2), (8, 0), (8, 2)]
    positions_df = spark.createDataFrame(holdings, ["portfolio_id", "ticker_id"])
    prices_df = make_df(spark, DAILY_PRICES, bars({0: [1, 2], 1: [3], 2: [4]}))
    shuffled_ids = set()

    def spy_repartition(df, *keys, original=type(prices_df).repartition):
        if any(isinstance(key, str) and key == "price_date" for key in keys):
            shuffled_ids.update(df.agg(F.collect_set("portfolio_id")).first()[0])
        return original(df, *keys)

    monkeypatch.setattr(matrices, "BLOCK_MEMBERS", 2)
    monkeypatch.setattr(type(prices_df), "repartition", spy_repartition)
    rows = sorted(
        matrices.build_portfolio_matrices(prices_df, tickers_df, positions_df).collect()
    )

    assert [row.closes for row in rows] == [
        [1, 3, 4],
        [2, None, None],
        [1, 4],
        [2, None],
    ]
    assert shuffled_ids == {7}
