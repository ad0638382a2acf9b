"""Backtests of weekly rebalancing with equal weights or inverse forecast volatility weights.

Trading days are all dates with a bar. Each ticker's price (latest positive close) and signal
(latest positive next-day forecast) are forward-filled with no staleness limit. On the first trading
day of each week, a portfolio is fully invested in those of its tickers that have both, with no
transaction costs, and holds the shares until the next rebalance.

Daily returns can be computed in parallel. Each is derived from the ratio of two sums over the
members, of score times price growth since the last rebalance, so neither the portfolio value nor
the total score is needed. This reduces to aggregations on a ``PositionBook``, which splits hot keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions import statistics as stats
from riskframe.functions.dates import date_array, dates_of
from riskframe.operators.forecasts import deduplicate_forecasts
from riskframe.operators.portfolios import PositionBook
from riskframe.operators.series import (
    PORTFOLIO_KEYS,
    TICKER_KEYS,
    window_by_date,
    pack_series,
)
from riskframe.session import materialize, get_parallelism

# SQL template per strategy that maps a ticker's signal to its score (unnormalised weight).
STRATEGIES = {"equal": "nvl2({signal}, 1D, NULL)", "inverse_forecast": "1 / {signal}"}

_BACKTEST_KEYS = [*PORTFOLIO_KEYS, "strategy"]
_TRADE_COLUMNS = ("signal", "bought_signal", "growth")


def backtest_strategies(
    prices: DataFrame, positions: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Compute growth, risk and turnover per strategy for each portfolio with at least one return.

    A portfolio is worth 1 on ``start_date``, the date of its first purchase. ``turnover`` sums the
    absolute weight changes from trading; the first purchase contributes 1. Stored weights are ignored.
    """
    book = PositionBook(materialize(positions.select(*PORTFOLIO_KEYS, *TICKER_KEYS)))
    ticker_days = materialize(build_ticker_days(prices, forecasts, book.positions))
    return_col = F.col("portfolio_return")
    metrics = (
        _compute_strategy_returns(book, ticker_days)
        .groupBy(*_BACKTEST_KEYS)
        .agg(
            F.count("*").alias("n_returns"),
            F.exp(F.sum(return_col)).alias("final_value"),
            stats.historical_var(stats.collect_sorted_values(return_col)).alias(
                "var_95"
            ),
            stats.sharpe_ratio(return_col).alias("sharpe_ratio"),
        )
    )
    results = metrics.join(
        _compute_turnover(book, ticker_days.filter("is_trade")), _BACKTEST_KEYS
    )
    return results.select(
        *_BACKTEST_KEYS,
        "start_date",
        *metrics.columns[len(_BACKTEST_KEYS) :],
        "turnover",
    )


def build_ticker_days(
    prices: DataFrame, forecasts: DataFrame, positions: DataFrame
) -> DataFrame:
    """Build one row per held ticker and trading day, starting from the ticker's first rebalance.

    Each row has the day's ``signal`` and an ``is_trade`` flag. Rows after the first also have
    ``bought_signal``, the signal at the previous rebalance, and the price growth since then as of
    the current day (``growth``) and the previous trading day (``growth_before``).
    """
    valid_forecasts = forecasts.filter("predicted_volatility > 0")
    signals = deduplicate_forecasts(valid_forecasts).join(
        positions.select(*TICKER_KEYS).distinct(), "ticker_id"
    )
    tickers = signals.select(*TICKER_KEYS).distinct()
    closes = prices.filter("close_price > 0").join(tickers, "ticker_id", "left_semi")
    calendar = tickers.withColumn("price_date", F.explode(date_array(dates_of(prices))))
    timeline = (
        calendar.selectExpr("*", "DOUBLE(NULL) AS price", "DOUBLE(NULL) AS signal")
        .union(closes.selectExpr(*TICKER_KEYS, "price_date", "close_price", "NULL"))
        .union(
            signals.selectExpr(
                *TICKER_KEYS, "forecast_date", "NULL", "predicted_volatility"
            )
        )
        .withColumn("is_day", F.coalesce("price", "signal").isNull())
        .repartition(get_parallelism(prices.sparkSession), *TICKER_KEYS)
    )
    ticker_window = Window.partitionBy(*TICKER_KEYS).orderBy("price_date", "is_day")
    fill_window = ticker_window.rowsBetween(Window.unboundedPreceding, 0)
    filled_cols = {
        name: F.last(name, ignorenulls=True).over(fill_window)
        for name in ("price", "signal")
    }
    ticker_days = timeline.withColumns(filled_cols).filter("is_day")

    week = F.trunc("price_date", "week")
    price = F.col("price")
    is_week_start = ~week.eqNullSafe(F.lag(week).over(window_by_date(TICKER_KEYS)))
    ticker_days = ticker_days.withColumn(
        "is_trade", is_week_start & (price * F.col("signal")).isNotNull()
    )
    preceding_window = window_by_date(TICKER_KEYS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    purchase = F.when(F.col("is_trade"), F.struct("price", "signal"))
    ticker_days = ticker_days.withColumn(
        "bought", F.last(purchase, ignorenulls=True).over(preceding_window)
    )
    return ticker_days.select(
        *(*TICKER_KEYS, "price_date", "is_trade", "signal"),
        F.col("bought.signal").alias("bought_signal"),
        (price / F.col("bought.price")).alias("growth"),
        (F.lag(price).over(window_by_date(TICKER_KEYS)) / F.col("bought.price")).alias(
            "growth_before"
        ),
    ).filter("is_trade OR growth IS NOT NULL")


def _position_value_sql(strategy: str, growth_col: str = "growth") -> str:
    """Return SQL for a position's value, up to a scale factor common to its portfolio."""
    return f"{STRATEGIES[strategy].format(signal='bought_signal')} * {growth_col}"


def _unpivot_strategies_sql(value_col: str, strategy_exprs: dict[str, str]) -> str:
    structs = (
        f"struct('{s}' AS strategy, {expr} AS {value_col})"
        for s, expr in strategy_exprs.items()
    )
    return f"inline(array({', '.join(structs)}))"


def _compute_strategy_returns(book: PositionBook, ticker_days: DataFrame) -> DataFrame:
    growth_cols = ("growth", "growth_before")
    member_days = book.member_days(
        ticker_days.filter("growth IS NOT NULL"), "bought_signal", *growth_cols
    )
    terms = {
        f"{s}_{name}": _position_value_sql(s, name)
        for s in STRATEGIES
        for name in growth_cols
    }
    return_exprs = {s: f"ln({s}_growth / {s}_growth_before)" for s in STRATEGIES}
    sums = book.sum_members(member_days, ["price_date"], terms)
    return sums.selectExpr(
        *PORTFOLIO_KEYS, _unpivot_strategies_sql("portfolio_return", return_exprs)
    )


def _compute_turnover(book: PositionBook, trades: DataFrame) -> DataFrame:
    """Compute each portfolio's ``start_date`` and its ``turnover`` under each strategy."""
    terms = {f"{s}_before": _position_value_sql(s) for s in STRATEGIES}
    terms |= {
        f"{s}_after": score.format(signal="signal") for s, score in STRATEGIES.items()
    }
    totals = book.sum_members(
        book.member_days(trades, *_TRADE_COLUMNS), ["price_date"], terms
    )
    ticker_trades = pack_series(trades, TICKER_KEYS, *_TRADE_COLUMNS).drop("price_date")
    members = book.paired(ticker_trades, pack_series(totals, PORTFOLIO_KEYS, *terms))

    # Once bought, a ticker is in every rebalance, so its trades align with the portfolio's last N.
    sliced_totals = (
        f"slice({name}, -size(signal), size(signal)) AS {name}" for name in terms
    )
    aligned = members.selectExpr(
        *PORTFOLIO_KEYS, "price_date[0] AS start_date", *_TRADE_COLUMNS, *sliced_totals
    )
    rebalances = aligned.select(
        *PORTFOLIO_KEYS, "start_date", F.inline(F.arrays_zip(*_TRADE_COLUMNS, *terms))
    )
    weights = {name: f"zeroifnull({term} / {name})" for name, term in terms.items()}
    weight_changes = {
        s: f"abs({weights[f'{s}_after']} - {weights[f'{s}_before']})"
        for s in STRATEGIES
    }
    turnover = rebalances.groupBy(*PORTFOLIO_KEYS, "start_date").agg(
        *(
            F.expr(f"sum({change}) AS {strategy}")
            for strategy, change in weight_changes.items()
        )
    )
    return turnover.selectExpr(
        *PORTFOLIO_KEYS,
        "start_date",
        _unpivot_strategies_sql("turnover", {s: s for s in STRATEGIES}),
    )
