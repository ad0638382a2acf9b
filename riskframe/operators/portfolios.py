"""Portfolio return series, computed by joining holdings to price histories.

The join is the library's largest intermediate result, one value per holding and date, so it is
never shuffled as individual rows. Each ticker's history is packed into arrays, joined to its
positions and repartitioned by portfolio before being exploded and summed by date. Hot keys on both
sides (widely held tickers and very large portfolios) are sharded to limit skew.

``positions`` always has one row per portfolio and ticker; see ``holdings.compute_net_positions``.
A portfolio's *members* are its positions whose ticker has a bar, regardless of weight.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators import skew
from riskframe.operators.returns import (
    STRICT,
    is_strict,
    compute_log_returns,
    compute_return_steps,
)
from riskframe.operators.series import (
    PORTFOLIO_KEYS,
    TICKER_KEYS,
    window_by_date,
    pack_series,
    pack_by_day,
    unpack_series,
)
from riskframe.session import get_parallelism

STORED_WEIGHTS = {"portfolio_return": "weight"}
STEP_KEYS = ("price_date", "previous_date")


class PositionBook:
    """Positions with their hot ticker and portfolio keys, which are detected once and reused."""

    def __init__(self, positions: DataFrame):
        self.positions = positions
        self._tickers, self._portfolios = skew.Shards.of_each(
            positions, TICKER_KEYS + PORTFOLIO_KEYS, skew.WIDE_SHARD_ROWS
        )

    def members(self, prices: DataFrame) -> DataFrame:
        priced_tickers = prices.select("ticker_id").distinct()
        return self._tickers.join(self.positions, priced_tickers, "portfolio_id")

    def returns(
        self,
        prices: DataFrame,
        align: str = STRICT,
        weights: Mapping[str, str] = STORED_WEIGHTS,
    ) -> DataFrame:
        """See :func:`portfolio_returns`."""
        if is_strict(align):
            daily_returns = self.aligned_returns(prices, weights)
        else:
            member_returns = self.member_days(compute_log_returns(prices), "log_return")
            daily_returns = self.sum_members(
                member_returns, ["price_date"], _weighted_return_exprs(weights)
            )
        return daily_returns.select("portfolio_id", "price_date", *weights)

    def aligned_returns(
        self, prices: DataFrame, weights: Mapping[str, str] = STORED_WEIGHTS
    ) -> DataFrame:
        """Compute strictly aligned returns and ``n_members`` in one pass over each input."""
        member_steps = self.member_days(
            compute_return_steps(prices, with_entries=True),
            "previous_date",
            "log_return",
        )
        return filter_common_steps(
            self.sum_members(
                member_steps,
                STEP_KEYS,
                {**_weighted_return_exprs(weights), "takers": "1"},
            )
        )

    def member_days(self, daily: DataFrame, *value_columns: str) -> DataFrame:
        """Return one row per position and date of its ticker, partitioned by portfolio shard.

        Weights are cast to double once per position instead of once per date.
        """
        weight_columns = [
            name for name, dtype in self.positions.dtypes if dtype.startswith("decimal")
        ]
        positions = self.positions.withColumns(
            {name: F.col(name).cast("double") for name in weight_columns}
        )
        joined = self._tickers.fan_out(
            positions, pack_series(daily, TICKER_KEYS, *value_columns), "portfolio_id"
        )
        shard_keys = self._portfolios.columns
        n_partitions = get_parallelism(daily.sparkSession)
        partitioned = self._portfolios.assign(joined, "ticker_id").repartition(
            n_partitions, *shard_keys
        )
        # Sorting makes floating-point sums deterministic and improves cache locality.
        return unpack_series(
            partitioned.sortWithinPartitions(*shard_keys, "ticker_id"), *value_columns
        )

    def sum_members(
        self,
        member_rows: DataFrame,
        group_keys: Sequence[str],
        exprs: Mapping[str, str],
    ) -> DataFrame:
        """Sum SQL ``exprs`` over :meth:`member_days` rows within each shard, then across shards."""
        shard_keys = self._portfolios.columns
        partial_sums = [
            F.expr(f"sum({expr}) AS {name}") for name, expr in exprs.items()
        ]
        shard_totals = member_rows.groupBy(*shard_keys, *group_keys).agg(*partial_sums)
        if shard_keys == list(PORTFOLIO_KEYS):
            return shard_totals
        grouped = shard_totals.repartition(*PORTFOLIO_KEYS).groupBy(
            *PORTFOLIO_KEYS, *group_keys
        )
        return grouped.agg(*[F.sum(name).alias(name) for name in exprs])

    def with_member_count(self, daily: DataFrame, prices: DataFrame) -> DataFrame:
        """Add ``n_members`` to a portfolio's daily rows."""
        members = self.members(prices).groupBy("portfolio_id")
        return daily.join(members.agg(F.count("*").alias("n_members")), "portfolio_id")

    def paired(self, per_ticker: DataFrame, per_portfolio: DataFrame) -> DataFrame:
        """Join each position to one wide row for its ticker and one for its portfolio."""
        joined = self._tickers.fan_out(self.positions, per_ticker, "portfolio_id")
        return self._portfolios.fan_out(joined, per_portfolio, "ticker_id")

    def member_series(
        self, series: DataFrame, daily: DataFrame, *value_columns: str
    ) -> DataFrame:
        """Return one row per member, with its ticker's values aligned to its portfolio's dates.

        ``series`` is a packed frame with one row per portfolio. Its columns are repeated for each
        member, and each of ``value_columns`` becomes an array parallel to its ``price_date``.
        """
        aligned_columns = {
            name: F.expr(
                f"transform(price_date, day -> get({name}, datediff(day, first_day)))"
            )
            for name in value_columns
        }
        members = self.paired(pack_by_day(daily, TICKER_KEYS, *value_columns), series)
        return members.withColumns(aligned_columns).drop("first_day")


def filter_common_steps(step_totals: DataFrame) -> DataFrame:
    """Keep the dated steps shared by all ``n_members`` of each portfolio.

    The input must include entry steps, which provide the member count.
    """
    n_members = F.max("takers").over(Window.partitionBy(*PORTFOLIO_KEYS))
    with_counts = step_totals.withColumn("n_members", n_members)
    return with_counts.filter("takers = n_members AND price_date IS NOT NULL")


def align_weights(prices: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each portfolio's members. Weights of tickers without bars are not redistributed."""
    return PositionBook(positions).members(prices)


def portfolio_returns(
    prices: DataFrame,
    positions: DataFrame,
    align: str = STRICT,
    weights: Mapping[str, str] = STORED_WEIGHTS,
) -> DataFrame:
    """Compute each portfolio's daily weighted sum of log returns, partitioned by portfolio.

    ``weights`` maps each output column to a weight column of ``positions``, so that several
    weightings share one pass. With per-symbol alignment, a date is kept if any member has a return.
    """
    return PositionBook(positions).returns(prices, align, weights)


def summarize_date_alignment(prices: DataFrame, positions: DataFrame) -> DataFrame:
    """Count the complete dates and the dates with a return in each portfolio's calendar."""
    book = PositionBook(positions)
    member_rows = book.member_days(
        prices.withColumn("usable", F.col("close_price") > 0), "usable"
    )
    calendar = book.sum_members(
        member_rows, ["price_date"], {"n_closes": "IF(usable, 1, 0)"}
    )
    is_complete = F.col("n_closes") == F.col("n_members")
    return_date = F.when(
        is_complete & F.lag(is_complete).over(window_by_date(PORTFOLIO_KEYS)),
        F.col("price_date"),
    )
    counts = (
        book.with_member_count(calendar, prices)
        .withColumn("return_date", return_date)
        .groupBy("portfolio_id", "n_members")
        .agg(
            F.count("*").alias("calendar_dates"),
            F.count_if(is_complete).alias("complete_dates"),
            F.count("return_date").alias("return_dates"),
            F.min("return_date").alias("first_return_date"),
            F.max("return_date").alias("last_return_date"),
        )
    )
    return (
        positions.select(*PORTFOLIO_KEYS)
        .distinct()
        .join(counts, "portfolio_id", "left")
        .fillna(0)
    )


def _weighted_return_exprs(weights: Mapping[str, str]) -> dict[str, str]:
    return {name: f"{weight} * log_return" for name, weight in weights.items()}
