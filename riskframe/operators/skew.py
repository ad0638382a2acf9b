"""Skew-resistant joins and aggregations using key salting.

Adaptive query execution splits a skewed join only when the skew shows in the input size, and not
when one side is an aggregate. Here a few narrow rows for one ticker or portfolio fan out into full
histories, so hot keys are salted explicitly. They are detected by an eager count when the plan is
built; if there are none, the plan is a plain join. Salting affects only load balance, never results.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import get_parallelism

# Only the most frequent keys are salted, which keeps their list small enough to broadcast. Any
# other key holds at most 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 50_000
MAX_SHARDS = 4_096

# Target rows per shard: THIN when rows stay narrow, WIDE when each is joined to a full history.
THIN_SHARD_ROWS = 20_000
WIDE_SHARD_ROWS = 512


class Shards:
    """Salting plan holding a DataFrame's hot keys and the number of shards for each.

    Hot keys are detected by counting the rows of ``df`` per key, unless ``counted`` names a column
    of precomputed counts or ``hot`` supplies the hot keys and their counts.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        rows_per_shard: int,
        counted: str | None = None,
        hot: pa.Table | None = None,
    ):
        if hot is None:
            counts = df.select(*keys, counted) if counted else df.groupBy(*keys).count()
            hot = _select_hot_keys(counts, rows_per_shard)
        self.keys = list(keys)
        self._n_shards = (
            f"least(ceil(coalesce(hot_rows, 1) / {rows_per_shard}), {MAX_SHARDS})"
        )
        self._hot = None
        if hot.num_rows:
            hot_counts = hot.rename_columns([*keys, "hot_rows"])
            self._hot = F.broadcast(df.sparkSession.createDataFrame(hot_counts))

    @classmethod
    def of_each(
        cls, df: DataFrame, columns: Sequence[str], rows_per_shard: int
    ) -> list["Shards"]:
        """Build one salting plan per column in a single pass. The columns must share a type."""
        values = df.select(F.posexplode(F.array(*columns)).alias("place", "value"))
        hot = _select_hot_keys(values.groupBy("place", "value").count(), rows_per_shard)
        return [
            cls(
                df,
                [column],
                rows_per_shard,
                hot=hot.filter(pc.field("place") == i).drop("place"),
            )
            for i, column in enumerate(columns)
        ]

    @property
    def columns(self) -> list[str]:
        """The columns that identify a shard: the keys, plus ``shard`` if any key is hot."""
        return self.keys if self._hot is None else [*self.keys, "shard"]

    def assign(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Assign each row to one shard of its key by hashing ``salt_by``."""
        return self._with_shard(df, f"pmod(xxhash64({salt_by}), {self._n_shards})")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every shard of its key."""
        return self._with_shard(df, f"explode(sequence(0, {self._n_shards} - 1))")

    def join(
        self, skewed: DataFrame, lookup: DataFrame, salt_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``skewed`` to a ``lookup`` with one narrow row per key."""
        joined = self.assign(skewed, salt_by).join(
            self.replicate(lookup), self.columns, how
        )
        return joined.drop("shard")

    def fan_out(self, skewed: DataFrame, wide: DataFrame, salt_by: str) -> DataFrame:
        """Inner join with explicit repartitioning to keep all tasks busy despite a high fan-out."""
        n_partitions = get_parallelism(skewed.sparkSession)
        left = self.assign(skewed, salt_by).repartition(n_partitions, *self.columns)
        right = self.replicate(wide).repartition(n_partitions, *self.columns)
        return left.join(right.hint("merge"), self.columns).drop("shard")

    def _with_shard(self, df: DataFrame, shard_expr: str) -> DataFrame:
        if self._hot is None:
            return df
        with_counts = df.join(self._hot, self.keys, "left")
        return with_counts.withColumn("shard", F.expr(shard_expr)).drop("hot_rows")


def salted_join(
    skewed: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed`` to a ``lookup`` with one narrow row per key, salting hot keys by ``salt_by``."""
    return Shards(skewed, keys, THIN_SHARD_ROWS).join(skewed, lookup, salt_by, how)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, *totals: Column
) -> DataFrame:
    """Add group aggregates to each row without a window, which would put a group in one partition."""
    return salted_join(df, df.groupBy(*keys).agg(*totals), keys, salt_by)


def replicate_to_tiles(
    df: DataFrame, keys: Sequence[str], salt_by: str, rows_per_block: int
) -> DataFrame:
    """Split groups into blocks of about ``rows_per_block`` and copy rows to a tile per block pair.

    Two rows from different blocks share exactly one tile, ``(low_block, high_block)``. Two rows
    from the same ``block`` should be compared only in the tile where ``low_block == high_block``.
    """
    n_blocks = F.ceil(F.count("*") / rows_per_block).alias("n_blocks")
    blocks = with_group_totals(df, keys, salt_by, n_blocks).selectExpr(
        *df.columns,
        f"pmod(xxhash64({salt_by}), n_blocks) AS block",
        "explode(sequence(0, n_blocks - 1)) AS partner",
    )
    tile_exprs = [
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    ]
    return blocks.selectExpr(*df.columns, "block", *tile_exprs)


def _select_hot_keys(counts: DataFrame, rows_per_shard: int) -> pa.Table:
    """Collect the top ``MAX_HOT_KEYS`` keys whose count (last column) exceeds ``rows_per_shard``."""
    count = F.col(counts.columns[-1])
    return (
        counts.filter(count > rows_per_shard)
        .orderBy(count.desc())
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
