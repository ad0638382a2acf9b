"""Filter stored rows by key, avoiding a shuffle where possible.

Keys of the form (series, date) are compressed into one date bitmap per series. The keys of millions
of bars can then be broadcast, so that a scan keeps or drops exactly the matching rows.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.schemas import Table
from riskframe.session import materialize

# Fall back to a regular join when the estimated size of the date bitmaps exceeds this limit.
MAX_BROADCAST_BYTES = 96 << 20

_SERIES_BYTES, _WORD_BYTES = 80, 12


class KeySet:
    """Join keys over a subset of a table's columns. Duplicates are allowed; joins are null-safe."""

    def __init__(self, table: Table, keys_df: DataFrame):
        self.rows = keys_df
        self._series = table.grouped_by
        self._date = table.dated_by

    @property
    def are_broadcast(self) -> bool:
        """Whether :meth:`matching` is guaranteed not to shuffle the stored rows."""
        return self._day_sets is not None

    def matching(self, stored_df: DataFrame, how: str) -> DataFrame:
        """Filter ``stored_df`` with a ``left_semi`` or ``left_anti`` join against the keys."""
        if self.are_broadcast:
            keys_df, (word_index, bit_mask) = F.broadcast(
                self._day_sets
            ), _date_bitmap_position_sql(f"stored.{self._date}")
            date_condition = (
                f"(try_element_at(wanted.days, {word_index}) & {bit_mask}) != 0"
            )
            conditions = [f"stored.{self._series} <=> wanted.series", date_condition]
        else:
            keys_df = self.rows
            conditions = [
                f"stored.{name} <=> wanted.{name}" for name in keys_df.columns
            ]
        return stored_df.alias("stored").join(
            keys_df.alias("wanted"), F.expr(" AND ".join(conditions)), how
        )

    @cached_property
    def _day_sets(self) -> DataFrame | None:
        if set(self.rows.columns) != {self._series, self._date}:
            return None
        word_index, bit_mask = _date_bitmap_position_sql(self._date)
        series = F.col(self._series).alias("series")
        bitmap_words = self.rows.groupBy(series, F.expr(word_index).alias("word"))
        bitmap_words = bitmap_words.agg(F.expr(f"bit_or({bit_mask}) AS bits"))
        bitmap_col = F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
            "days"
        )
        date_bitmaps = materialize(bitmap_words.groupBy("series").agg(bitmap_col))
        (estimated_bytes,) = date_bitmaps.agg(
            F.sum(_SERIES_BYTES + _WORD_BYTES * F.size("days"))
        ).first()
        return date_bitmaps if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES else None


def _date_bitmap_position_sql(date_col: str) -> tuple[str, str]:
    """Build SQL for a date's 64-bit word index and bit mask. Null is placed before all dates."""
    epoch_day = f"coalesce(unix_date(DATE({date_col})), {-(1 << 31)})"
    return f"shiftright({epoch_day}, 6)", f"shiftleft(1L, {epoch_day} & 63)"
