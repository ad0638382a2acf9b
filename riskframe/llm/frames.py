"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators import skew
from riskframe.session import materialize

# Document keys take 24 bytes, so a table of this many stays under about 64 MB as a hash relation.
MAX_BROADCAST_KEYS = 500_000


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert the text to valid UTF-8 and replace nulls with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_digest(text: Column | str = "text") -> Column:
    """Return a 128-bit content hash of the text. Null texts map to an empty digest."""
    digest = F.unhex(F.substring(F.sha2(text, 256), 1, 32))
    return F.coalesce(digest, F.lit(b"")).alias("digest")


def document_key() -> Column:
    """Build a composite key of id and text digest, since ids may be duplicated or null."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_digest()).alias(
        "document"
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the ``document`` key and nest the input columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def build_key_table(documents: DataFrame) -> DataFrame:
    """Return the distinct ``document`` keys, for filtering texts with a semi or anti join.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid shuffling the texts. Beyond that the
    join shuffles.
    """
    keys = materialize(documents.select("document").distinct())
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
    counted: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting the hottest keys by ``salt_col``.

    Hot keys are found by counting rows in ``df``, unless ``counted`` names a column of
    ``lookup_df`` with precomputed counts. ``lookup_df`` is materialized first, which lets adaptive
    query execution handle milder skew as well.
    """
    lookup_df = materialize(lookup_df)
    hot_keys = skew.Shards(
        lookup_df if counted else df, keys, skew.THIN_SHARD_ROWS, counted
    )
    return hot_keys.join(df, lookup_df, salt_col, how)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` and materialize the result so the ids survive executor loss."""
    return materialize(df.withColumn("row_id", F.monotonically_increasing_id()))
