"""Resolve a crawl's "not modified" revisit records to their original responses.

A crawler stores no payload for an HTTP 304, so the content must be looked up in an earlier record
with an as-of join on canonical URL. The join range-partitions narrow rows by URL and time and seeds
each partition with the last preceding response, which spreads a hot URL across many tasks. Once the
cache validators match, a Bloom filter of the matched responses prunes a second scan so that only
the required payloads are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm import bloom
from riskframe.llm.frames import with_row_ids
from riskframe.llm.warc import with_canonical_url
from riskframe.operators import skew
from riskframe.operators.ids import range_partition_rows
from riskframe.session import materialize

# Headers that a 304 may update (RFC 9110, section 15.4.5). Headers describing the stored payload,
# such as its length, type and encoding, are left unchanged.
PERMITTED_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in the output of ``warc.parse_records``.

    A revisit's original is the latest strictly earlier, non-truncated 200 response for the same
    canonical URL, with ties broken by the greatest record id. ``outcome`` is ``resolved`` if their
    cache validators match, and otherwise gives the failure reason: ``no_url_or_date``,
    ``no_earlier_response``, ``etag_differs``, ``last_modified_differs`` or
    ``no_common_validator``.

    The output has the revisit's ``record_id``, ``url``, ``canonical_url``, ``captured_at`` and
    ``outcome``, plus ``original_id`` and ``original_captured_at`` if an original exists. Resolved
    revisits also get the merged ``headers`` and the original's full ``payload``, whatever its size.
    Duplicate revisits are preserved, duplicate responses are deduplicated, null ids are allowed,
    and other columns are ignored. Empty input returns an empty DataFrame.
    """
    is_original = F.expr(
        "record_type = 'response' AND status = 200 AND truncated IS NULL"
    )
    is_revisit = (F.col("record_type") == "revisit") & F.coalesce(
        F.col("profile").endswith(NOT_MODIFIED_PROFILE), F.col("status") == 304
    )
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    captures = records.filter(is_original | is_revisit).select(
        "record_id",
        "url",
        "captured_at",
        "headers",
        digest,
        is_original.alias("is_original"),
    )
    paired = _with_latest_response(with_row_ids(with_canonical_url(captures)))
    revisits = materialize(paired.withColumn("outcome", _revalidation_outcome()))
    metadata_cols = [
        *("record_id", "url", "canonical_url", "captured_at", "outcome"),
        F.col("original.record_id").alias("original_id"),
        F.col("original.captured_at").alias("original_captured_at"),
    ]

    resolved = revisits.filter("outcome = 'resolved'").select(
        *metadata_cols,
        _merge_headers(permitted_headers).alias("headers"),
        "original.digest",
        "row_id"
    )
    matched_keys = resolved.select(
        F.xxhash64("original_id", "original_captured_at").alias("capture")
    )
    capture_key = F.xxhash64("record_id", "captured_at").alias("capture")
    originals = records.filter(is_original).select(capture_key, "payload")
    candidates = bloom.might_match(
        originals, matched_keys, "capture", matched_keys.count()
    )
    # Each task deduplicates its payloads before the shuffle, so no digest becomes a hot key.
    row_num = F.row_number().over(Window.partitionBy("digest").orderBy("digest"))
    payloads = candidates.select(digest, "payload").withColumn("copy", row_num)
    payloads = payloads.filter("copy = 1").drop("copy")
    joined = skew.salted_join(resolved, payloads, ["digest"], "row_id", "left").drop(
        "digest", "row_id"
    )
    unresolved = revisits.filter("outcome != 'resolved'").select(*metadata_cols)
    return joined.unionByName(unresolved, allowMissingColumns=True)


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """Return each revisit with its latest earlier response as an ``original`` struct, or null."""
    # On timestamp ties revisits sort before responses, so they match only strictly earlier ones.
    sort_cols = [
        "canonical_url",
        "captured_at",
        "is_original",
        "record_id",
        "digest",
        "row_id",
    ]
    has_join_keys = (
        F.col("canonical_url").isNotNull() & F.col("captured_at").isNotNull()
    )
    partitioned = range_partition_rows(
        captures.filter(has_join_keys | ~F.col("is_original")), sort_cols
    )
    original = F.struct("record_id", "captured_at", "headers", "digest")
    partitioned = partitioned.withColumn(
        "original", F.when(F.col("is_original"), original)
    )

    # Seed each partition with the last preceding response. The global window only processes one
    # row per partition.
    response_serial = F.when(F.col("is_original"), F.col("serial"))
    last_response = F.max_by(
        F.struct("canonical_url", "original"), response_serial
    ).alias("last")
    preceding_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows = (
        partitioned.groupBy("slice")
        .agg(last_response)
        .select(
            "slice",
            F.last("last", ignorenulls=True).over(preceding_window).alias("last"),
        )
        .select(
            "slice",
            "last.*",
            F.lit(-1).alias("serial"),
            F.lit(True).alias("is_original"),
        )
    )

    url_window = Window.partitionBy("slice", "canonical_url").orderBy("serial")
    latest_original = F.last("original", ignorenulls=True).over(url_window)
    seeded = partitioned.unionByName(seed_rows, allowMissingColumns=True)
    return seeded.withColumn("original", latest_original).filter("NOT is_original")


def _revalidation_outcome() -> Column:
    """Return the outcome of matching a 304 to the stored response (RFC 9111, section 4.3.4)."""
    new_etag, old_etag = (
        F.col(name)["etag"] for name in ("headers", "original.headers")
    )
    new_date, old_date = (
        F.col(name)["last-modified"] for name in ("headers", "original.headers")
    )
    # A weak ETag also matches the strong ETag of the same value; a strong ETag matches only itself.
    etag_matches = (new_etag == old_etag) | (
        new_etag == F.concat(F.lit("W/"), old_etag)
    )
    return (
        F.when(F.isnull("canonical_url") | F.isnull("captured_at"), "no_url_or_date")
        .when(F.isnull("original"), "no_earlier_response")
        .when(etag_matches, "resolved")
        .when(~etag_matches, "etag_differs")
        .when(new_date == old_date, "resolved")
        .when(new_date != old_date, "last_modified_differs")
        .when(F.coalesce(new_etag, old_etag, new_date, old_date).isNull(), "resolved")
        .otherwise("no_common_validator")
    )


def _merge_headers(permitted_headers: Sequence[str]) -> Column:
    empty_map = F.create_map().cast("map<string, string>")
    names = [name.lower() for name in permitted_headers]
    updates = F.map_filter(
        F.coalesce("headers", empty_map), lambda name, _: name.isin(names)
    )
    stored = F.coalesce("original.headers", empty_map)
    return F.map_zip_with(stored, updates, lambda _, old, new: F.coalesce(new, old))
