"""Read and parse WARC files (ISO 28500) into DataFrames, and canonicalise captured URLs."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskframe.llm.frames import sanitize_text
from riskframe.llm.warc_files import iter_records
from riskframe.session import get_parallelism
from riskframe.sources.files import resolve_arrow_filesystem

# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAMETER_PATTERN = "(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

# Percent-encoded unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = "(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"

_BLANK_LINE = "\r\n\r\n"
_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = pa.schema(
    {"file": pa.string(), "record": pa.binary(), "damage": pa.string()}
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read every raw ``record`` from the ``.warc`` and ``.warc.gz`` files under ``path``.

    Files are distributed across tasks and streamed, so they can be any size. Each row includes its
    source ``file``. Corrupt records are also returned, with the error from
    ``warc_files.iter_records`` in ``damage``, and reading resumes at the next record.
    """
    reader = spark.read.format("binaryFile")
    files = reader.load(
        path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    repartitioned = files.select("path").repartition(get_parallelism(spark), "path")
    return repartitioned.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into its WARC fields and its HTTP response, if present.

    Returns ``record_id``, ``record_type``, ``url``, ``captured_at``, ``profile``, ``truncated``,
    ``status``, ``headers`` and ``payload``. Header names are lowercased, and repeated headers are
    joined with commas. Bare LF line endings are accepted in HTTP, since some servers send them.
    The payload ends at the record's declared length. A record that is shorter than declared, or
    has ``damage`` set, is marked ``truncated``. Missing or unparseable fields are null, so a null
    record produces a row of nulls.
    """
    # Use only byte-based offsets, since the payload may be binary.
    record = F.col("record").cast("binary")
    warc_header = F.substring_index(record.cast("string"), _BLANK_LINE, 1)
    block = F.substr(record, F.octet_length(warc_header) + len(_BLANK_LINE) + 1)
    read_error = (F.col("damage") if "damage" in records.columns else F.lit(None)).cast(
        "string"
    )
    parts = records.select(F.make_valid_utf8(warc_header), block, read_error)
    parts = parts.toDF("warc", "block", "damage")

    http_header = F.col("block")
    for blank_line in ("\n\r\n", "\n\n"):
        prefix = F.substring_index(http_header.cast("string"), blank_line, 1)
        http_header = F.substr(
            http_header, F.lit(1), F.octet_length(prefix) + len(blank_line)
        )
    header_struct = F.struct(
        "warc",
        F.make_valid_utf8(http_header.cast("string")).alias("http"),
        F.octet_length(http_header).alias("head_bytes"),
        F.octet_length("block").alias("block_bytes"),
    )
    # The generator blocks predicate pushdown, which would re-split the record for each field.
    parts = parts.select("block", "damage", F.inline(F.array(header_struct)))

    def get_field(name: str) -> Column:
        return F.nullif(
            F.trim(F.regexp_extract("warc", f"(?i)\n{name}:([^\r\n]*)", 1)), F.lit("")
        )

    is_http = F.col("http").startswith("HTTP/")
    actual_bytes = F.col("block_bytes")
    declared_bytes = F.regexp_extract(
        "warc", r"(?i)\nContent-Length:[ \t]*(\d+)", 1
    ).try_cast("long")
    payload_bytes = (F.least(declared_bytes, actual_bytes) - F.col("head_bytes")).cast(
        "int"
    )
    payload = F.substr("block", F.col("head_bytes") + 1, payload_bytes)
    truncation_reason = F.when(actual_bytes < declared_bytes, "unspecified")
    return parts.select(
        get_field("WARC-Record-ID").alias("record_id"),
        F.lower(get_field("WARC-Type")).alias("record_type"),
        F.btrim(get_field("WARC-Target-URI"), F.lit("<>")).alias("url"),
        get_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        F.btrim(get_field("WARC-Profile"), F.lit("<>")).alias("profile"),
        F.coalesce(get_field("WARC-Truncated"), truncation_reason, "damage").alias(
            "truncated"
        ),
        F.regexp_extract("http", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.when(is_http, _parse_headers(F.col("http"))).alias("headers"),
        F.when(is_http, payload).alias("payload"),
    )


def with_canonical_url(df: DataFrame, url: str = "url") -> DataFrame:
    """Add a ``canonical_url`` column that maps equivalent URLs to the same value.

    As in web archive indexes, the HTTP(S) scheme, userinfo, ``www.``, default port and fragment are
    removed. The host is lowercased, an empty path becomes ``/``, tracking parameters are dropped,
    and the remaining query parameters are sorted. Percent-encoding and dot segments are normalised
    per RFC 3986, section 6.2.2. The result is null if the URL has no host.
    """
    pattern = (
        r"^\s*([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
    )
    df = df.withColumn("canonical_url", _normalize_percent_encoding(sanitize_text(url)))
    scheme, host, path, query = (
        F.regexp_extract("canonical_url", pattern, n) for n in range(1, 5)
    )
    origin_pattern = (
        r"^(?:http://(?:www\.)?(.*?)\.?(?::80)?|https://(?:www\.)?(.*?)\.?(?::443)?)$"
    )
    site = F.regexp_replace(F.lower(F.concat(scheme, host)), origin_pattern, "$1$2")
    parameters = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    canonical = F.concat_ws("?", F.concat(site, _remove_dot_segments(path)), query)
    return df.withColumn("canonical_url", F.when(host != "", canonical))


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes."""

    def normalize_escape(part: Column) -> Column:
        escape = F.left(part, F.lit(3))
        rest = F.substr(part, F.lit(4))
        character = F.unhex(F.right(escape, F.lit(2))).cast("string")
        return (
            F.when(part.rlike(_UNRESERVED_ESCAPE_PATTERN), F.concat(character, rest))
            .when(
                escape.rlike(_PERCENT_ESCAPE_PATTERN), F.concat(F.upper(escape), rest)
            )
            .otherwise(part)
        )

    parts = F.transform(
        F.split(url, f"(?={_PERCENT_ESCAPE_PATTERN})"), normalize_escape
    )
    return F.when(url.contains("%"), F.array_join(parts, "")).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments, returning ``/`` for an empty path."""

    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(1)))
        child = F.array_append(stack, segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", stack).otherwise(child)
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    resolved = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return F.when(path.contains("/."), resolved).otherwise(
        F.regexp_replace(path, r"^\z", "/")
    )


def _parse_headers(raw_headers: Column) -> Column:
    def merge_header(headers: Column, line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t"))
        entry = F.create_map(F.lower(name), value)
        return F.map_zip_with(
            headers, entry, lambda _, old, new: F.concat_ws(", ", old, new)
        )

    unfolded = F.regexp_replace(raw_headers, r"\r?\n[ \t]+", " ")
    lines = F.regexp_extract_all(unfolded, F.lit(r"\n([^\s:]+:[^\r\n]*)"), 1)
    return F.aggregate(lines, F.create_map().cast("map<string, string>"), merge_header)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for url in (url for batch in batches for url in batch["path"].to_pylist()):
        fs, path = resolve_arrow_filesystem(url)
        with fs.open_input_stream(path, compression=None) as stream:
            for record, read_error in iter_records(stream, url.endswith(".gz")):
                rows.append({"file": url, "record": record, "damage": read_error})
                n_bytes += len(url) + len(record or b"")
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
