"""Quality rules: remove each host's boilerplate lines and reject documents that lose too much text.

Each text is scanned once to compute a few metrics and one hash per line. All aggregation runs on
those and yields the line numbers to remove, so evaluation never shuffles the text itself.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from riskframe.llm.batches import release_memory, split_words, rebatch_texts
from riskframe.llm.frames import document_key, salted_join, sanitize_text, with_row_ids
from riskframe.session import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 3

_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_NORMALIZATION_TABLE = bytes.maketrans(b"123456789\t\v\f\r", b"000000000    ")
_MULTI_SPACE_PATTERN = re.compile(b"  +")
_BLOCK_BYTES = 1 << 19
_PROFILE_TYPE = pa.struct(
    {
        **dict.fromkeys(METRIC_COLUMNS, pa.int64()),
        "line_hashes": pa.list_(pa.int64()),
        "line_words": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality, per-host line frequency, and text left after line removal.

    A line may occur in up to ``line_share`` of its host's documents. That limit is clamped between
    ``lowest_line_limit`` and ``highest_line_limit`` documents, so that coincidental duplicates on a
    small host are kept and boilerplate on a very large host is still removed.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_share: float = 0.002
    lowest_line_limit: int = 5
    highest_line_limit: int = 1_000
    min_remaining_percent: int = 50


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules, returning one result per row of ``docs``.

    Returns ``doc_id``, the ``METRIC_COLUMNS`` for the full text, ``base_failed`` (too short or too
    repetitive), ``removed_lines`` (zero-based), ``remaining_words``, ``depleted`` (too few words
    remain after line removal) and ``kept`` (passed both checks).

    Lines are compared after lowercasing, replacing digits with 0 and collapsing whitespace; blank
    lines are never removed. Identical texts count once per host, so exact duplicates do not inflate
    line frequencies, and each host is counted independently. Null text is treated as empty, long
    texts are not truncated, and rows with a null host are grouped as one host. Other columns are
    ignored, and empty input gives an empty result.
    """
    results = _verdicts(docs, host, rules).drop("host")
    return results.select("document.doc_id", *results.drop("document").columns)


def clean_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, with boilerplate lines removed.

    Duplicate rows are preserved.
    """
    passed = (
        _verdicts(docs, host, rules)
        .where("kept")
        .select("document", "host", "removed_lines")
    )
    rows = docs.select(*_key_columns(host), F.struct("*").alias("row"))
    rows = rows.join(materialize(passed.distinct()), ["document", "host"])
    lines = F.col("lines")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
    )
    cleaned = F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")
    text = F.when(F.size("removed_lines") > 0, cleaned).otherwise(F.col("row.text"))
    # Use a generator to evaluate the expression once; the optimiser might inline a plain column.
    with_lines = rows.withColumn("lines", F.explode(F.array(F.split("row.text", "\n"))))
    return with_lines.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _key_columns(host: Column | str) -> list[Column]:
    return [document_key(), F.xxhash64(host).alias("host")]


def _verdicts(docs: DataFrame, host: Column | str, rules: QualityRules) -> DataFrame:
    profile = F.arrow_udf(_profile_batches, from_arrow_type(_PROFILE_TYPE))(
        sanitize_text()
    ).alias("profile")
    profiles = docs.select(*_key_columns(host), profile)
    profiles = with_row_ids(
        profiles.select("document", "document.digest", "host", "profile.*")
    )
    texts = materialize(profiles.select("host", "digest", "line_hashes").distinct())

    lines = texts.select(
        "host", "digest", F.posexplode("line_hashes").alias("number", "line")
    )
    lines = lines.where("line IS NOT NULL")
    removed = salted_join(
        lines, _find_frequent_lines(texts, rules), ["host", "line"], "digest"
    )
    line_numbers = F.sort_array(F.collect_list("number")).alias("removed")
    removed = removed.groupBy("host", "digest").agg(line_numbers)

    n_words = F.col("n_words")
    n_remaining = F.col("remaining_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    n_removed = F.aggregate(
        "removed_lines", F.lit(0), lambda acc, i: acc + F.col("line_words")[i]
    )
    return (
        salted_join(
            profiles.drop("line_hashes"), removed, ["host", "digest"], "row_id", "left"
        )
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn("removed_lines", F.coalesce("removed", F.array()))
        .withColumn("remaining_words", n_words - n_removed)
        .withColumn(
            "depleted", 100 * n_remaining < rules.min_remaining_percent * n_words
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
        .drop("digest", "line_words", "row_id", "removed")
    )


def _find_frequent_lines(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the (``host``, ``line``) pairs whose document frequency exceeds the host's limit."""
    lines = texts.select(
        "host", F.explode(F.array_distinct("line_hashes")).alias("line")
    )
    counts = lines.where("line IS NOT NULL").groupBy("host", "line").count()
    repeated = materialize(counts.where(F.col("count") > rules.lowest_line_limit))
    limit = F.least(F.count("*") * rules.line_share, F.lit(rules.highest_line_limit))
    joined = salted_join(
        repeated, texts.groupBy("host").agg(limit.alias("most")), ["host"], "line"
    )
    return joined.where("count > most").select("host", "line")


def _profile_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in rebatch_texts(batches, _BLOCK_BYTES):
        repeat_counts = _count_repeated_words(texts).tolist()
        yield pa.array(
            list(map(_profile_text, texts.to_pylist(), repeat_counts)), _PROFILE_TYPE
        )


def _profile_text(text: str, n_repeat_words: int) -> dict:
    data = text.encode()
    nonblank_lines = [line for line in data.split(b"\n") if line.strip()]
    normalized = text.lower().encode().translate(_NORMALIZATION_TABLE)
    lines = [
        line.strip() for line in _MULTI_SPACE_PATTERN.sub(b" ", normalized).split(b"\n")
    ]
    line_word_counts = [line.count(b" ") + bool(line) for line in lines]
    return {
        "n_words": sum(line_word_counts),
        "word_chars": len(text) - (len(data) - len(data.translate(None, _WHITESPACE))),
        "n_symbols": len(data) - len(data.translate(None, _SYMBOLS)),
        "n_dup_lines": len(nonblank_lines) - len(set(nonblank_lines)),
        "n_repeat_words": n_repeat_words,
        "line_hashes": [_signed_hash(line) if line else None for line in lines],
        "line_words": line_word_counts,
    }


def _signed_hash(line: bytes) -> int:
    return xxhash.xxh3_64_intdigest(line) - (1 << 63)


def _count_repeated_words(texts: pa.Array) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text, including first occurrences."""
    vocabulary, word_ids, n_words = split_words(texts)
    release_memory()
    text_ids = np.arange(len(texts), dtype=np.int32).repeat(n_words)
    n_windows = max(len(word_ids) - REPEAT_WINDOW + 1, 0)
    # Pack each window's text and word ids into one integer key, re-indexing before it overflows.
    keys = text_ids[:n_windows].astype(np.int64)
    for offset in range(REPEAT_WINDOW):
        if (int(keys.max(initial=0)) + 1) * len(vocabulary) >> 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= len(vocabulary)
        keys += word_ids[offset : offset + n_windows]
    cross_text_windows = np.flatnonzero(
        text_ids[:n_windows] != text_ids[REPEAT_WINDOW - 1 :]
    )
    keys[cross_text_windows] = -1 - cross_text_windows
    order = keys.argsort()
    keys = keys[order]
    duplicate_indices = np.flatnonzero(keys[1:] == keys[:-1])
    is_repeated = np.zeros(n_windows, bool)
    is_repeated[order[duplicate_indices]] = is_repeated[
        order[duplicate_indices + 1]
    ] = True
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[offset : offset + n_windows] |= is_repeated
    return np.bincount(text_ids[is_covered], minlength=len(texts))
