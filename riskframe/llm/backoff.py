"""Stupid-backoff scores (Brants et al., 2007), computed by joining n-grams to count tables.

A word's score is the count of its n-gram divided by the count of that n-gram's context. An unseen
n-gram backs off to the next shorter one, with a penalty factor of ``ALPHA``.

1. Documents are grouped into blocks, and each block is exploded into its n-grams of every order.
2. The n-grams are hash-partitioned. Each partition is aggregated into its share of the count table
   and joined locally to the query n-grams, so no task ever holds the whole model.
3. The joined counts are shuffled back to their blocks, where word scores are summed per document.

A corpus has several n-grams per word, so one row per n-gram would shuffle many times the corpus
size. Each block therefore deduplicates its n-grams, which also avoids hot keys, and packs them into
one row per partition. The counts are returned in the same order, without their keys.
"""

import math
import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import varints
from riskframe.llm.batches import (
    hash_words,
    sizes_to_offsets,
    release_memory,
    chunk_ranges,
    split_words,
    text_sizes,
)
from riskframe.llm.frames import sanitize_text
from riskframe.operators.arrays import first_value
from riskframe.session import get_parallelism
from riskframe.sources.buckets import materialize_bucketed

ORDER = 3
ALPHA = 0.4

# Target bytes of text per block and corpus words per count table partition. Together they bound
# the memory used by a task.
BLOCK_BYTES = 16 << 20
PARTITION_WORDS = 1 << 20

# Width of the hash key that identifies an n-gram. Even with 10^13 distinct n-grams, only one in
# 100,000 has a hash collision.
KEY_BITS = 60

_BLOCK = "doc_ids array<long>, lengths array<long>, n_words long, vocabulary binary, words binary"
_NGRAMS = "n int, part int, block long, keys binary, counts binary"
_ANSWERS = "n int, part int, block long, counts binary"
_SETTINGS = "order int, n_partitions int, n_words long"
_SCORES = "doc_id long, n_words long, log10_score double, matches array<long>"


class NgramCounts(NamedTuple):
    """An n-gram model with one row of packed ``keys`` and ``counts`` per order and partition."""

    table: DataFrame
    order: int
    n_partitions: int
    n_words: int


def count_ngrams(docs: DataFrame, order: int = ORDER) -> NgramCounts:
    """Count all n-grams of up to ``order`` words. Use :func:`save_counts` to reuse the result.

    Text is split on ASCII whitespace, and each word is stripped of leading and trailing ASCII
    punctuation and ASCII-lowercased. N-grams never span rows, and duplicate rows are all counted.
    """
    blocks, n_words = _materialize_blocks(docs)
    n_partitions = _estimate_partition_count(docs, n_words)
    ngrams = _explode_ngrams(blocks, order, n_partitions)
    table = _group_by_partition(ngrams).applyInArrow(_count_partition, _NGRAMS)
    return NgramCounts(table, order, n_partitions, n_words)


def save_counts(counts: NgramCounts, path: str) -> NgramCounts:
    """Write a model to a new directory and return the reloaded model.

    The settings are written last, so a partially written model cannot be loaded.
    """
    spark = counts.table.sparkSession
    settings = (counts.order, counts.n_partitions, counts.n_words)
    counts.table.write.parquet(f"{path}/table")
    spark.createDataFrame([settings], _SETTINGS).coalesce(1).write.parquet(
        f"{path}/settings"
    )
    return load_counts(spark, path)


def load_counts(spark: SparkSession, path: str) -> NgramCounts:
    """Load a model written by :func:`save_counts`."""
    settings = spark.read.parquet(f"{path}/settings").first()
    return NgramCounts(spark.read.schema(_NGRAMS).parquet(f"{path}/table"), *settings)


def unpack_ngram_counts(counts: NgramCounts) -> DataFrame:
    """Return one row of ``n``, ``part``, ``key`` and ``count`` per distinct n-gram, for SQL use."""
    return counts.table.mapInArrow(
        _unpack_count_batches, "n int, part int, key long, count long"
    )


def score_documents(
    docs: DataFrame, counts: NgramCounts, alpha: float = ALPHA
) -> DataFrame:
    """Score every row of ``docs`` against the n-gram counts of another corpus.

    Returns ``doc_id``, ``n_words``, ``log10_score`` (summed over words), the derived ``perplexity``
    and ``matches``, the number of words by longest matching order (none, unigram, bigram, ...).

    The first words of a text use the available context without a backoff penalty. An
    out-of-vocabulary word gets a pseudocount of ``alpha``. A text that is null or has no words
    scores 0 with null perplexity, and long texts are not truncated. Null and duplicate ids are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    blocks, n_words = _materialize_blocks(docs)
    # Split the model's partitions further when the input is larger than the training corpus.
    n_partitions = max(counts.n_partitions, _estimate_partition_count(docs, n_words))
    table = counts.table.mapInArrow(
        partial(_repartition_count_batches, n_partitions), _NGRAMS
    )
    queries = _explode_ngrams(blocks, counts.order, n_partitions).withColumn(
        "counts", F.lit(None)
    )
    score_fn = partial(_score_block, counts.order, alpha, counts.n_words, False)
    return _join_counts_and_score(blocks, table.unionByName(queries), score_fn)


def score_corpus(
    docs: DataFrame, order: int = ORDER, alpha: float = ALPHA
) -> DataFrame:
    """Score every row like :func:`score_documents`, using leave-one-out counts from ``docs``.

    A document's own counts are excluded because all of its n-grams would otherwise match. Its
    duplicates in other rows still count, so duplicated documents score high.
    """
    blocks, n_words = _materialize_blocks(docs)
    ngrams = _explode_ngrams(blocks, order, _estimate_partition_count(docs, n_words))
    return _join_counts_and_score(
        blocks, ngrams, partial(_score_block, order, alpha, n_words, True)
    )


def _estimate_partition_count(docs: DataFrame, n_words: int) -> int:
    return max(math.ceil(n_words / PARTITION_WORDS), get_parallelism(docs.sparkSession))


def _materialize_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return dictionary-encoded blocks, bucketed to avoid a later shuffle, and the word count."""
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    blocks = materialize_bucketed(
        texts.mapInArrow(partial(_build_blocks, BLOCK_BYTES), _BLOCK), "block"
    )
    return blocks, blocks.agg(F.zeroifnull(F.sum("n_words"))).first()[0]


def _explode_ngrams(blocks: DataFrame, order: int, n_partitions: int) -> DataFrame:
    if order < 1:
        raise ValueError("the order is at least 1")
    return blocks.mapInArrow(
        partial(_explode_ngram_batches, order, n_partitions), _NGRAMS
    )


def _group_by_partition(ngrams: DataFrame) -> GroupedData:
    """Group n-grams by partition and order."""
    # Partitions are equally sized, so round-robin assignment balances tasks better than hashing.
    repartitioned = ngrams.repartitionById(get_parallelism(ngrams.sparkSession), "part")
    return repartitioned.groupBy("part", "n")


def _join_counts_and_score(
    blocks: DataFrame, ngrams: DataFrame, score_fn: partial
) -> DataFrame:
    """Look up the n-gram counts for each block and score its documents.

    Rows of ``ngrams`` with non-null ``counts`` form the count table, and rows with a non-null
    ``block`` are queries against it. A row can be both.
    """
    lookups = _group_by_partition(ngrams).applyInArrow(_join_partition, _ANSWERS)
    cogrouped = blocks.groupBy("block").cogroup(lookups.groupBy("block"))
    scores = cogrouped.applyInArrow(
        lambda block, counts: score_fn(block, counts), _SCORES
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )


def _build_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in _coalesce_batches(batches, block_bytes):
        for start, stop in chunk_ranges(text_sizes(docs["text"]) + 1, block_bytes):
            yield _encode_block(docs[start:stop])
            release_memory()


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    vocabulary, words, lengths = split_words(
        pc.ascii_lower(docs["text"]), trim=string.punctuation
    )
    # Give the most frequent words the smallest ids, which fit in a one-byte varint.
    by_frequency = np.argsort(-np.bincount(words), kind="stable")
    word_ids = np.argsort(by_frequency).astype(np.int32)[words]
    block = {
        "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
        "lengths": [lengths],
        "n_words": [len(words)],
        "vocabulary": [hash_words(vocabulary)[by_frequency].tobytes()],
        "words": varints.pack(word_ids, np.array([0, len(words)])),
    }
    return pa.record_batch(block)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches, since n-grams deduplicate better in larger blocks."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if 2 * sum(buffered.nbytes for buffered in buffer) >= block_bytes:
            yield pa.concat_batches(buffer) if buffer[1:] else batch
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_ngram_keys(
    block: pa.RecordBatch, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each order ``n``, a mask of the words that end an n-gram, and those n-grams' keys."""
    vocabulary = np.frombuffer(block["vocabulary"][0].as_buffer(), np.uint64)
    word_hashes = vocabulary[varints.unpack(block["words"])[0]]
    doc_offsets = sizes_to_offsets(block["lengths"][0].values.to_numpy())
    hashes = word_hashes.copy()
    is_ngram_end = np.ones(len(word_hashes), bool)
    for n in range(1, order + 1):
        yield n, is_ngram_end, hashes[is_ngram_end] >> (64 - KEY_BITS)
        is_ngram_end[doc_offsets[doc_offsets + n - 1 < len(word_hashes)] + n - 1] = (
            False
        )
        # Mix each hash bijectively with Knuth's golden-ratio multiplier, then add the next word.
        hashes ^= hashes >> 32
        hashes *= 0x9E37_79B9_7F4A_7C15
        hashes[1:] = hashes[:-1] + word_hashes[1:]


def _explode_ngram_batches(
    order: int, n_partitions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        for n, _, keys in _iter_ngram_keys(block, order):
            keys, counts = np.unique(keys, return_counts=True)
            partition_ids = _get_partition_ids(keys, n_partitions)
            yield _pack_partition_rows(
                n, first_value(block, "block"), partition_ids, keys, counts
            )


def _repartition_count_batches(
    n_partitions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        keys, counts = _unpack_entries(row)
        yield _pack_partition_rows(
            first_value(row, "n"),
            None,
            _get_partition_ids(keys, n_partitions),
            keys,
            counts,
        )


def _unpack_count_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        keys, counts = (values.astype(np.int64) for values in _unpack_entries(row))
        partition_cols = {
            name: pa.repeat(row[name][0], len(keys)) for name in ("n", "part")
        }
        yield pa.record_batch({**partition_cols, "key": keys, "count": counts})


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _unpack_entries(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the keys and counts from one row of a count table."""
    return varints.unpack_deltas(part["keys"])[0], varints.unpack(part["counts"])[0]


def _get_partition_ids(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    return (keys // ((1 << KEY_BITS) // n_partitions + 1)).astype(np.int32)


def _pack_partition_rows(
    n: int,
    block: int | None,
    partition_ids: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Pack ascending keys and their counts into one row per non-empty partition."""
    starts = np.flatnonzero(np.diff(partition_ids, prepend=np.int32(-1)))
    offsets = np.append(starts, len(keys))
    columns = {
        "n": np.full(len(starts), n, np.int32),
        "part": partition_ids[starts],
        "block": pa.repeat(pa.scalar(block, pa.int64()), len(starts)),
        "keys": varints.pack_deltas(keys, offsets),
        "counts": varints.pack(counts, offsets),
    }
    return pa.record_batch(columns)


def _aggregate_counts(
    rows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sum a partition's counts by key.

    Returns the distinct keys, their totals, each input key's index into them, and the row offsets.
    """
    keys, offsets = varints.unpack_deltas(rows["keys"].combine_chunks())
    keys, key_indices = np.unique(keys, return_inverse=True)
    has_count = rows["counts"].is_valid().to_numpy().repeat(np.diff(offsets))
    counts = varints.unpack(rows["counts"].drop_null().combine_chunks())[0]
    totals = np.zeros(len(keys), np.uint64)
    np.add.at(totals, key_indices[has_count], counts)
    return keys, totals, key_indices, offsets


def _count_partition(rows: pa.Table) -> pa.Table:
    keys, totals, _, _ = _aggregate_counts(rows)
    partition_ids = np.full(len(keys), first_value(rows, "part"), np.int32)
    return pa.table(
        _pack_partition_rows(first_value(rows, "n"), None, partition_ids, keys, totals)
    )


def _join_partition(rows: pa.Table) -> pa.Table:
    _, totals, key_indices, offsets = _aggregate_counts(rows)
    joined = rows.select(["n", "part", "block"])
    return joined.append_column(
        "counts", varints.pack(totals[key_indices], offsets)
    ).drop_null()


def _score_block(
    order: int,
    alpha: float,
    total: int,
    leave_out: bool,
    block: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    (block,) = block.to_batches()
    lengths = block["lengths"][0].values.to_numpy()
    doc_indices = np.arange(len(lengths), dtype=np.int32).repeat(lengths)
    scores = np.zeros(len(doc_indices))
    match_order = np.zeros(len(doc_indices), np.uint8)
    for n, is_ngram_end, keys in _iter_ngram_keys(block, order):
        packed = (
            answers.filter(pc.field("n") == n)
            .sort_by("part")["counts"]
            .combine_chunks()
        )
        counts = _get_adjusted_counts(
            _ranks(keys), packed, doc_indices, is_ngram_end, leave_out
        )
        if n == 1:
            context_counts = np.maximum(total - leave_out * lengths, 1.0)[doc_indices]
            scores -= np.log10(context_counts)
        # Unseen n-grams back off to the penalized lower-order score; seen n-grams overwrite it.
        seen = counts > 0
        np.add(scores, math.log10(alpha), out=scores, where=is_ngram_end)
        np.divide(
            counts,
            context_counts,
            out=context_counts,
            where=seen & (context_counts > 0),
        )
        np.log10(context_counts, out=scores, where=seen & (context_counts > 0))
        match_order[seen], context_counts[1:] = n, counts[:-1]
        del keys, counts

    matches = [
        np.bincount(doc_indices[match_order == n], minlength=len(lengths))
        for n in range(order + 1)
    ]
    columns = {
        "doc_id": block["doc_ids"][0].values,
        "n_words": lengths,
        "log10_score": np.bincount(doc_indices, scores, len(lengths)).astype(float),
        "matches": list(np.column_stack(matches)),
    }
    return pa.table(columns)


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based dense rank. Sorts ``keys`` in place to avoid a copy."""
    sort_indices = np.argsort(keys)
    ranks = np.zeros(len(keys), np.int32)
    keys.sort()
    ranks[sort_indices[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
    return ranks


def _get_adjusted_counts(
    key_indices: np.ndarray,
    packed_counts: pa.Array,
    text: np.ndarray,
    is_ngram_end: np.ndarray,
    leave_out: bool,
) -> np.ndarray:
    """Return the count of the n-gram ending at each word.

    ``text`` holds each word's document index. If ``leave_out`` is set, occurrences within the same
    document are subtracted.
    """
    totals = varints.unpack(packed_counts)[0][key_indices].view(np.int64)
    if leave_out:
        doc_ngram_ids = _ranks(key_indices.astype(np.int64) << 32 | text[is_ngram_end])
        totals -= np.bincount(doc_ngram_ids).astype(np.int32)[doc_ngram_ids]
    counts = np.zeros(len(text))
    counts[is_ngram_end] = totals
    return counts
