"""Byte-level BPE from a rank file, implemented as DuckDB queries inside each Spark task.

Each task pre-tokenizes its texts into words and creates one row per byte of each distinct word. A
recursive query joins those rows to the merge table and merges each word's leftmost lowest-rank pair
until no mergeable pair remains. Decoding joins ids to the vocabulary and concatenates their bytes.

The database is in-memory, single-threaded and scoped to the task, and each query processes a
bounded number of rows. Nothing is shuffled or spilled, and a failed task can simply be retried.
"""

import base64
import os
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from riskframe.llm import pieces
from riskframe.llm.batches import (
    binary_array,
    byte_view,
    list_array,
    sizes_to_offsets,
    chunk_ranges,
    text_sizes,
)
from riskframe.llm.frames import sanitize_text
from riskframe.operators.arrays import row_arrays, row_lengths

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex: English contractions, runs of letters, digits or symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each merge takes one iteration, so the cost is quadratic in word length. Words above this
# threshold are encoded in overlapping windows, which gives the same result.
LONG_WORD_BYTES = 256
WINDOW_BYTES = 96
WINDOW_STRIDE = 64

_ROWS_PER_QUERY = 1 << 18
_IDS_PER_BLOCK = 1 << 22
_SLICES_PER_BLOCK = 8
_LONGEST_RUN = 1 << 12
_ID_BYTES = np.dtype(np.int32).itemsize
_NO_TOKEN = -1

# Two tokens can merge if their concatenated bytes form a token, whose id is also the merge rank.
CREATE_TABLES = """
CREATE TABLE vocabulary AS SELECT token, bytes, hex(bytes) AS spelling FROM ranks;
CREATE TABLE merges AS
SELECT head.token, tail.token AS next_token, whole.token AS rank
FROM (SELECT *, unnest(range(1, octet_length(bytes))) AS cut FROM vocabulary) whole
JOIN vocabulary head ON head.bytes = whole.bytes[:cut]
JOIN vocabulary tail ON tail.bytes = whole.bytes[cut + 1:]
"""

# Each row holds a token, its byte range [start, stop) in the word, and the next token. Merging a
# pair drops its first row, extends its second, and updates next_token on the preceding row.
MERGE_WORDS = """
WITH RECURSIVE tokens(word, start, stop, token, next_token, is_final) AS (
    SELECT word, place, place + 1, token, next_token, false FROM positions
    UNION ALL (
        WITH pairs AS (
            SELECT word, start, stop, rank, (rank::BIGINT << 32) + start AS precedence
            FROM tokens JOIN merges USING (token, next_token)
        ), chosen AS (
            SELECT word, min(rank) AS merged, arg_min(start, precedence) AS first,
                   arg_min(stop, precedence) AS second
            FROM pairs GROUP BY word
        )
        SELECT word, if(start = second, first, start), stop, if(start = second, merged, token),
               if(stop = first, merged, next_token), merged IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT is_final AND start IS DISTINCT FROM first
    )
)
SELECT word, token FROM tokens WHERE is_final ORDER BY word, start
"""

# A token may not be valid UTF-8, so bytes are aggregated as hex strings.
SPELL_WORDS = """
SELECT unhex(coalesce(string_agg(spelling, '' ORDER BY place), '')) AS bytes
FROM positions LEFT JOIN vocabulary USING (token) GROUP BY word ORDER BY word
"""


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column, replacing any existing one.

    The ids match ``tiktoken`` with ``SPLIT_PATTERN`` and no special tokens, regardless of text or
    word length. Null or empty text yields an empty array. All rows, including duplicates, and all
    other columns are preserved. Empty input returns an empty DataFrame.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with Codec(ranks.value) as codec:
            yield from codec.encode(batches)

    return docs.withColumn("ids", encode(sanitize_text()))


def decode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any existing one.

    Null and unknown ids are skipped, and a null array yields empty bytes. All rows are preserved.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with Codec(ranks.value) as codec:
            for ids in batches:
                for start, stop in chunk_ranges(row_lengths(ids), _IDS_PER_BLOCK):
                    yield codec.decode(ids[start:stop])

    ids = F.coalesce(F.col("ids").try_cast("array<int>"), F.array())
    return docs.withColumn("decoded", decode(ids))


def round_trip(spark: SparkSession, ranks_path: str | None = None) -> Column:
    """Encode and decode ``text`` in a single UDF, returning a struct of ``ids`` and ``decoded``."""
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("ids array<int>, decoded binary")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with Codec(ranks.value) as codec:
            for ids in map(
                pa.concat_arrays, batched(codec.encode(batches), _SLICES_PER_BLOCK)
            ):
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["ids", "decoded"]
                )

    return encode_and_decode(sanitize_text())


def read_ranks(path: str | None = None) -> pa.Table:
    """Read ``token`` ids and their ``bytes`` from a rank file, by default in ``$TOKENIZER_DIR``.

    Each line holds a Base64-encoded token and its rank. Raises ``ValueError`` if the file is too
    large to broadcast, is missing any single-byte token, or has duplicate tokens or ranks.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    if file.stat().st_size > pieces.MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is larger than {pieces.MAX_TOKENIZER_BYTES} bytes")
    lines = [line.split() for line in file.read_bytes().splitlines() if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if len(set(ranks.values())) < len(lines) or any(
        bytes([b]) not in ranks for b in range(256)
    ):
        raise ValueError(
            f"{file} must give every byte, and every token once, a rank of its own"
        )
    return pa.table(
        {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )


class Codec:
    """Per-task DuckDB BPE codec, with vocabulary and merge tables built from :func:`read_ranks`."""

    def __init__(self, ranks: pa.Table):
        self._ranks = ranks
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.register("ranks", ranks).execute(CREATE_TABLES)
        # This engine matches the same Unicode letters as tiktoken; `regex` also matches newer ones.
        pre_tokenizer = pre_tokenizers.Split(
            Regex(SPLIT_PATTERN), "removed", invert=True
        )
        self._split = pre_tokenizer.pre_tokenize_str

        tokens = ranks["token"].to_numpy()
        sizes = text_sizes(ranks["bytes"])
        self._size = dict(zip(tokens.tolist(), sizes.tolist()))
        self._byte_tokens = self._whole_tokens(
            pa.array(bytes([b]) for b in range(256))
        ).to_numpy()
        is_word_start = pc.match_substring_regex(
            ranks["bytes"], "^[[:space:][:punct:]]"
        )
        self._word_openers = tokens[is_word_start.to_numpy()]

    def __enter__(self) -> "Codec":
        return self

    def __exit__(self, *_) -> None:
        self._database.close()

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Encode batches of non-null texts into token ids, preserving order."""
        return pieces.encode_by_pieces(batches, self._encode_pieces, added=())

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode non-null id lists to bytes. Each distinct word-like segment is decoded once."""
        tokens = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        list_offsets = sizes_to_offsets(row_lengths(ids))
        is_boundary = np.append(np.isin(tokens, self._word_openers), True)
        is_boundary[list_offsets] = is_boundary[::_LONGEST_RUN] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(
            tokens.view(np.uint8), boundaries * _ID_BYTES
        ).dictionary_encode()

        packed, starts = byte_view(words.dictionary)
        decoded = self._query(SPELL_WORDS, packed.view(np.int32), starts // _ID_BYTES)[
            "bytes"
        ]
        data, offsets = byte_view(decoded.combine_chunks().take(words.indices))
        return binary_array(data, offsets[np.searchsorted(boundaries, list_offsets)])

    def _encode_pieces(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        matches = [
            [word for word, _ in self._split(text)] for text in texts.to_pylist()
        ]
        word_lists = pa.array(matches, pa.list_(pa.binary()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), ids.offsets.take(word_lists.offsets).to_numpy()

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode words. An in-vocabulary word maps to its token even if no merges produce it."""
        vocab_ids = self._whole_tokens(words)
        in_vocab = vocab_ids.is_valid().to_numpy()
        is_short = text_sizes(words) <= LONG_WORD_BYTES
        categories = np.select([in_vocab, is_short], [0, 1], 2)
        ids_by_category = [
            list_array(vocab_ids.drop_null().to_numpy(), np.arange(in_vocab.sum() + 1)),
            self._merge(words.filter(categories == 1)),
            self._merge_long(words.filter(categories == 2).to_pylist()),
        ]
        return pa.concat_arrays(ids_by_category).take(
            categories.argsort(kind="stable").argsort()
        )

    def _whole_tokens(self, words: pa.BinaryArray) -> pa.ChunkedArray:
        return self._ranks["token"].take(pc.index_in(words, self._ranks["bytes"]))

    def _merge(self, words: pa.BinaryArray) -> pa.ListArray:
        data, byte_offsets = byte_view(words)
        merged = self._query(MERGE_WORDS, self._byte_tokens[data], byte_offsets)
        row_offsets = np.searchsorted(
            merged["word"].to_numpy(), np.arange(len(words) + 1)
        )
        return list_array(merged["token"].to_numpy(), row_offsets)

    def _merge_long(self, words: list[bytes]) -> pa.ListArray:
        windows = list(
            {word[start:stop] for word in words for start, stop in _iter_windows(word)}
        )
        cache = (
            dict(zip(windows, row_arrays(self._merge(pa.array(windows)))))
            if words
            else {}
        )
        return pa.array(
            [self._splice(word, cache) for word in words], pa.list_(pa.int32())
        )

    def _splice(self, word: bytes, cache: dict[bytes, np.ndarray]) -> np.ndarray:
        """Splice a word's overlapping window encodings where they share a token at the same offset.

        This is exact: a token sequence is the BPE encoding of its bytes if and only if every
        adjacent pair is. A window with no shared token is re-encoded from progressively earlier
        token boundaries.
        """
        offsets, tokens = array("q"), array("i")
        for start, stop in _iter_windows(word):
            lookback = 1
            while True:
                if (window := word[start:stop]) not in cache:
                    (cache[window],) = row_arrays(self._merge(pa.array([window])))
                ids = cache[window].tolist()
                window_tokens = list(
                    zip(accumulate(map(self._size.get, ids), initial=start), ids)
                )
                overlap = bisect_left(offsets, start)
                shared = set(window_tokens).intersection(
                    zip(offsets[overlap:], tokens[overlap:])
                )
                if shared or start == 0:
                    break
                lookback *= 2
                start = offsets[max(len(offsets) - lookback, 0)]
            anchor = min(shared, default=window_tokens[0])
            dst_idx, src_idx = bisect_left(offsets, anchor[0]), window_tokens.index(
                anchor
            )
            offsets[dst_idx:] = array(
                "q", (offset for offset, _ in window_tokens[src_idx:])
            )
            tokens[dst_idx:] = array("i", ids[src_idx:])
        return np.array(tokens, np.int32)

    def _query(self, sql: str, tokens: np.ndarray, offsets: np.ndarray) -> pa.Table:
        """Run ``sql`` in batches over ``positions``, built from flat tokens and word offsets."""
        sizes, results = np.diff(offsets), []
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = _NO_TOKEN
        for start, stop in list(chunk_ranges(sizes, _ROWS_PER_QUERY)) or [(0, 0)]:
            word_ids = np.arange(start, stop, dtype=np.int32).repeat(sizes[start:stop])
            row_indices = np.arange(offsets[start], offsets[stop])
            positions = {
                "word": word_ids,
                "place": (row_indices - offsets[word_ids]).astype(np.int32),
                "token": tokens[row_indices],
                "next_token": next_tokens[row_indices],
            }
            self._database.register("positions", pa.table(positions))
            results.append(self._database.sql(sql).to_arrow_table())
        return pa.concat_tables(results)


def _iter_windows(word: bytes) -> Iterator[tuple[int, int]]:
    start_limit = max(len(word) - WINDOW_BYTES, 0) + WINDOW_STRIDE
    return (
        (start, start + WINDOW_BYTES) for start in range(0, start_limit, WINDOW_STRIDE)
    )
