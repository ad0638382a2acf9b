"""Store a tokenised corpus as wavelet-matrix shards that can be read and searched in place.

Documents are range-partitioned by id, and each task writes its partition as files of bounded size.
Spark then commits a manifest of the files. Every task attempt uses unique file names and readers
only open files listed in the manifest, so partial output from a lost executor is never visible.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm import pieces, wavelet
from riskframe.llm.batches import (
    binary_array,
    list_array,
    sizes_to_offsets,
    chunk_ranges,
    text_sizes,
)
from riskframe.llm.frames import salted_join, text_digest, sanitize_text
from riskframe.operators.arrays import flatten_values, row_lengths
from riskframe.session import get_parallelism
from riskframe.sources.files import Folder, resolve_arrow_filesystem

# Roll over to a new file at the first document boundary at or after this many tokens.
SHARD_TOKENS = 1 << 24

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = (
    "file string, part int, start_in_part long, n_tokens long, n_documents long"
)
_PIECES_PER_RUN = 256
_TOKENS_PER_BATCH = 1 << 20
_LOOKUP_SPAN = 1 << 20


def write_token_shards(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Encode each full text with the ``tokenizers`` library, append ``end_id``, and write shards.

    Documents are sorted by ``doc_id`` ascending with nulls last, then by text digest. Every row is
    written, including duplicates; a null or empty text is encoded as just ``end_id``. Empty input
    produces an empty corpus. Other columns are ignored. Raises ``FileExistsError`` if ``path``
    already contains a corpus.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if end_id < 0:
        raise ValueError("ids are not negative")
    if folder.holds(_MANIFEST):
        raise FileExistsError(f"{folder.url} already holds token shards")
    folder.create()
    spec = pieces.read_tokenizer(tokenizer_path)
    token_sizes = text_sizes(pieces.token_bytes(spec))
    tokenizer = spark.sparkContext.broadcast(
        (Tokenizer.from_str(json.dumps(spec)), token_sizes)
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "digest"]
    texts = docs.select(
        F.col("doc_id").cast("long"), text_digest(), sanitize_text().alias("text")
    )
    sorted_texts = texts.repartitionByRange(
        get_parallelism(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_fn = partial(_write_partition, folder.url, tokenizer, end_id, shard_tokens)
    manifest = sorted_texts.drop("digest").mapInArrow(write_fn, _MANIFEST_SCHEMA)
    manifest.write.parquet(f"{folder.url}/{_MANIFEST}")
    return TokenShards(spark, path)


class TokenShards:
    """Reader for :func:`write_token_shards` output. Positions are zero-based and corpus-wide."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._url = Folder(spark, path).url

    def files(self) -> DataFrame:
        """Return each ``file`` with its ``start`` position, ``n_tokens`` and ``n_documents``."""
        files = self._spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self._url}/{_MANIFEST}"
        )
        # The unpartitioned window processes only one row per task that wrote files.
        partition_totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
        partition_offset = F.sum("total").over(Window.orderBy("part")) - F.col("total")
        files = files.join(
            partition_totals.select("part", partition_offset.alias("before")), "part"
        )
        return files.selectExpr(
            "file", "before + start_in_part AS start", "n_tokens", "n_documents"
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` (little-endian int32 bytes if ``packed``)."""
        schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
        return self._visit(self.files(), partial(_read_documents, packed), schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``, skipping any out of range."""
        spans_expr = f"sequence(start DIV {_LOOKUP_SPAN}, (start + n_tokens - 1) DIV {_LOOKUP_SPAN})"
        files = self.files().withColumn("span", F.explode(F.expr(spans_expr)))
        span_positions = positions.groupBy(
            F.expr(f"position DIV {_LOOKUP_SPAN} AS span")
        )
        span_positions = span_positions.agg(
            F.collect_set(F.col("position").cast("long")).alias("positions")
        )
        lookups = salted_join(files, span_positions, ["span"], "file")
        return self._visit(lookups, _read_tokens_at, "position long, token_id int")

    def count_tokens(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id`` and ``occurrences`` for each given id that appears in the corpus."""
        count_fn = partial(_count_tokens, np.unique(np.array(token_ids, np.int32)))
        counts = self._visit(self.files(), count_fn, "token_id int, n long").filter(
            "n > 0"
        )
        return counts.groupBy("token_id").agg(F.sum("n").alias("occurrences"))

    def find_tokens(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``offset`` for each occurrence of the given ids."""
        schema = "token_id int, position long, doc_id long, offset long"
        return self._visit(
            self.files(), partial(_find_occurrences, sorted(set(token_ids))), schema
        )

    def _visit(self, files: DataFrame, read: Callable, schema: str) -> DataFrame:
        repartitioned = files.repartition(get_parallelism(self._spark), "file")
        return repartitioned.mapInArrow(
            partial(_scan_shard_files, self._url, read), schema
        )


class _LibraryEncoder:
    """Encodes many pieces per call and recovers the piece boundaries from token byte offsets."""

    def __init__(self, tokenizer: Tokenizer, token_sizes: np.ndarray):
        self._tokenizer = tokenizer
        self._token_sizes = token_sizes
        self.added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.largest_id = len(token_sizes) - 1

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        # Pass one string per call so the library doesn't spawn threads that compete with Spark.
        encoded = (
            encode([chunk])[0].ids
            for chunk in pieces.merge_pieces(texts, self.added, _PIECES_PER_RUN)
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_starts = sizes_to_offsets(self._token_sizes[ids])
        return ids, np.searchsorted(token_starts, sizes_to_offsets(text_sizes(texts)))


def _write_partition(
    url: str,
    tokenizer: Broadcast,
    end_id: int,
    limit: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_arrow_filesystem(url)
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for shard_index, shard in enumerate(
        _group_into_shards(_encode_batches(tokenizer, end_id, batches), limit)
    ):
        doc_ids, tokens = zip(*shard)
        lengths = list(map(len, tokens))
        filename = f"part-{partition_id:05}-{shard_index:05}-{uuid.uuid4().hex}.wave"
        with fs.open_output_stream(f"{folder}/{filename}", buffer_size=1 << 20) as sink:
            wavelet.write_shard(sink, np.concatenate(tokens), doc_ids, lengths)
        entry = {
            "file": [filename],
            "part": np.int32([partition_id]),
            "start_in_part": [tokens_written],
        }
        yield pa.record_batch(
            {**entry, "n_tokens": [sum(lengths)], "n_documents": [len(lengths)]}
        )
        tokens_written += sum(lengths)


def _encode_batches(
    tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield ``(doc_id, tokens)`` for each document."""
    encoder = _LibraryEncoder(*tokenizer.value)
    dtype = np.min_scalar_type(max(encoder.largest_id, end_id))
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for ids in pieces.encode_by_pieces([batch["text"]], encoder, encoder.added):
            lengths = row_lengths(ids)
            tokens = np.insert(
                flatten_values(ids).astype(dtype), np.cumsum(lengths), end_id
            )
            for doc_tokens in np.split(tokens, np.cumsum(lengths + 1)[:-1]):
                yield next(doc_ids), doc_tokens


def _group_into_shards(documents: Iterable[tuple], limit: int) -> Iterator[list[tuple]]:
    shard, n_tokens = [], 0
    for doc_id, tokens in documents:
        shard.append((doc_id, tokens))
        if (n_tokens := n_tokens + len(tokens)) >= limit:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


@contextmanager
def open_shard(url: str) -> Iterator[wavelet.Shard]:
    """Open a shard file by URL. Works both inside a Spark task and without Spark."""
    fs, path = resolve_arrow_filesystem(url)
    with fs.open_input_file(path) as file:
        yield wavelet.Shard(file)


def _scan_shard_files(
    url: str, read: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            (entry,) = batch.slice(row_index, 1).to_pylist()
            with open_shard(f"{url}/{entry['file']}") as shard:
                yield from map(pa.record_batch, read(shard, entry))


def _read_documents(packed: bool, shard: wavelet.Shard, entry: dict) -> Iterator[dict]:
    tokens = shard.tokens()
    for start, stop in chunk_ranges(np.diff(shard.doc_starts), _TOKENS_PER_BATCH):
        doc_starts = shard.doc_starts[start : stop + 1]
        ids = tokens[doc_starts[0] : doc_starts[-1]].astype("<i4")
        offsets = doc_starts - doc_starts[0]
        id_lists = (
            binary_array(ids, offsets * ids.itemsize)
            if packed
            else list_array(ids, offsets)
        )
        yield {
            "doc_id": shard.doc_ids[start:stop],
            "start": entry["start"] + doc_starts[:-1],
            "ids": id_lists,
        }


def _read_tokens_at(shard: wavelet.Shard, entry: dict) -> Iterator[dict]:
    offsets = np.array(entry["positions"], np.int64) - entry["start"]
    offsets = offsets[(offsets >= 0) & (offsets < shard.n_tokens)]
    yield {
        "position": entry["start"] + offsets,
        "token_id": shard.access(offsets).astype(np.int32),
    }


def _count_tokens(
    token_ids: np.ndarray, shard: wavelet.Shard, _: dict
) -> Iterator[dict]:
    yield {"token_id": token_ids, "n": shard.count(token_ids)}


def _find_occurrences(
    token_ids: list[int], shard: wavelet.Shard, entry: dict
) -> Iterator[dict]:
    for token_id in token_ids:
        for offsets in shard.occurrences(token_id):
            doc_indices = np.searchsorted(shard.doc_starts, offsets, side="right") - 1
            yield {
                "token_id": np.full(len(offsets), token_id, np.int32),
                "position": entry["start"] + offsets,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets - shard.doc_starts[doc_indices],
            }
