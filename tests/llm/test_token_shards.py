"""Test wavelet-matrix shards against uncompressed arrays of the same tokens."""

import itertools
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import queries, token_shards, wavelet
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    load_sample_texts,
)
from tests.support import data_dir


@pytest.mark.parametrize(
    ("n_tokens", "n_ids"),
    [
        (0, 1),
        (1, 1),
        (500, 2),
        (wavelet.PAGE_BITS, 300),
        (2 * wavelet.PAGE_BITS + 17, 200_000),
    ],
)
def test_access_count_and_lookup_in_single_shard(n_tokens, n_ids):
    rng = np.random.default_rng(9)
    sink = pa.BufferOutputStream()
    tokens = (rng.zipf(1.2, n_tokens) % n_ids).astype(np.uint32)
    tokens[: n_tokens * 3 // 5] = n_ids // 2
    wavelet.write_shard(sink, tokens, [None], [n_tokens])
    shard = wavelet.Shard(pa.BufferReader(sink.getvalue()))

    positions = rng.permutation(n_tokens)
    assert np.array_equal(shard.tokens(), tokens)
    assert np.array_equal(shard.access(positions), tokens[positions])
    query_tokens = [-1, 0, 1, 7, n_ids // 2, n_ids - 1, n_ids, 1 << 30]
    assert shard.count(np.array(query_tokens)).tolist() == [
        (tokens == token).sum() for token in query_tokens
    ]
    for token in query_tokens:
        occurrences = list(itertools.chain.from_iterable(shard.occurrences(token)))
        assert occurrences == np.flatnonzero(tokens == token).tolist()


def test_shard_is_compressed_and_lookup_reads_few_pages():
    class CountingReader(pa.BufferReader):
        n_bytes = 0

        def read_at(self, n_bytes: int, offset: int) -> bytes:
            self.n_bytes += n_bytes
            return super().read_at(n_bytes, offset)

    tokens = (np.random.default_rng(1).zipf(1.3, 4_000_000) % 50_000).astype(np.uint16)
    wavelet.write_shard(sink := pa.BufferOutputStream(), tokens, [1], [len(tokens)])
    reader = CountingReader(sink.getvalue())
    assert wavelet.Shard(reader).access(np.array([3_000_000])) == tokens[3_000_000]
    assert 30 * reader.n_bytes < reader.size() < 0.7 * tokens.nbytes
    with pytest.raises(ValueError, match="not a token shard"):
        wavelet.Shard(pa.BufferReader(b"something else"))


def test_wavelet_token_shards_on_sample_corpus(spark, tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_texts()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(queries.wavelet_token_shards(spark, data_dir("sf0.01")).collect())
        == expected
    )


def test_reads_and_searches_edge_case_rows_across_shards(spark, tokenizer, tmp_path):
    docs = documents(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    end_id = 70_000
    shards = token_shards.write_token_shards(
        docs, str(tmp_path), end_id, shard_tokens=100
    )
    # Simulate a partial file left behind by a lost executor.
    (tmp_path / "part-00000-00000-lost.wave").write_bytes(wavelet.MAGIC)

    rows = shards.documents().orderBy("start").collect()
    encode = partial(tokenizer.encode, add_special_tokens=False)
    expected = [
        (doc_id, [*encode(text or "").ids, end_id])
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert to_sorted_tuples(
        [(row.doc_id, row.ids) for row in rows]
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in rows] == [
        -5,
        *range(1, 11),
        11,
        11,
        11,
        12,
        None,
        None,
        None,
    ]
    assert [row.start for row in rows[1:]] == np.cumsum(
        [len(row.ids) for row in rows[:-1]]
    ).tolist()
    assert shards.files().count() > 8

    stream = [
        (token, row.doc_id, offset)
        for row in rows
        for offset, token in enumerate(row.ids)
    ]
    positions = spark.range(-1, len(stream) + 9, 7).toDF("position")
    expected_tokens = [(pos, stream[pos][0]) for pos in range(6, len(stream), 7)]
    assert sorted(shards.tokens_at(positions).collect()) == expected_tokens
    query_tokens = [198, 50_256, end_id, 49_999]
    expected_hits = [
        (token, pos, *location)
        for pos, (token, *location) in enumerate(stream)
        if token in query_tokens
    ]
    assert to_sorted_tuples(shards.find_tokens(query_tokens)) == to_sorted_tuples(
        expected_hits
    )
    expected_counts = {
        token: sum(hit[0] == token for hit in expected_hits)
        for token in query_tokens[:3]
    }
    assert dict(shards.count_tokens(query_tokens).collect()) == expected_counts


def test_empty_corpus_is_readable_and_overwrite_is_rejected(spark, tmp_path):
    shards = token_shards.write_token_shards(documents(spark, []), str(tmp_path), 2)
    assert shards.documents().isEmpty()
    with pytest.raises(FileExistsError):
        token_shards.write_token_shards(documents(spark, [(1, "a")]), str(tmp_path), 2)
