"""Test the recursive BPE queries against tiktoken and verify lossless round trips."""

import base64
import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import queries, relational_bpe
from riskframe.llm.relational_bpe import Codec
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    load_sample_texts,
)
from tests.support import as_dicts, data_dir


def make_reference_encoder(ranks: pa.Table):
    ranks_by_bytes = dict(zip(ranks["bytes"].to_pylist(), ranks["token"].to_pylist()))
    pattern = relational_bpe.SPLIT_PATTERN
    encoding = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks_by_bytes, special_tokens={}
    )
    return encoding.encode_ordinary


def write_ranks(path, tokens: list[bytes]) -> str:
    path.write_bytes(
        b"".join(
            b"%b %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    return str(path)


def assert_matches_reference_encoder(
    codec: Codec, reference_encoder, texts: list[str]
) -> None:
    ids = pa.concat_arrays(codec.encode([pa.array(texts)]))
    assert ids.to_pylist() == [reference_encoder(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.fixture(scope="module")
def expected():
    return make_reference_encoder(relational_bpe.read_ranks())


@pytest.fixture(scope="module")
def codec():
    with Codec(relational_bpe.read_ranks()) as bpe_codec:
        yield bpe_codec


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r\x1c\x85 　'.,!1éж語🙂", "'s", "'ll", "the", "  "]
)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(EDGE_CASE_FRAGMENTS).map("".join), min_size=1, max_size=30
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(codec, expected, texts):
    assert_matches_reference_encoder(codec, expected, texts)


def test_unicode_splitting_matches_tiktoken(codec, expected):
    code_points = [cp for cp in range(0, 0x34000, 13) if not 0xD800 <= cp < 0xE000]
    assert_matches_reference_encoder(
        codec, expected, [f"a{chr(cp)}'s 1{chr(cp)}'t" for cp in code_points]
    )


def test_encoding_matches_tiktoken_for_long_words(codec, expected):
    rng = random.Random(1)
    texts = [
        " " + "z" * 100_001,
        "ab" * 20_000,
        " " * 5_000 + "x",
        "=" * 3_001,
        "語" * 2_000,
    ]
    texts += [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("etaoin", "0123456789")
    ]
    texts.append("".join(rng.choice("-.!") * rng.randint(1, 150) for _ in range(40)))
    assert_matches_reference_encoder(codec, expected, texts)


@pytest.mark.parametrize("seed", range(3))
def test_handles_shuffled_ranks_and_unreachable_tokens(tmp_path, monkeypatch, seed):
    for name, value in {
        "LONG_WORD_BYTES": 12,
        "WINDOW_BYTES": 8,
        "WINDOW_STRIDE": 6,
    }.items():
        monkeypatch.setattr(relational_bpe, name, value)
    monkeypatch.setattr(relational_bpe, "_ROWS_PER_QUERY", 500)
    rng = random.Random(seed)

    def generate_word(max_length: int) -> str:
        return "".join(rng.choices("ab", k=rng.randint(2, max_length)))

    tokens = sorted({generate_word(6).encode() for _ in range(40)}) + [
        bytes([b]) for b in range(256)
    ]
    rng.shuffle(tokens)
    ranks = relational_bpe.read_ranks(write_ranks(tmp_path / "ranks", tokens))
    with Codec(ranks) as shuffled_codec:
        texts = [generate_word(max_length) for max_length in [7] * 200 + [60] * 15]
        assert_matches_reference_encoder(
            shuffled_codec, make_reference_encoder(ranks), texts
        )


def test_rejects_ranks_file_with_missing_byte_tokens(tmp_path):
    with pytest.raises(ValueError, match="every byte"):
        relational_bpe.read_ranks(write_ranks(tmp_path / "ranks", [b"a", b"b", b"ab"]))


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, [(1, None), (2, "")], []])
def test_edge_case_rows_preserve_columns_and_round_trip(spark, expected, rows):
    docs = documents(spark, rows, clashing=True)
    result = relational_bpe.decode_documents(relational_bpe.encode_documents(docs))
    assert to_sorted_tuples(result.drop("ids", "decoded")) == to_sorted_tuples(
        docs.drop("ids")
    )
    for row in as_dicts(result):
        assert row["ids"] == expected(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_decoding_skips_invalid_ids_and_preserves_partial_utf8(spark, expected):
    first, *rest = expected("🙃")
    id_lists = [
        None,
        [],
        [None, -7, 1 << 40, 99_999],
        [*expected("a"), None, *expected(" b")],
    ]
    ids_df = spark.createDataFrame(
        enumerate([*id_lists, [first], rest]), "n int, ids array<bigint>"
    )
    decoded = [
        row["decoded"]
        for row in as_dicts(relational_bpe.decode_documents(ids_df).sort("n"))
    ]
    assert decoded[:4] == [b"", b"", b"", b"a b"]
    assert decoded[5] and decoded[4] + decoded[5] == "🙃".encode()


def test_round_trip_query_on_sample_corpus(spark, expected):
    def compute_count_and_digests(text: str) -> tuple:
        parts = ",".join(map(str, expected(text))), text
        return len(expected(text)), *(
            hashlib.sha256(part.encode()).hexdigest() for part in parts
        )

    result = queries.relational_bpe_round_trip(spark, data_dir("sf0.01"))
    assert to_sorted_tuples(result) == to_sorted_tuples(
        [(n, *compute_count_and_digests(text)) for n, text in load_sample_texts()]
    )
