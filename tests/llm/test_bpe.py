"""Test trie-based BPE against the tokenizers library and a sequential pair-merging reference."""

import gc
import hashlib
import itertools
import json
import random
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import bpe, pieces, queries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    load_sample_texts,
)
from tests.support import data_dir


def apply_merges_sequentially(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    while candidates := [
        (ranks[p], index)
        for index, p in enumerate(itertools.pairwise(tokens))
        if p in ranks
    ]:
        _, index = min(candidates)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_with_unreachable_tokens_match_reference(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 8:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = [*pieces.byte_alphabet(), *tokens[2:]]
    model = {
        "vocab": {token: id_ for id_, token in enumerate(vocabulary)},
        "merges": merges,
    }
    words = {"".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(600)}
    trie = bpe.WordTrie()
    for word in words:
        trie.insert(word)
    encoded = bpe.MergeRules.from_model(model).encode_trie(trie)
    actual = {word: [vocabulary[id_] for id_ in ids] for word, ids in encoded.items()}
    assert actual == {word: apply_merges_sequentially(word, merges) for word in words}


def test_sample_corpus_round_trip_matches_library(spark, tokenizer):
    def compute_digests(text: str) -> tuple:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(output.encode()).hexdigest() for output in outputs
        )

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in load_sample_texts()
    ]
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, data_dir("sf0.01"))
    ) == to_sorted_tuples(expected)


def test_edge_case_and_random_texts_match_library_and_round_trip(spark, tokenizer):
    rng = random.Random(4)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2028\u3000.,!?':;<|>aZé語1٣🙂",
        "  ",
        "'s",
        "<|endoftext|>",
        " the",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(4_000)
    ]
    unicode_text = "".join(
        chr(code_point) + " a" * (code_point % 2)
        for code_point in range(0xE000, 0x32000, 7)
    )
    rows = EDGE_CASE_DOCUMENTS + list(enumerate([*random_texts, unicode_text], 100))
    docs = documents(spark, rows, clashing=True)

    actual = bpe.decode_documents(bpe.encode_documents(docs)).select(
        "doc_id", "ids", "decoded", "row"
    )

    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids, text, "extra")
        for doc_id, text in texts
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer):
    rng = random.Random(5)
    id_lists = [
        rng.choices([*range(90, 256), 50_256, 60_000, 8_582], k=6) for _ in range(500)
    ]
    df = spark.createDataFrame(
        enumerate([*id_lists, [], None, [None, -1, 64]]), "n int, ids array<int>"
    )
    decoded = [row.decoded for row in bpe.decode_documents(df).orderBy("n").collect()]
    assert decoded == [
        *tokenizer.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
        "a",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_token_digests_handles_input_without_text(spark, rows):
    empty_digest = hashlib.sha256().hexdigest()
    expected = [(doc_id, 0, empty_digest, empty_digest) for doc_id, _ in rows]
    assert to_sorted_tuples(queries.token_digests(documents(spark, rows))) == expected


def test_rejects_tokenizer_with_normalizer(tmp_path):
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps(pieces.read_tokenizer() | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        pieces.read_tokenizer(str(path))


def test_merge_rules_are_freed_without_garbage_collection():
    vocabulary = [*pieces.byte_alphabet(), "ab"]
    model = {
        "vocab": {token: id_ for id_, token in enumerate(vocabulary)},
        "merges": ["a b"],
    }
    trie = bpe.WordTrie()
    trie.insert("abab")
    gc.disable()
    try:
        rules = bpe.MergeRules.from_model(model)
        assert rules.encode_trie(trie) == {"abab": [256, 256]}
        rules = weakref.ref(rules)
        assert rules() is None
    finally:
        gc.enable()


def test_block_encoding_peak_memory_is_below_one_offset_per_piece(monkeypatch):
    def encode_as_single_ids(
        distinct_pieces: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(len(distinct_pieces)), np.arange(len(distinct_pieces) + 1)

    def count_ids(texts: pa.Array) -> int:
        return sum(
            len(ids.values)
            for ids in pieces.encode_by_pieces([texts], encode_as_single_ids, [])
        )

    monkeypatch.setattr(pieces, "SLICE_BYTES", 1 << 15)
    texts = pa.array([" to be" * 500] * 1_000)
    assert count_ids(texts[:1]) == 1_000
    tracemalloc.start()
    try:
        assert count_ids(texts) == 1_000_000
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4_000_000
