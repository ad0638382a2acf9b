"""Test backoff scores against a recursive, Counter-based reference implementation."""

import math
import random
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm import backoff, varints
from riskframe.llm.batches import sizes_to_offsets
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_same_rows


def words_of(text: str | None) -> tuple[bytes, ...]:
    words = (text or "").encode().lower().split()
    return tuple(
        filter(None, (word.strip(string.punctuation.encode()) for word in words))
    )


def count_ngrams(texts: list[str | None], order: int) -> Counter:
    """Count all n-grams up to ``order``. The empty n-gram maps to the total word count."""
    return Counter(
        words[start : start + n]
        for words in map(words_of, texts)
        for n in range(order + 1)
        for start in range(len(words) - max(n, 1) + 1)
    )


def reference_score_row(
    doc_id, text, counts: Counter, held_out_counts: Counter, order: int, alpha: float
) -> dict:
    def score_ngram(ngram: tuple) -> tuple[float, int]:
        if not ngram:
            return 1 / max(counts[()] - held_out_counts[()], 1), 0
        if counts[ngram] > held_out_counts[ngram]:
            return (counts[ngram] - held_out_counts[ngram]) / (
                counts[ngram[:-1]] - held_out_counts[ngram[:-1]]
            ), len(ngram)
        lower_order_score, match_length = score_ngram(ngram[1:])
        return alpha * lower_order_score, match_length

    words = words_of(text)
    scores = [
        score_ngram(words[max(end - order, 0) : end])
        for end in range(1, len(words) + 1)
    ]
    log10_score = math.fsum(math.log10(value) for value, _ in scores)
    match_lengths = [n for _, n in scores]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "log10_score": log10_score,
        "matches": str([match_lengths.count(n) for n in range(order + 1)]),
        "perplexity": 10 ** (-log10_score / len(words)) if words else None,
    }


def stringify_matches(scores):
    return scores.withColumn("matches", scores.matches.cast("string"))


def generate_skewed_documents(seed: int, n_documents: int) -> list[tuple[int, str]]:
    """Generate texts from a small vocabulary in which one word makes up a third of all tokens."""
    rng = random.Random(seed)
    vocabulary = ["The,"] * 10 + [f"w{n}" for n in range(20)]
    return [
        (doc_id, " ".join(rng.choices(vocabulary, k=doc_id % 40)))
        for doc_id in range(n_documents)
    ]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_reference_across_blocks(spark, monkeypatch, order):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 1_000)
    monkeypatch.setattr(backoff, "PARTITION_WORDS", 5_000)
    rows = EDGE_CASE_DOCUMENTS + generate_skewed_documents(1, 300)
    counts = count_ngrams([text for _, text in rows], order)
    expected = [
        reference_score_row(
            doc_id, text, counts, count_ngrams([text], order), order, 0.3
        )
        for doc_id, text in rows
    ]
    scores = backoff.score_corpus(
        documents(spark, rows, clashing=True), order, alpha=0.3
    )
    assert_same_rows(stringify_matches(scores), expected)


@pytest.mark.parametrize("n_counted", [0, 200])
def test_scores_new_documents_with_saved_counts(
    spark, monkeypatch, tmp_path, n_counted
):
    monkeypatch.setattr(backoff, "PARTITION_WORDS", 5_000)
    corpus = generate_skewed_documents(2, n_counted)
    rows = EDGE_CASE_DOCUMENTS + generate_skewed_documents(3, 100)
    backoff.save_counts(backoff.count_ngrams(documents(spark, corpus)), str(tmp_path))
    model = backoff.load_counts(spark, str(tmp_path))
    counts = count_ngrams([text for _, text in corpus], 3)
    expected = [
        reference_score_row(doc_id, text, counts, Counter(), 3, 0.4)
        for doc_id, text in rows
    ]
    assert_same_rows(
        stringify_matches(backoff.score_documents(documents(spark, rows), model)),
        expected,
    )


def test_count_table_has_one_row_per_distinct_ngram(spark):
    rows = EDGE_CASE_DOCUMENTS + generate_skewed_documents(4, 100)
    table = (
        backoff.unpack_ngram_counts(backoff.count_ngrams(documents(spark, rows)))
        .toArrow()
        .to_pydict()
    )
    counts = count_ngrams([text for _, text in rows], 3)
    expected = Counter((len(ngram), count) for ngram, count in counts.items() if ngram)
    assert Counter(zip(table["n"], table["count"])) == expected
    assert len(set(zip(table["n"], table["key"]))) == expected.total()


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ... ")]])
def test_score_corpus_handles_input_without_words(spark, rows):
    scores = backoff.score_corpus(documents(spark, rows))
    assert sorted(scores.collect()) == [
        (doc_id, 0, 0, [0] * 4, None) for doc_id, _ in rows
    ]


@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted)))
def test_varint_packing_round_trips(lists):
    values = np.array([value for sublist in lists for value in sublist], np.uint64)
    offsets = sizes_to_offsets([len(sublist) for sublist in lists])
    plain_decoded = varints.unpack(varints.pack(values, offsets))
    delta_decoded = varints.unpack_deltas(varints.pack_deltas(values, offsets))
    for actual_values, actual_offsets in (plain_decoded, delta_decoded):
        assert (actual_values.tolist(), actual_offsets.tolist()) == (
            values.tolist(),
            offsets.tolist(),
        )
