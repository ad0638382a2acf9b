"""Test contamination detection against a brute-force comparison of all document-item pairs."""

import random
import re
from fractions import Fraction

import pytest

from riskframe.llm import decontamination
from riskframe.operators import skew
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)


def make_items_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def reference_overlap_pairs(
    docs: list[tuple], items: list[tuple], threshold: str
) -> list[tuple]:
    def tokenize_rows(rows: list[tuple]) -> list[tuple]:
        segmented = [
            (key, re.sub("[ぁ-鿿]", r" \g<0> ", text or "")) for key, text in set(rows)
        ]
        return [(key, re.findall(r"[^\W_]+", text.lower())) for key, text in segmented]

    def build_shingles(words: list[str], *widths: int) -> set[tuple]:
        return {
            shingle
            for width in widths
            for shingle in zip(*(words[i:] for i in range(width)))
        }

    item_shingles = [
        (key, build_shingles(words, min(len(words), 5)))
        for key, words in tokenize_rows(items)
    ]
    return [
        (doc_id, item_id, len(item), len(item & doc), len(item & doc) / len(item))
        for doc_id, doc in (
            (key, build_shingles(words, 1, 2, 3, 4, 5))
            for key, words in tokenize_rows(docs)
        )
        for item_id, item in item_shingles
        if item and Fraction(len(item & doc), len(item)) >= Fraction(threshold)
    ]


@pytest.mark.parametrize(
    ("threshold", "broadcast_limit"), [("0.8", 10**6), ("0.5", 0), ("1", 10**6)]
)
def test_finds_all_pairs_near_threshold(spark, monkeypatch, threshold, broadcast_limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", broadcast_limit)
    rng = random.Random(8)
    sizes = [3, 5, 6, 9, 12, 13, 14, 19, 20, 21, 36, 37, 69, 300]
    items = [(size, generate_text(100 + size, size)) for size in sizes]
    items += [
        (400 + n, f"{generate_text(98, 30)} {generate_text(200 + n, 2 * n)}")
        for n in range(8)
    ]
    items += [
        (None, items[5][1]),
        items[6],
        (14, generate_text(99, 10)),
        (0, None),
        (1, ""),
    ]
    docs = EDGE_CASE_DOCUMENTS + [
        (50, items[1][1]),
        (51, f"{generate_text(51, 40_000)} {items[3][1].upper()}!"),
    ]
    for doc_id in range(100, 500):
        words = rng.choice(items[:-2])[1].split()
        words = words[: round(len(words) * rng.uniform(0.6, 1.1))]
        if rng.random() < 0.4:
            words[rng.randrange(len(words))] = "changed"
        docs.append(
            (
                doc_id,
                f"{generate_text(1_000 + doc_id, rng.choice([0, 200]))} {', '.join(words)}",
            )
        )
    docs += [docs[-1], (None, items[8][1])]

    matches_df = decontamination.find_contamination(
        documents(spark, docs, clashing=True),
        make_items_df(spark, items),
        float(threshold),
    )

    expected = reference_overlap_pairs(docs, items, threshold)
    assert 50 < len({doc_id for doc_id, *_ in expected}) < 400
    assert to_sorted_tuples(matches_df) == to_sorted_tuples(expected)


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_finds_all_matches_for_skewed_item(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", broadcast_limit)
    monkeypatch.setattr(skew, "THIN_SHARD_ROWS", 10)
    monkeypatch.setattr(skew, "WIDE_SHARD_ROWS", 10)
    items = [(n, generate_text(500 + n, 25)) for n in range(4)]
    leaked_texts = [items[0][1], items[1][1][:60], ""]
    docs = [
        (n, f"{generate_text(n, 40)} {leaked_texts[n % 3]} {leaked_texts[n % 3]}")
        for n in range(180)
    ]
    docs += [(None, items[0][1]), (999, items[2][1])]

    matches_df = decontamination.find_contamination(
        documents(spark, docs), make_items_df(spark, items)
    )

    expected = reference_overlap_pairs(docs, items, "0.8")
    assert len(expected) == 62
    assert to_sorted_tuples(matches_df) == to_sorted_tuples(expected)


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_finds_short_and_cjk_items_without_python_udfs(
    spark, monkeypatch, capsys, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", broadcast_limit)
    # Synthetic benchmark questions.
    questions = [
        "Photosynthesis?",
        "Define entropy.",
        "What is 7?",
        "Who wrote Moby Dick?",
    ]
    questions += ["中国的首都是哪里？请用一句话回答。", "富士山", "?!"]
    items = list(enumerate(questions))
    docs = [
        (n, f"{generate_text(n, 300)} 他问{text}然后 {generate_text(50 + n, 300)}")
        for n, text in items
    ]
    docs += [
        (20, "define ENTROPY"),
        (21, "Who wrote Moby or Dick? Photo synthesis. 富士"),
    ]

    matches_df = decontamination.find_contamination(
        documents(spark, docs), make_items_df(spark, items)
    )

    expected = reference_overlap_pairs(docs, items, "0.8")
    assert sorted(pair[:2] for pair in expected) == [
        *((n, n) for n in range(6)),
        (20, 1),
    ]
    assert to_sorted_tuples(matches_df) == to_sorted_tuples(expected)
    matches_df.explain()
    assert not re.search("Python|InArrow|InPandas", capsys.readouterr().out)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    leaked_text = generate_text(1, 30)
    docs = documents(
        spark,
        [*EDGE_CASE_DOCUMENTS, (11, leaked_text), (None, f"see {leaked_text}")],
        clashing=True,
    )
    clean_df = decontamination.drop_contaminated(
        docs, make_items_df(spark, [(1, leaked_text)])
    )
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(
        documents(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    )


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        decontamination.drop_contaminated(
            documents(spark, rows), make_items_df(spark, [])
        ).count()
        == 1
    )
    assert decontamination.find_contamination(
        documents(spark, []), make_items_df(spark, rows)
    ).isEmpty()
