"""Test shard completeness, contiguous slots, byte/token/row balance and duplicate co-location."""

import zlib
from collections import Counter
from functools import partial
from operator import truediv

import numpy as np
import pandas as pd
import pytest

from riskframe.llm import queries, sharding
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    generate_text,
    load_sample_texts,
)
from tests.support import data_dir


def collect_shard_assignments(docs, n_shards: int) -> pd.DataFrame:
    return sharding.assign_shards(
        docs.select("doc_id", *sharding.document_metrics()), n_shards
    ).toPandas()


def assert_contiguous_slots(assignments: pd.DataFrame) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def max_shard_imbalance(assignments: pd.DataFrame, n_shards: int) -> float:
    loads = (
        assignments.assign(n_rows=1)
        .groupby("shard")[["size", "n_tokens", "n_rows"]]
        .sum()
    )
    assert list(loads.index) == list(range(n_shards))
    return (loads / loads.mean() - 1).abs().max(axis=None)


def test_assigns_each_group_to_bin_with_highest_dot_product():
    residual = np.array([[0.6, 0.5, 0.0], [0.1, 0.5, 1.0]])
    demands = np.array([[0.0, 0.1, 0.1], [0.1, 0.1, 0.6], [0.5, 0.1, 0.0]])
    assert sharding.pack_bins(demands, residual).tolist() == [1, 1, 0]
    assert residual == pytest.approx(np.array([[0.1, 0.4, 0.0], [0.0, 0.3, 0.3]]))


def test_balanced_shards_on_sample_corpus(spark):
    assignments = queries.balanced_shards(spark, data_dir("sf0.01")).toPandas()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in load_sample_texts()
    ]
    assert sorted(
        zip(assignments.doc_id, assignments["size"], assignments.text_crc32)
    ) == sorted(expected)
    assert assignments.groupby(["size", "text_crc32"]).shard.nunique().max() == 1
    assert max_shard_imbalance(assignments, 8) < 0.02
    assert_contiguous_slots(assignments)


def test_balances_uncorrelated_dimensions_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "LANE_GROUPS_PER_SHARD", 100)
    monkeypatch.setattr(sharding, "MAX_HEAVY_GROUPS", 2)
    texts = [
        f"{n} " + ("x" * (n % 900), "y " * (n % 70), "")[n % 3] for n in range(3_000)
    ]
    large_texts = ["h" * 40_000, "i" * 30_000, "j " * 1_000]
    docs = documents(spark, list(enumerate(texts + large_texts)))
    first, second = (
        collect_shard_assignments(docs.repartition(n), 5).sort_values("doc_id")
        for n in (1, 7)
    )
    assert first.to_dict("list") == second.to_dict("list")
    assert max_shard_imbalance(first, 5) < 0.02


@pytest.mark.parametrize(
    ("text", "n_copies", "n_pieces"),
    [
        (generate_text(0, 1_500), 20, 2),
        ("ok", 130, 1),
        ("ok", 120, 1),
        (generate_text(0, 130), 333, 3),
    ],
    ids=["few long", "more rows than a shard", "almost a shard of rows", "a third"],
)
def test_splits_duplicate_group_only_as_required_by_byte_size(
    spark, text, n_copies, n_pieces
):
    other_texts = [generate_text(n, 20 + n * 7 % 220) for n in range(n_copies, 1_000)]
    assignments = collect_shard_assignments(
        documents(spark, list(enumerate([text] * n_copies + other_texts))), 8
    )
    assert sorted(assignments.groupby("digest").shard.nunique())[-2:] == [1, n_pieces]
    shard_bytes = assignments.groupby("shard")["size"].sum()
    assert shard_bytes.tolist() == pytest.approx([shard_bytes.sum() / 8] * 8, rel=0.02)
    assert_contiguous_slots(assignments)


def test_hot_key_with_a_third_of_rows_spans_three_shards(spark):
    rows = [(0, generate_text(0, 30))] * 400 + [
        (n, generate_text(1 + n // 2, 30)) for n in range(800)
    ]
    assignments = collect_shard_assignments(documents(spark, rows), 8)
    assert sorted(assignments.groupby("digest").shard.nunique())[-2:] == [1, 3]
    shard_bytes = assignments.groupby("shard")["size"].sum()
    assert shard_bytes.tolist() == pytest.approx([shard_bytes.sum() / 8] * 8, rel=0.02)
    assert_contiguous_slots(assignments)


def test_assignments_match_sequential_bin_packing(spark):
    texts = [generate_text(n % 250, 40 + n % 250) for n in range(300)]
    demands = {
        t: [n * (len(t) + 1), n * len(t.split()), n] for t, n in Counter(texts).items()
    }
    target_loads = [sum(dimension) / 3 for dimension in zip(*demands.values())]
    shards = [set(), set(), set()]

    def dot_product(text: str, shard: set) -> float:
        residual = [
            1 - sum(demands[other][d] for other in shard) / target_loads[d]
            for d in range(3)
        ]
        return sum(
            w * residual[d] * demands[text][d] / target_loads[d]
            for d, w in enumerate((4, 1, 1))
        )

    for _ in range(8):
        for text in sorted(
            demands, key=lambda t: -sum(map(truediv, demands[t], target_loads))
        ):
            shards = [shard - {text} for shard in shards]
            max(shards, key=partial(dot_product, text)).add(text)

    ids_by_shard = (
        collect_shard_assignments(documents(spark, list(enumerate(texts))), 3)
        .groupby("shard")
        .doc_id
    )
    assert {frozenset(texts[n] for n in ids) for _, ids in ids_by_shard} == set(
        map(frozenset, shards)
    )


def test_write_preserves_edge_case_rows_and_columns(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    sharding.write_shards(docs, str(tmp_path / "shards"), 8)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_tuples(written_df.drop("shard", "slot")) == to_sorted_tuples(
        docs.drop("shard", "slot")
    )
    assert_contiguous_slots(written_df.select("shard", "slot").toPandas())
    text_shards = (
        written_df.fillna({"text": ""}).select("text", "shard").distinct().toPandas()
    )
    assert text_shards.text.is_unique


def test_null_text_has_size_one_and_empty_input_returns_no_rows(spark):
    assignments = collect_shard_assignments(documents(spark, [(1, None)]), 1)
    assert assignments[["size", "n_tokens", "shard", "slot"]].values.tolist() == [
        [1, 0, 0, 0]
    ]
    assert collect_shard_assignments(documents(spark, []), 8).empty
