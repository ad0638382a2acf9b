"""Test the k-NN classifier for held-out accuracy, agreement with a reference, and data leakage."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskframe.llm import neighbour_vote, queries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    load_sample_table,
    load_sample_texts,
)
from tests.support import assert_same_rows, data_dir, index_by_key

LABELS_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_accuracy_on_both_classes(spark):
    scores = index_by_key(queries.quality_scores(spark, data_dir("sf0.1")), "doc_id")
    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in scores.items())
    held_out = [
        row
        for row in load_sample_table("labels", "sf0.1")
        if is_held_out(row["doc_id"])
    ]
    for label in (0, 1):
        predicted = [
            scores[row["doc_id"]]["predicted"]
            for row in held_out
            if row["quality"] == label
        ]
        assert predicted.count(label) / len(predicted) > 0.98


def test_scores_ignore_held_out_labels_and_extra_columns(spark, tmp_path):
    labels = load_sample_table("labels")
    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    minimal_docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in reversed(load_sample_texts())
    ]
    for name, rows in {"labels": flipped_labels, "documents": minimal_docs}.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert_same_rows(
        *(
            queries.quality_scores(spark, path)
            for path in (tmp_path, data_dir("sf0.01"))
        )
    )


def test_scores_match_brute_force_knn(spark):
    model = queries.fit_quality_model(spark, data_dir("sf0.01"))

    def reference_score(text: str | None) -> float:
        (vector,) = neighbour_vote.compute_latent_vectors(model, pa.array([text or ""]))
        similarities = np.array([vector @ example for example in model.examples])
        neighbour_mask = (similarities >= sorted(similarities)[-7] - 1e-9) & (
            similarities > 0
        )
        if not neighbour_mask.any():
            return model.labels.mean()
        return np.average(
            model.labels[neighbour_mask], weights=similarities[neighbour_mask]
        )

    # Synthetic mixtures of prose and noise, whose nearest neighbours have different labels.
    noisy_rows = [
        (n, text[:300] + " A!! b### |" * (n % 12))
        for n, text in load_sample_texts()[:200]
    ]
    docs = documents(spark, EDGE_CASE_DOCUMENTS + noisy_rows, clashing=True)
    scored = neighbour_vote.score_documents(docs, model, neighbours=7).collect()
    assert len(scored) == len(EDGE_CASE_DOCUMENTS + noisy_rows)
    assert [row.score for row in scored] == pytest.approx(
        [reference_score(r.text) for r in scored]
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scored)
    assert len({row.score for row in scored}) > 10


@pytest.mark.parametrize(("n_texts", "tolerance"), [(16, 1e-4), (400, 1e-2)])
def test_latent_space_matches_exact_svd(spark, n_texts, tolerance):
    rows = sorted(load_sample_texts())[:n_texts]
    labels = spark.createDataFrame([(doc_id, 1) for doc_id, _ in rows], LABELS_SCHEMA)
    model = neighbour_vote.fit_neighbours(documents(spark, rows), labels, dimensions=8)

    term_weights = neighbour_vote._compute_term_weights(
        pa.array([text for _, text in rows])
    ).astype(float)
    tfidf = term_weights * (
        1 + np.log((1 + n_texts) / (1 + (term_weights > 0).sum(axis=0)))
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    exact_vectors = tfidf @ np.linalg.svd(tfidf, full_matrices=False).Vh[:8].T
    exact_vectors /= np.linalg.norm(exact_vectors, axis=1, keepdims=True)
    assert (
        np.abs(
            model.examples @ model.examples.T - exact_vectors @ exact_vectors.T
        ).mean()
        < tolerance
    )


def test_fit_caps_sample_size_and_skips_invalid_labels(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    edge_case_labels = [
        (1, 1),
        (4, None),
        (None, 0),
        (999, 0),
        (11, 1),
        (11, 0),
        (12, 1),
    ]
    labels = spark.createDataFrame(edge_case_labels, LABELS_SCHEMA)
    assert neighbour_vote.fit_neighbours(docs, labels).labels.tolist() == [1, 0.5, 1]
    assert len(neighbour_vote.fit_neighbours(docs, labels, max_examples=2).labels) == 2


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(8, 0), (11, 1), (-5, 1)]])
def test_model_save_load_round_trip(spark, tmp_path, labels):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    path = str(tmp_path / "model")
    model = neighbour_vote.fit_neighbours(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    neighbour_vote.save_model(spark, model, path)
    assert all(map(np.array_equal, neighbour_vote.load_model(spark, path), model))


def test_vote_includes_all_tied_neighbours(spark):
    docs = documents(spark, [(doc_id, generate_text(1, 50)) for doc_id in range(4)])
    model = neighbour_vote.fit_neighbours(
        docs, spark.createDataFrame(enumerate([1, 0, 0, 0]), LABELS_SCHEMA)
    )
    scored = neighbour_vote.score_documents(docs, model, neighbours=1)
    assert {row.score for row in scored.collect()} == {0.25}


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_model_without_usable_examples_accepts_all_documents(spark, labels):
    docs = documents(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    model = neighbour_vote.fit_neighbours(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert_same_rows(neighbour_vote.filter_accepted_documents(docs, model), docs)
    assert neighbour_vote.score_documents(docs.limit(0), model).isEmpty()
