"""A k-nearest neighbours (k-NN) classifier for document quality.

Texts are converted to TF-IDF vectors over hashed terms, and latent semantic analysis (Deerwester et
al., 1990) reduces those to a few dimensions. The latent vectors of a bounded sample of labelled
texts are broadcast. Documents are scored one block at a time by exact, brute-force search over that
sample.

Quality depends on form as much as on vocabulary, so each word contributes three terms: the word
itself, its shape, and the distance to its previous occurrence.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.batches import byte_view, hash_words, split_words, rebatch_texts
from riskframe.llm.frames import sanitize_text
from riskframe.operators.arrays import flatten_values, matrix_to_list_column
from riskframe.session import materialize

# Maximum number of training examples. This bounds the training cost, the broadcast size, and the
# scoring cost per document.
MAX_EXAMPLES = 4_096
DIMENSIONS = 64
NEIGHBOURS = 15
THRESHOLD = 0.5

_WORD_TERMS = 1_024
_SHAPE_TERMS = 991
_GAP_TERMS = 33
_N_TERMS = _WORD_TERMS + _SHAPE_TERMS + _GAP_TERMS

# Approximate text size and maximum document count per block.
_BLOCK_BYTES = 2 << 20
_BLOCK_DOCUMENTS = 512


class NeighbourModel(NamedTuple):
    """The term-to-latent projection, and the unit vectors and labels of the training examples."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> NeighbourModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and a 0/1 label in ``label_col``. Null labels, null ids and labels
    without a matching document are skipped. Multiple labels for an id are averaged, and an id with
    multiple texts uses the first in sort order. If there are no examples, the model is empty.
    """
    doc_labels = (
        labels.dropna(subset=label_col)
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
    )
    doc_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled = materialize(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))

    @F.arrow_udf("array<float>")
    def term_weights_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            matrix_to_list_column(_compute_term_weights(block))
            for block in _iter_text_blocks(batches)
        )

    examples = texts.select(
        "doc_id", "label", term_weights_udf("text").alias("terms")
    ).toArrow()
    examples = examples.sort_by("doc_id")
    terms = flatten_values(examples["terms"]).reshape(len(examples), _N_TERMS)
    projection = _fit_latent_projection(terms, dimensions)
    return NeighbourModel(
        projection, _normalize_rows(terms @ projection), examples["label"].to_numpy()
    )


def save_model(spark: SparkSession, model: NeighbourModel, path: str) -> None:
    """Write a model to a new Parquet directory so it can be reused to score later corpora."""
    row = {
        name: [values.astype(float).ravel()] for name, values in model._asdict().items()
    }
    spark.createDataFrame(pa.table(row)).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> NeighbourModel:
    """Load a model written by :func:`save_model`."""
    row = spark.read.parquet(path).toArrow()
    projection, examples, labels = (
        flatten_values(row[name]) for name in NeighbourModel._fields
    )
    dimensions = len(projection) // _N_TERMS
    examples = examples.reshape(len(labels), dimensions)
    return NeighbourModel(projection.reshape(_N_TERMS, dimensions), examples, labels)


def score_documents(
    docs: DataFrame, model: NeighbourModel, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted``, replacing any existing columns with those names.

    The score is the mean label of the ``neighbours`` most similar examples, including ties,
    weighted by cosine similarity. It depends only on the text, so duplicate rows get the same
    score. A text with no similar examples, such as a null or empty one, gets the mean label of all
    examples, or 0.5 if the model is empty. Long texts are not truncated, empty input gives an empty
    result, and no shuffle is required.
    """
    if neighbours < 1:
        raise ValueError("at least one neighbour must vote")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = NeighbourModel(*broadcast_model.value)
        return (
            pa.array(_compute_knn_scores(local_model, block, neighbours))
            for block in _iter_text_blocks(batches)
        )

    # Mark the UDF nondeterministic so the optimiser does not run it for both a filter and the output.
    scored = docs.withColumn("score", score_udf.asNondeterministic()(sanitize_text()))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def filter_accepted_documents(
    docs: DataFrame, model: NeighbourModel, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`score_documents` predicts 1."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return (
        score_documents(rows, model, neighbours).filter("predicted = 1").select("row.*")
    )


def compute_latent_vectors(model: NeighbourModel, texts: pa.Array) -> np.ndarray:
    """Return one unit-length row per non-null text, or a zero row if the text has no words."""
    return _normalize_rows(_compute_term_weights(texts) @ model.projection)


def _iter_text_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return rebatch_texts(batches, _BLOCK_BYTES, _BLOCK_BYTES // _BLOCK_DOCUMENTS)


def _compute_knn_scores(
    model: NeighbourModel, texts: pa.Array, neighbours: int
) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(texts), THRESHOLD)
    similarities = compute_latent_vectors(model, texts) @ model.examples.T
    kth = -min(neighbours, len(model.labels))
    # Rounding errors depend on a row's position in its block, so use a tolerance to preserve ties.
    cutoffs = np.maximum(np.partition(similarities, kth, axis=1)[:, kth] - 1e-9, 1e-9)
    rows, cols = np.nonzero(similarities >= cutoffs[:, None])
    weights = np.bincount(rows, similarities[rows, cols], len(texts))
    votes = np.bincount(rows, similarities[rows, cols] * model.labels[cols], len(texts))
    scores = np.full(len(texts), model.labels.mean())
    return np.divide(votes, weights, out=scores, where=weights > 0).round(9)


def _compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's count, with one row per text."""
    vocabulary, word_ids, n_words = split_words(texts)
    text_ids = np.arange(len(texts)).repeat(n_words)
    feature_groups = [
        (
            (hash_words(vocabulary) % _WORD_TERMS).astype(np.int64)[word_ids],
            _WORD_TERMS,
        ),
        ((_encode_word_shapes(vocabulary) % _SHAPE_TERMS)[word_ids], _SHAPE_TERMS),
        (_compute_gap_buckets(word_ids, text_ids), _GAP_TERMS),
    ]
    counts = [
        np.bincount(text_ids * n_terms + terms, minlength=len(texts) * n_terms).reshape(
            -1, n_terms
        )
        for terms, n_terms in feature_groups
    ]
    return np.sqrt(np.hstack(counts), dtype=np.float32)


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's length bucket and the classes of its first byte and last two bytes."""
    char_class = np.arange(256)
    for first, last in ("az", "AZ", "09"):
        char_class[ord(first) : ord(last) + 1] = ord(first)
    char_class[128:] = ord("a")
    data, offsets = byte_view(words)
    starts, ends = offsets[:-1], offsets[1:]
    shape_codes = np.frexp(ends - starts)[1].astype(np.int64)
    for positions in (starts, np.maximum(ends - 2, starts), ends - 1):
        shape_codes = shape_codes << 7 | char_class[data[positions]]
    return shape_codes


def _compute_gap_buckets(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the bit length of the gap to each word's previous occurrence in its text, or 0."""
    order = (
        np.sort(word_ids.astype(np.int64) << 32 | np.arange(len(word_ids)))
        & 0xFFFF_FFFF
    )
    prev, curr = order[:-1], order[1:]
    is_repeat = (word_ids[prev] == word_ids[curr]) & (text_ids[prev] == text_ids[curr])
    buckets = np.zeros(len(word_ids), np.int64)
    buckets[curr] = np.frexp(curr - prev)[1] * is_repeat
    return buckets


def _fit_latent_projection(terms: np.ndarray, dimensions: int) -> np.ndarray:
    """Fit a projection that combines IDF weighting with randomized SVD (Halko et al., 2011)."""
    if not len(terms):
        return np.zeros((_N_TERMS, 0))
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    tfidf = _normalize_rows(terms * idf.astype(np.float32))
    basis = np.random.default_rng(0).standard_normal(
        (_N_TERMS, 2 * dimensions), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(tfidf.T @ (tfidf @ basis)).Q
    _, singular_values, singular_vectors = np.linalg.svd(
        tfidf @ basis, full_matrices=False
    )
    components = singular_vectors[singular_values > 1e-4 * singular_values[0]][
        :dimensions
    ]
    return idf[:, None] * (basis @ components.T)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-30)
