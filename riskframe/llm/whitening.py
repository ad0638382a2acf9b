"""PCA whitening: project embeddings onto their principal components, scaled to unit variance.

Fitting takes two passes. The first computes the mean. In the second, each task centres its vectors
and sums their outer products, and Spark aggregates the partial sums element-wise. Only one
covariance matrix is collected to the driver, regardless of the number of vectors or tasks. Its
leading eigenvectors are broadcast, so vectors are projected without a shuffle.

A vector is *valid* unless it is null or contains a null or non-finite element. Shorter vectors are
zero-padded.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import eigen
from riskframe.llm.batches import to_padded_matrix, rebatch_vectors
from riskframe.operators.arrays import matrix_to_list_column

# Caps the covariance matrix, and therefore the broadcast projection, at 128 MB.
MAX_DIMENSIONS = 4_096

# Variances below this fraction of the largest are indistinguishable from rounding error.
MIN_VARIANCE_RATIO = 1e-11


class Moments(NamedTuple):
    """The mean (``centre`` plus ``correction``) and covariance of ``n_vectors`` vectors.

    Storing the mean in two parts keeps deviations exact even when the mean is far larger than them.
    """

    n_vectors: int
    centre: np.ndarray
    correction: np.ndarray
    covariance: np.ndarray


class WhiteningModel(NamedTuple):
    """The fitted mean, the principal ``components`` as columns, and their ``variances``."""

    n_vectors: int
    centre: np.ndarray
    correction: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def is_valid_vector(vector_col: str = "embedding") -> Column:
    # array_contains supports codegen, unlike a per-element predicate. Nulls make the result null.
    doubles = F.col(vector_col).cast("array<double>")
    nan, neg_inf, pos_inf = (
        F.array_contains(doubles, v) for v in (np.nan, -np.inf, np.inf)
    )
    return (nan | neg_inf | pos_inf).eqNullSafe(False)


def fit_whitening(
    df: DataFrame, n_components: int, vector_col: str = "embedding"
) -> WhiteningModel:
    """Fit the top ``n_components`` principal components of the valid vectors, including duplicates.

    Zero-variance directions cannot be scaled to unit variance and are dropped, so an input that is
    empty or has only one distinct vector gives a model with no components. For tied variances any
    orthogonal basis is valid, and the model uses the same one for all rows. Raises ``ValueError``
    for vectors with more than ``MAX_DIMENSIONS`` elements. Other columns are ignored.
    """
    if n_components < 1:
        raise ValueError("there must be at least one component")
    *mean_stats, covariance = compute_centred_moments(df, vector_col)
    variances, components = eigen.leading_eigenpairs(covariance, n_components)
    mask = variances > MIN_VARIANCE_RATIO * variances.max(initial=0)
    return WhiteningModel(
        *mean_stats, components[:, mask], variances[mask], np.trace(covariance)
    )


def whiten(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Add or replace the ``whitened`` column, which has one element per component.

    The result is null for invalid vectors. Elements beyond the model's dimensions are ignored.
    All rows and other columns are preserved, and no shuffle is needed.
    """
    projection = model.components / np.sqrt(model.variances)
    model_bc = df.sparkSession.sparkContext.broadcast(
        (model.centre, model.correction, projection)
    )

    @F.arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        centre, correction, weights = model_bc.value
        for vectors in rebatch_vectors(batches, len(centre)):
            centred = to_padded_matrix(vectors, len(centre)) - centre - correction
            yield pc.if_else(
                vectors.is_valid(), matrix_to_list_column(centred @ weights), None
            )

    # Mark the UDF nondeterministic so the optimiser does not evaluate it once for a filter and
    # again for the result.
    return df.withColumn(
        "whitened", project.asNondeterministic()(_as_doubles(vector_col))
    )


def identity_error(df: DataFrame, vector_col: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and identity matrices."""
    covariance = compute_centred_moments(df, vector_col).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_centred_moments(df: DataFrame, vector_col: str = "embedding") -> Moments:
    """Compute the mean and population covariance (divisor n) of all valid vectors."""
    vectors = df.select(_as_doubles(vector_col).alias("vector"))
    # Prepend 1.0 to count the vectors in the same pass that sums their elements.
    sums = _sum_elementwise(
        vectors.select(F.array_prepend("vector", 1.0)), MAX_DIMENSIONS + 1
    )
    if len(sums) < 2:
        return Moments(int(sums.sum()), np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    n_vectors = int(sums[0])
    centre = sums[1:] / sums[0]
    n_dims = len(sums) - 1

    upper_idx = np.triu_indices(n_dims)
    partial_sums = vectors.mapInArrow(
        partial(_compute_centred_sums, centre), "sums array<double>"
    )
    means = _sum_elementwise(partial_sums, n_dims + len(upper_idx[0])) / n_vectors
    correction = means[:n_dims]
    covariance = np.zeros((n_dims, n_dims))
    covariance[upper_idx] = covariance.T[upper_idx] = means[n_dims:]
    return Moments(
        n_vectors, centre, correction, covariance - np.outer(correction, correction)
    )


def save_model(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Write the model to a new directory as a single Parquet row."""
    flat = model._replace(components=model.components.ravel())
    row = pa.table({name: [value] for name, value in flat._asdict().items()})
    spark.createDataFrame(row).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> WhiteningModel:
    (row,) = spark.read.parquet(path).toArrow().to_pylist()
    flat = WhiteningModel(
        **{k: np.array(v) if isinstance(v, list) else v for k, v in row.items()}
    )
    return flat._replace(
        components=flat.components.reshape(len(flat.centre), len(flat.variances))
    )


def _as_doubles(vector_col: str) -> Column:
    return F.when(is_valid_vector(vector_col), F.col(vector_col).cast("array<double>"))


def _sum_elementwise(df: DataFrame, max_length: int) -> np.ndarray:
    """Sum a column of arrays element-wise. Each array may have up to ``max_length`` elements."""
    exploded = df.toDF("entries").select(
        F.posexplode("entries").alias("place", "value")
    )
    sums = exploded.groupBy(F.least("place", F.lit(max_length)).alias("place")).agg(
        F.sum("value")
    )
    total = sums.toArrow().sort_by("place")[1].to_numpy()
    if len(total) > max_length or not np.isfinite(total).all():
        raise ValueError(
            f"vectors need finite squares and at most {MAX_DIMENSIONS} entries"
        )
    return total


def _compute_centred_sums(
    centre: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per partition: summed deviations, then the scatter matrix's upper triangle."""
    n_dims = len(centre)
    deviation_sum = np.zeros(n_dims)
    scatter_matrix = np.zeros((n_dims, n_dims))
    for vectors in rebatch_vectors(
        (batch["vector"].drop_null() for batch in batches), n_dims
    ):
        centred = to_padded_matrix(vectors, n_dims) - centre
        deviation_sum += centred.sum(axis=0)
        scatter_matrix += centred.T @ centred
    sums = np.append(deviation_sum, scatter_matrix[np.triu_indices(n_dims)])
    yield pa.record_batch({"sums": matrix_to_list_column(sums[np.newaxis])})
