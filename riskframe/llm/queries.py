"""Predefined queries, each applying one operator to a full table in a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``), ``pages`` (``page_id``, ``url``) and
``embeddings`` (``vec_id``, ``embedding``), each stored as ``<table>.parquet``. Queries return
digests instead of large outputs such as token ids.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (
    backoff,
    bpe,
    conversations,
    decontamination,
    line_frequency,
    neighbour_vote,
    relational_bpe,
    revisits,
    sharding,
    simhash,
    token_shards,
    url_filter,
    warc,
    whitening,
)
from riskframe.llm.batches import to_padded_matrix, rebatch_vectors
from riskframe.session import materialize, new_scratch_path

N_SHARDS = 8
END_OF_DOCUMENT_ID = 2

# Quantization steps per unit for embeddings, and the number of principal components to keep.
EMBEDDING_STEPS = 256
N_COMPONENTS = 4

# Default allowlist and blocklist rules, as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of ids excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_quality_model(
    spark: SparkSession, data_dir: str
) -> neighbour_vote.NeighbourModel:
    """Fit the quality classifier on labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return neighbour_vote.fit_neighbours(
        read_table(spark, data_dir, "documents"), labels
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign shards and slots, balancing bytes, words and rows and co-locating duplicates.

    The ``law`` column names the guarantee: shards are balanced by bytes. Adding a shard reassigns
    all documents, so ``grown_shard`` cannot be predicted and is always null.
    """
    checksum = F.zeroifnull(F.crc32("text")).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", checksum, *sharding.document_metrics()
    )
    return sharding.assign_shards(docs, N_SHARDS).selectExpr(
        *("doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot"),
        *("CAST(NULL AS int) AS grown_shard", "n_tokens"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(pages, rules).drop("url")


def revisit_digests(records: DataFrame) -> DataFrame:
    """Return the outcome, merged headers and payload digest of each revisit in raw WARC records."""
    digest_cols = {
        "headers": F.to_json("headers"),
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_sha256": F.sha2("payload", 256),
    }
    resolved = revisits.resolve_revisits(warc.parse_records(records))
    return resolved.withColumns(digest_cols).drop("payload")


def token_digests(docs: DataFrame) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its ids and decoded output."""
    return _round_trip_digests(docs, bpe.round_trip(docs.sparkSession))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`token_digests` for all documents."""
    return token_digests(read_table(spark, data_dir, "documents"))


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_frequency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, count of per-source boilerplate lines, and filter verdict."""
    verdicts = line_frequency.evaluate_documents(
        read_table(spark, data_dir, "documents")
    )
    n_removed = F.size("removed_lines").cast("long")
    return verdicts.withColumn("n_removed_lines", n_removed).select(
        *("doc_id", *line_frequency.METRIC_COLUMNS, "base_failed", "kept"),
        *("n_removed_lines", "remaining_words", "depleted"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by a vote of its nearest labelled neighbours."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = neighbour_vote.score_documents(docs, fit_quality_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains the item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items)


def wavelet_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards to shared scratch storage, then read back and summarize each document."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    shards = token_shards.write_token_shards(docs, output_dir, END_OF_DOCUMENT_ID)
    return shards.documents(packed=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's stupid-backoff score from leave-one-out trigram counts."""
    scores = backoff.score_corpus(read_table(spark, data_dir, "documents"))
    count_names = ("n_unknown", "n_unigram_hits", "n_bigram_hits", "n_trigram_hits")
    match_counts = (
        F.col("matches")[n].alias(name) for n, name in enumerate(count_names)
    )
    return scores.select(
        "doc_id", "n_words", "log10_score", "perplexity", *match_counts
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's ``whitened`` value per leading ``component`` (1-based).

    Values are quantized by rounding down, and the model is fitted on the ``n`` distinct quantized
    vectors so that duplicates do not bias the components. ``deviation`` is the exact squared
    distance from their mean, times ``n`` squared, or null if that overflows a long.
    ``identity_error`` is measured on the whitened training vectors.
    """
    quantized = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * EMBEDDING_STEPS)
    )
    valid_df = read_table(spark, data_dir, "embeddings").filter(
        whitening.is_valid_vector()
    )
    quantized_df = valid_df.select("vec_id", quantized.alias("embedding"))
    train_df = materialize(quantized_df.select("embedding").distinct())
    model = whitening.fit_whitening(train_df, N_COMPONENTS)
    error = whitening.identity_error(whitening.whiten(train_df, model))

    whitened_df = whitening.whiten(quantized_df, model).select(
        "vec_id",
        "whitened",
        _sum_squared_deviations(train_df, model.n_vectors).alias("deviation"),
    )
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return whitened_df.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n_vectors).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        explained[F.col("pos")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def relational_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's multilingual token count and SHA-256 digests of its ids and bytes."""
    docs = read_table(spark, data_dir, "documents")
    return _round_trip_digests(docs, relational_bpe.round_trip(spark))


def repair_digests(
    turns: DataFrame, turns_per_part: int = conversations.PART_TURNS
) -> DataFrame:
    """Return each conversation's counts, audit and the SHA-256 of its repaired ``role:text`` lines.

    Partial hashes cannot be combined, so a long conversation's parts are streamed through a single
    hasher in order.
    """
    lines = F.expr("transform(turns, t -> t.role || ':' || t.text) AS lines")
    summary_cols = ["conv_id", *conversations.COUNTS, "audit"]
    repaired = conversations.repair_conversations(turns, turns_per_part).select(
        "*", lines
    )
    digest = F.sha2(F.array_join("lines", "\n"), 256).alias("repaired_sha256")
    unsplit = repaired.filter("is_whole").select(*summary_cols, digest)
    parts = repaired.filter("NOT is_whole").select(*summary_cols, "part", "lines")
    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return unsplit.union(
        ordered.mapInArrow(_merge_conversation_parts, unsplit.schema.toNullable())
    )


def _round_trip_digests(docs: DataFrame, round_trip: Column) -> DataFrame:
    ids_csv = F.array_join(F.col("coded.ids").cast("array<string>"), ",")
    return docs.select("doc_id", round_trip.alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def _sum_squared_deviations(train_df: DataFrame, n_vectors: int) -> Column:
    """Sum ``(n * x - S) ** 2`` exactly over ``embedding``; S is the sum of the training vectors."""
    exploded = train_df.select(F.posexplode("embedding"))
    totals = (
        exploded.groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20)"))).collect()
    )
    # Decompose S as n * quotient + remainder so intermediates overflow only if the result does.
    divmod_pairs = [divmod(int(total), n_vectors) for _, total in sorted(totals)]
    quotients, remainders = np.array(divmod_pairs, np.int64).reshape(-1, 2).T

    def sum_squares(centered: np.ndarray) -> np.ndarray:
        return ((n_vectors * centered - remainders) ** 2).sum(axis=1)

    @F.arrow_udf("long")
    def compute_deviation(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in rebatch_vectors(batches, len(divmod_pairs)):
            matrix = to_padded_matrix(vectors, len(divmod_pairs))
            centered = matrix - quotients
            exact = sum_squares(centered)
            approx = sum_squares(centered.astype(float))
            overflowed = ((centered < 0) != (matrix < quotients)).any(axis=1) | (
                exact < approx / 2
            )
            yield pa.array(exact, mask=overflowed)

    return compute_deviation("embedding")


def _merge_conversation_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        counts, audits = dict.fromkeys(conversations.COUNTS, 0), []
        hasher, separator = hashlib.sha256(), ""
        for (part,) in map(pa.RecordBatch.to_pylist, conv_parts):
            counts = {
                name: _try_add_long(total, part[name]) for name, total in counts.items()
            }
            audits.append(part["audit"])
            for line in part["lines"]:
                hasher.update(f"{separator}{line}".encode())
                separator = "\n"
        count_cols = {
            name: pa.array([total], pa.int64()) for name, total in counts.items()
        }
        string_cols = {
            "audit": ["".join(audits)],
            "repaired_sha256": [hasher.hexdigest()],
        }
        yield pa.record_batch({"conv_id": conv_id, **count_cols, **string_cols})


def _try_add_long(left: int | None, right: int | None) -> int | None:
    return (
        None
        if left is None or right is None or left + right >= 1 << 63
        else left + right
    )
