"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages but the last preserve their input columns. To write the tokens to a new directory::

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import bpe, decontamination, line_frequency, neighbour_vote, simhash
from riskframe.llm.frames import sanitize_text
from riskframe.llm.queries import fit_quality_model, read_table
from riskframe.session import build_session, new_scratch_path
from riskframe.sources.files import Folder

# Marker file that records which input directory a work directory's stages were built from.
_TABLES_FILE = "_TABLES"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop null, short, repetitive and heavily stripped texts.

    Texts are never truncated, duplicate rows get the same result, and null sources form their own
    group. Other columns pass through regardless of name. Empty input returns an empty DataFrame.
    """
    cleaned_df = line_frequency.clean_documents(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the nearest-neighbour classifier; keep all if there are no labels.

    The model is trained on the raw documents, since the quality rules remove many negative
    examples. Null or empty texts get the overall majority label, long texts are not truncated, and
    duplicate rows get the same result. Retained rows are unchanged, whatever their schema. Empty
    input returns an empty DataFrame.
    """
    return neighbour_vote.filter_accepted_documents(
        docs, fit_quality_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Rows whose raw texts match stay in one cluster even if cleaning removed different lines. Null
    and empty texts form one cluster, long texts are hashed in full, null ids sort last, and
    identical rows are deduplicated. Retained rows are unchanged, whatever their schema. Empty
    input returns an empty DataFrame.
    """
    raw_df = read_table(spark, sf_dir, "documents")
    return simhash.drop_near_duplicates(
        docs, shingle_words=3, max_distance=3, originals=raw_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text, regardless of length.

    Null and empty texts are kept. Duplicate rows and rows with null ids are filtered on their text
    alone. Retained rows are unchanged, whatever their schema. Empty input returns an empty
    DataFrame.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ``ids`` and flag whether they decode back to its text.

    Null or empty texts produce no tokens, and long texts are not truncated. Duplicate rows and null
    ids are kept, and other columns are dropped. Empty input returns an empty DataFrame.
    """
    encoded_df = docs.select("doc_id", "text", bpe.round_trip(spark).alias("coded"))
    return encoded_df.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        "coded.ids",
        (F.col("coded.decoded") == sanitize_text()).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in ``work_dir``.

    ``work_dir`` defaults to a new scratch path in the shared directory. Passing that of an
    interrupted run resumes after its last completed stage, so the input tables must not have
    changed. Raises ``ValueError`` if that run used a different input directory.
    """
    work_folder = Folder(spark, work_dir or new_scratch_path(spark, "corpus"))
    input_url = Folder(spark, sf_dir).url
    if not work_folder.holds(_TABLES_FILE):
        work_folder.create_text(_TABLES_FILE, input_url)
    if (recorded_url := work_folder.read_text(_TABLES_FILE)) != input_url:
        raise ValueError(f"{work_folder.url} holds the stages of {recorded_url}")

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        success_marker = f"_finished/{name}"
        if not work_folder.holds(success_marker):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{work_folder.url}/{attempt_dir}")
            work_folder.create_text(success_marker, attempt_dir)
        docs = spark.read.parquet(
            f"{work_folder.url}/{work_folder.read_text(success_marker)}"
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder of documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    parser.add_argument(
        "--work-dir", help="shared folder for the stages; name it again to resume"
    )
    args = parser.parse_args()
    run(build_session(), args.tables, args.work_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
