"""Test the pipeline on the sample corpus with injected test cases, and on an empty table."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir

BANNER = "Subscribe to our made-up newsletter"


@pytest.fixture
def tables(tmp_path):
    for name in ("documents", "labels", "benchmark"):
        shutil.copyfile(
            f"{data_dir('sf0.01')}/{name}.parquet", tmp_path / f"{name}.parquet"
        )
    return tmp_path


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(
    spark, tables, tokenizer
):
    high_quality_ids = {
        row["doc_id"] for row in load_sample_table("labels") if row["quality"]
    }
    sample = [
        row["text"]
        for row in load_sample_table("documents")
        if row["doc_id"] in high_quality_ids
    ]
    # Reverse the word order of distinct high-quality texts to get clean texts not in any table.
    distinct_texts = {
        text[200:260]: text for text in sample if 2_000 < len(text) < 3_000
    }
    clean_texts = [
        " ".join(reversed(text.split())) for text in distinct_texts.values()
    ][:20]
    leaked_text = load_sample_table("benchmark")[0]["text"]
    cases_by_stage = {
        "quality_rules": {100: "too short", 101: "again and " * 100},
        "quality_classifier": {102: clean_texts[0].replace(" ", "### ")},
        "near_duplicates": {
            103: clean_texts[1],
            104: clean_texts[2].replace(" ", "  "),
        },
        "decontamination": {105: f"{clean_texts[3][:1_000]}\n{leaked_text}"},
    }
    texts = [
        (doc_id, f"{text}\n{BANNER}") for doc_id, text in enumerate(clean_texts, 20)
    ]
    texts += [
        case for cases in cases_by_stage.values() for case in cases.items()
    ] + EDGE_CASE_DOCUMENTS
    rows = [(doc_id, text, None, "site", 0) for doc_id, text in texts]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = with_conflicting_columns(spark.createDataFrame(rows, schema))
    expected_dtypes, expected_ids = docs.dtypes, set(range(20, 40)) | set(
        range(100, 106)
    )

    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage_input = docs.collect()
        stage(spark, docs, str(tables)).write.parquet(str(tables / name))
        docs = spark.read.parquet(str(tables / name))
        expected_ids -= cases_by_stage.get(name, {}).keys()
        assert {
            row.doc_id for row in docs.filter("doc_id >= 20").collect()
        } == expected_ids

    assert sorted(
        row.text for row in stage_input if row.doc_id in expected_ids
    ) == sorted(clean_texts)
    assert len({row.text for row in stage_input}) == len(stage_input)
    assert all(row.n_chars == len(row.text) for row in stage_input)
    token_ids = [
        tokenizer.encode(row.text, add_special_tokens=False).ids for row in stage_input
    ]
    assert sorted(row.ids for row in docs.filter("round_trips").collect()) == sorted(
        token_ids
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tables, monkeypatch):
    calls, work_dir = [], str(tables / "work")

    def filter_long_documents(spark, docs, sf_dir):
        calls.append("keep_long")
        return docs.filter("n_chars > 500")

    def fail_once(spark, docs, sf_dir):
        calls.append("stop_once")
        return docs.selectExpr(
            f"IF({len(calls) == 2}, raise_error('made-up stop'), doc_id) AS id"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", filter_long_documents), ("second", fail_once)],
    )
    with pytest.raises(Exception, match="made-up stop"):
        corpus_pipeline.run(spark, str(tables), work_dir)
    resumed = corpus_pipeline.run(spark, str(tables), work_dir)

    assert calls == ["keep_long", "stop_once", "stop_once"]
    expected_ids = [
        row["doc_id"] for row in load_sample_table("documents") if row["n_chars"] > 500
    ]
    assert sorted(row.id for row in resumed.collect()) == sorted(expected_ids)
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run(spark, data_dir("sf0.001"), work_dir)


def test_empty_corpus(spark, tables):
    schema = pq.read_schema(tables / "documents.parquet")
    pq.write_table(pa.Table.from_pylist([], schema), tables / "documents.parquet")
    tokens = corpus_pipeline.run(spark, str(tables))
    assert (tokens.columns, tokens.count()) == (
        ["doc_id", "n_tokens", "ids", "round_trips"],
        0,
    )
