"""Test queries against their SQL equivalents on sample, edge-case and empty tables."""

import pyarrow.parquet as pq
import pytest

from riskframe.llm import queries, queries_sql
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.llm.test_url_filter import EDGE_CASE_URLS
from tests.support import assert_same_rows, data_dir, run_duckdb_sql

SQL_DEFINITIONS = {
    name.lower(): sql for name, sql in vars(queries_sql).items() if name.isupper()
}


@pytest.fixture(scope="module")
def corpora(spark, tmp_path_factory) -> dict[str, str]:
    rows_with_footer = [
        (100 + n, f"{generate_text(n, 10 * n)}\n{generate_text(99, 40)}", "src")
        for n in range(20, 27)
    ]
    tables = {
        "documents": documents(spark, EDGE_CASE_DOCUMENTS + rows_with_footer),
        "benchmark": documents(
            spark, EDGE_CASE_DOCUMENTS[:8] + EDGE_CASE_DOCUMENTS[10:15]
        ).toDF("item_id", "text", "x"),
        "pages": documents(spark, list(enumerate(EDGE_CASE_URLS))).toDF(
            "page_id", "url", "html"
        ),
    }
    corpus_dirs = {name: tmp_path_factory.mktemp(name) for name in ("odd", "empty")}
    for name, df in tables.items():
        pq.write_table(df.toArrow(), corpus_dirs["odd"] / f"{name}.parquet")
        pq.write_table(df.limit(0).toArrow(), corpus_dirs["empty"] / f"{name}.parquet")
    return {
        "sample": data_dir("sf0.01"),
        **{name: str(path) for name, path in corpus_dirs.items()},
    }


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
@pytest.mark.parametrize("corpus", ["odd", "sample", "empty"])
def test_query_matches_reference_sql(spark, corpora, name, corpus):
    corpus_dir = corpora[corpus]
    assert_same_rows(
        getattr(queries, name)(spark, corpus_dir),
        run_duckdb_sql(SQL_DEFINITIONS[name], corpus_dir),
    )
