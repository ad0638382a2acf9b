"""Test per-host removal of frequent lines and filtering of documents that lose too much text."""

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from riskframe.llm import line_frequency
from riskframe.llm.line_frequency import QualityRules
from riskframe.operators import skew
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    generate_text,
)
from tests.support import index_by_key


def test_metrics_match_worked_example(spark):
    text = "a b c é# a b c\n<x>\n \n \n<x>\n<X>\u00a0y"
    (result,) = line_frequency.evaluate_documents(
        documents(spark, [(1, text)])
    ).collect()
    assert [result[name] for name in line_frequency.METRIC_COLUMNS] == [10, 19, 7, 1, 6]


def test_base_rules_at_boundary_values(spark):
    unique_words = [
        f"w{first}{second}" for first in "abcdefgh" for second in "abcdefgh"
    ]
    texts = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:25] + ["x"] * 25,
        unique_words[:25] + ["x"] * 26,
    ]
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    results = line_frequency.evaluate_documents(docs).orderBy("doc_id").collect()
    assert [(row.base_failed, row.kept) for row in results] == [
        (failed, not failed) for failed in (1, 0, 0, 1)
    ]


def test_removes_frequent_lines_per_host_and_drops_boilerplate_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "THIN_SHARD_ROWS", 2)
    banner = generate_text(0, 40, line_words=40)

    def make_page(seed: int, n_words: int = 60) -> str:
        banner_variant = (
            f"  {banner.upper()}\tpage {seed % 10}\r"
            if seed % 2
            else f"{banner} page 0"
        )
        return f"{banner_variant}\n\n{generate_text(seed, n_words)}"

    over_limit = [(n, make_page(n), None) for n in range(1, 5)]
    half_banner = (5, make_page(5, 42), None)
    mostly_banner = (6, make_page(6, 41), None)
    at_limit = [
        (n, f"{make_page(n, 90)}\n{banner} page 0", "other") for n in range(10, 15)
    ]
    duplicates = [(20, generate_text(20, 60), "other")] * 9
    under_limit = [(30, make_page(1), "third"), (6, make_page(6, 41), "third")]
    rows = [
        *over_limit,
        half_banner,
        mostly_banner,
        *at_limit,
        *duplicates,
        *under_limit,
        (None, None, None),
    ]

    cleaned = line_frequency.clean_documents(documents(spark, rows, clashing=True))

    stripped = [
        (n, text.split("\n", 1)[1], host)
        for n, text, host in [*over_limit, half_banner]
    ]
    expected = documents(
        spark, stripped + at_limit + duplicates + under_limit, clashing=True
    )
    assert cleaned.columns == expected.columns
    assert to_sorted_tuples(cleaned) == to_sorted_tuples(expected)


@pytest.mark.parametrize(("highest", "removed"), [(1_000, [0]), (9, [0, 1])])
def test_line_limit_scales_with_host_size_up_to_cap(spark, highest, removed):
    doc_lines = [
        ["in eleven"] * (n < 11) + ["in ten"] * (n < 10) + [generate_text(n, 9)]
        for n in range(100)
    ]
    docs = documents(
        spark, [(n, "\n".join(lines)) for n, lines in enumerate(doc_lines)]
    )
    rules = QualityRules(line_share=0.1, highest_line_limit=highest)
    results = index_by_key(
        line_frequency.evaluate_documents(docs, rules=rules), "doc_id"
    )
    assert results[0]["removed_lines"] == removed


def test_empty_table(spark):
    assert line_frequency.clean_documents(documents(spark, [])).isEmpty()


def reference_verdicts(rows: list[tuple]) -> list[tuple]:
    def split_words(text: str) -> list[str]:
        return re.findall(r"[^\x20\x09-\x0D]+", text)

    def normalise_lines(text: str | None) -> list[tuple]:
        normalised = re.sub("[0-9]", "0", (text or "").lower())
        return [tuple(split_words(line)) for line in normalised.split("\n")]

    distinct_host_texts = {(host, text) for _, text, host in rows}
    line_counts = Counter(
        (host, line)
        for host, text in distinct_host_texts
        for line in set(normalise_lines(text))
    )
    results = []
    for doc_id, text, host in rows:
        words, lines = split_words(text or ""), normalise_lines(text)
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated = {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
        removed = [
            i for i, line in enumerate(lines) if line and line_counts[host, line] > 5
        ]
        is_depleted = 2 * sum(len(lines[i]) for i in removed) > len(words)
        is_kept = (
            len(words) >= 50 and 2 * len(repeated) <= len(words) and not is_depleted
        )
        results.append(
            (doc_id, len(words), len(repeated), removed, is_depleted, is_kept)
        )
    return results


def test_duplicates_across_hosts_match_reference(spark):
    rng = random.Random(6)
    templates = [generate_text(900 + n, 30, line_words=30) for n in range(12)]
    texts = [
        "\n".join([*rng.sample(templates, n % 4), generate_text(n, 20 + n)])
        for n in range(80)
    ]
    hosts = ["large"] * 10 + ["medium"] * 2 + ["small", None]
    rows = [(100 + n, rng.choice(texts), rng.choice(hosts)) for n in range(300)]
    rows += [(*row, "odd") for row in EDGE_CASE_DOCUMENTS]

    results = line_frequency.evaluate_documents(documents(spark, rows))

    expected = reference_verdicts(rows)
    columns = "doc_id", "n_words", "n_repeat_words", "removed_lines", "depleted", "kept"
    assert to_sorted_tuples(results.select(*columns)) == to_sorted_tuples(expected)
    text_outcomes = {(text, result[-1]) for (_, text, _), result in zip(rows, expected)}
    assert len(text_outcomes) > len({text for text, _ in text_outcomes})


def test_peak_memory_is_bounded_for_long_text():
    texts = pa.array([" ".join([generate_text(1, 100_000, line_words=100_000)] * 10)])
    tracemalloc.start()
    (profiles,) = line_frequency._profile_batches([texts])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert profiles[0]["n_repeat_words"].as_py() == 1_000_000
    assert peak < 12 * texts.nbytes


def test_trigrams_do_not_collide_with_large_vocabulary():
    text = " ".join(map(str, [*range(2_200_000), 7, 8, 9]))
    assert line_frequency._count_repeated_words(pa.array(["7 8", text])).tolist() == [
        0,
        6,
    ]


def test_trigrams_do_not_cross_document_boundaries():
    texts = pa.array(["a b c x a b", "c", "", "a a a a"])
    assert line_frequency._count_repeated_words(texts).tolist() == [0, 0, 0, 4]
