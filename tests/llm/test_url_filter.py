"""Test trie and join URL matching against a brute-force reference. All URLs are synthetic."""

import random
import re

import pytest

from riskframe.llm import url_filter
from tests.llm.support import to_sorted_tuples, with_conflicting_columns

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "a.net/x",
        "://",
        "http://net",
        "http://net/",
        "http://NET/A",
        "http://anet/",
    ),
    *(
        "http://a.net?x=/a/",
        "http://a.net#/a/",
        "http://a.net:80/",
        "http://a.net./",
        "x://.net/",
    ),
    *(
        "http://Ä.net/a\nb",
        "a://b://a.net/",
        "http://a.net/" + "a/" * 20_000,
        "http://net/",
    ),
]


def reference_url_verdict(url: str | None, rules: list[tuple], default: str) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in (
            (h.lower(), p or "", v) for h, p, v in rules if h and v
        )
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize("max_trie_nodes", [url_filter.MAX_TRIE_NODES, 0])
def test_applies_longest_matching_rule(spark, max_trie_nodes):
    rng = random.Random(2)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "B", "ab"], k=rng.randint(0, 3)) + ["net"])
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(0, 5)))

    rules = [
        (*generate_host_and_path(), rng.choice(url_filter.VERDICTS)) for _ in range(150)
    ]
    rules += [
        ("a.net", None, "allow"),
        (None, "/", "allow"),
        ("", "", "allow"),
        ("net", "", None),
    ]
    urls = EDGE_CASE_URLS + [
        "https://{}{}?q=/a".format(*generate_host_and_path()) for _ in range(1_500)
    ]
    verdicts_df = url_filter.apply_url_rules(
        spark.createDataFrame(zip(urls), "url string"),
        spark.createDataFrame(rules, url_filter.RULE_SCHEMA),
        default="block",
        max_trie_nodes=max_trie_nodes,
    )
    assert to_sorted_tuples(verdicts_df) == to_sorted_tuples(
        [reference_url_verdict(url, rules, "block") for url in urls]
    )


def test_breaks_ties_by_longer_host_then_block_verdict(spark):
    rules = [("org", "/a/", "block"), ("a.org", "/", "allow")]
    rules += [("b.org", "/", verdict) for verdict in url_filter.VERDICTS]
    pages_df = spark.createDataFrame(
        zip(["http://a.org/a/", "http://b.org/", None]), "url string"
    )
    pages_df = with_conflicting_columns(pages_df)
    allowed_df = url_filter.filter_allowed_pages(
        pages_df, spark.createDataFrame(rules, url_filter.RULE_SCHEMA)
    )
    assert allowed_df.columns == pages_df.columns
    assert to_sorted_tuples(allowed_df) == to_sorted_tuples(
        pages_df.filter("NOT url <=> 'http://b.org/'")
    )


def test_empty_inputs_conflicting_columns_and_unknown_verdicts(spark):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([("http://a.org/",)], "url string")
    )
    rules_df = spark.createDataFrame([("org", "/", "deny")], url_filter.RULE_SCHEMA)
    (page,) = url_filter.apply_url_rules(pages_df, rules_df.limit(0)).collect()
    assert (page.host, page.rule, page.verdict, page.row) == (
        "a.org",
        None,
        "allow",
        "extra",
    )
    assert url_filter.apply_url_rules(pages_df.limit(0), rules_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="1 rules have a verdict"):
        url_filter.apply_url_rules(pages_df, rules_df)
