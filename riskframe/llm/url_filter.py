"""URL allowlists and blocklists using a broadcast trie of reversed host labels and path segments.

The rule ``example.net/en/`` is stored at ``net``, ``example``, ``/``, ``en/``. A lookup traverses
the URL's host labels and, from each label, its path segments. A rule therefore matches its host
and all subdomains whenever its path is a prefix of the URL's path.
"""

import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import salted_join, sanitize_text, with_row_ids

VERDICTS = ("allow", "block")
RULE_SCHEMA = "host string, path string, verdict string"

# A trie of this size uses about 150 MB per Python worker. Long rules count as additional nodes.
MAX_TRIE_NODES = 500_000
_NODE_CHARACTERS = 100

# Match fields are in precedence order, so the maximum match has the highest priority.
_MATCH_SCHEMA = "length int, host_length int, verdict string, rule string"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)

# Sentinel key for a node's rules, which are indexed by the path text after their last slash.
_RULES_KEY = None
_AFTER_SLASH = re.compile("(?<=/)")


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://``, and the path up to ``?`` or ``#``.

    Ports and percent-encoding are preserved. Both values are empty if the URL has no ``://``.
    """
    pattern = "://([^/?#]*)([^?#]*)"
    host, path = (
        F.regexp_extract(sanitize_text(url), pattern, group) for group in (1, 2)
    )
    return _lower_ascii(host), path


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = "allow",
    max_trie_nodes: int = MAX_TRIE_NODES,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and the ``verdict`` to every row of ``pages``.

    ``rules`` must follow ``RULE_SCHEMA``. The longest matching rule applies; ties prefer the longer
    host, then block over allow. Unmatched URLs, including nulls, get a null rule and the
    ``default`` verdict. A rule with no path matches all paths, a rule with no host or verdict is
    ignored, and an unknown verdict raises ``ValueError``. Duplicate rows are preserved, and
    existing columns with any of the four output names are overwritten. URLs are never truncated.
    Empty ``pages`` gives empty output, and with empty ``rules`` every page gets the default.

    If the trie would exceed ``max_trie_nodes``, matching falls back from a broadcast to a join,
    with the same result.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    entries = _build_rule_entries(rules)
    nodes_per_rule = F.regexp_count(F.concat("rule_host", "folder"), F.lit("[./]")) + 2
    nodes_per_rule += F.floor(F.col("match.length") / _NODE_CHARACTERS)
    is_unknown = ~F.col("match.verdict").isin(*VERDICTS)
    n_nodes, n_unknown = entries.agg(
        F.zeroifnull(F.sum(nodes_per_rule)), F.count_if(is_unknown)
    ).first()
    if n_unknown:
        raise ValueError(
            f"{n_unknown} rules have a verdict that is not one of {VERDICTS}"
        )

    host, path = parse_host_and_path(url)
    urls = pages.select(
        F.struct("*").alias("row"), host.alias("host"), path.alias("path")
    )
    find_matches = _match_in_trie if n_nodes <= max_trie_nodes else _match_by_join
    row = (
        F.col("row")
        .withField("host", F.col("host"))
        .withField("path", F.col("path"))
        .withField("rule", F.col("match.rule"))
        .withField("verdict", F.coalesce("match.verdict", F.lit(default)))
    )
    return find_matches(urls, entries).select(row.alias("row")).select("row.*")


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, url: str = "url", **options
) -> DataFrame:
    """Return the rows of ``pages`` allowed by :func:`apply_url_rules`, unchanged."""
    nested_pages = pages.select(F.struct("*").alias("page"), F.col(url).alias("url"))
    return (
        apply_url_rules(nested_pages, rules, **options)
        .filter("verdict = 'allow'")
        .select("page.*")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _path_directory(path: Column) -> Column:
    """Return the path up to and including its last slash."""
    return F.regexp_extract(path, "(?s)^(.*/)?", 1)


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    """Return each valid rule's trie key (``rule_host``, ``folder``), ``tail`` and ``match``."""
    host = _lower_ascii(sanitize_text("host"))
    path = sanitize_text("path")
    rule = F.concat(host, path)
    match = F.struct(F.length(rule), F.length(host), "verdict", rule).cast(
        f"struct<{_MATCH_SCHEMA}>"
    )
    is_valid = (
        (host != "")
        & F.col("verdict").isNotNull()
        & ((path == "") | path.startswith("/"))
    )
    return rules.filter(is_valid).select(
        host.alias("rule_host"),
        _path_directory(path).alias("folder"),
        F.substring_index(path, "/", -1).alias("tail"),
        match.alias("match"),
    )


def _build_trie(entries: Iterable[tuple]) -> dict:
    trie: dict = {}
    for host, folder, tail, match in entries:
        node = trie
        for key in [*reversed(host.split(".")), *_AFTER_SLASH.split(folder)[:-1]]:
            node = node.setdefault(key, {})
        matches_by_tail = node.setdefault(_RULES_KEY, {}).setdefault(len(tail), {})
        matches_by_tail[tail] = max(tuple(match), matches_by_tail.get(tail, ()))
    return trie


def _iter_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple]:
    host_node = trie
    segments = _AFTER_SLASH.split(path)
    for label in reversed(host.split(".")):
        if (node := (host_node := host_node.get(label))) is None:
            return
        for segment in segments:
            for length, matches_by_tail in node.get(_RULES_KEY, {}).items():
                if segment[:length] in matches_by_tail:
                    yield matches_by_tail[segment[:length]]
            if (node := node.get(segment)) is None:
                break


def _match_in_trie(urls: DataFrame, entries: DataFrame) -> DataFrame:
    broadcast_trie = urls.sparkSession.sparkContext.broadcast(
        _build_trie(entries.collect())
    )

    @F.arrow_udf(_MATCH_SCHEMA)
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        trie = broadcast_trie.value
        pairs = zip(hosts.to_pylist(), paths.to_pylist())
        matches = [
            max(_iter_matching_rules(trie, host, path), default=None)
            for host, path in pairs
        ]
        return pa.array(matches, _MATCH_ARROW_TYPE)

    return urls.withColumn("match", longest_match("host", "path"))


def _match_by_join(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """Explode each URL into host suffixes and path prefixes, and join them against the rules."""
    urls = with_row_ids(urls)
    depths_expr = "sequence(1, regexp_count(host, '[.]') + 1)"
    host_suffixes = F.expr(
        f"transform({depths_expr}, depth -> substring_index(host, '.', -depth))"
    )
    candidates = urls.select(
        "row_id", "path", F.explode(host_suffixes).alias("rule_host")
    )

    rules = entries.groupBy("rule_host", F.concat("folder", "tail").alias("prefix"))
    rules = rules.agg(F.max("match").alias("match"))
    prefix_lengths = rules.groupBy("rule_host").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    prefixes = F.transform("lengths", lambda length: F.left("path", length))
    candidates = salted_join(candidates, prefix_lengths, ["rule_host"], "row_id")
    candidates = candidates.select(
        "row_id", "rule_host", F.explode(prefixes).alias("prefix")
    )
    matches = salted_join(candidates, rules, ["rule_host", "prefix"], "row_id")
    return urls.join(
        matches.groupBy("row_id").agg(F.max("match").alias("match")), "row_id", "left"
    )
