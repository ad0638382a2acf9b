"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and Golay-code fuzzy keys.

Texts are scanned once. Identical fingerprints are then deduplicated, so exact duplicates add no
comparison cost. Distinct fingerprints that share a key are compared in tiles of bounded size, and
each task emits only the edges needed to preserve the connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm import golay
from riskframe.llm.batches import sizes_to_offsets, chunk_ranges
from riskframe.llm.frames import (
    document_key,
    build_key_table,
    with_document_key,
    salted_join,
    with_row_ids,
)
from riskframe.operators import skew
from riskframe.operators.arrays import flatten_values, row_lengths
from riskframe.operators.components import (
    EDGE_SCHEMA,
    contract_to_stars,
    connected_components,
)
from riskframe.session import materialize, get_parallelism

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Fingerprints per side of a tile, and the number of shingles and pairs a task processes per batch.
BLOCK_FINGERPRINTS = 512
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 19


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half of the space-joined shingles, including duplicates. A text shorter
    than a shingle is treated as one shingle. Null texts and texts with no words hash to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [_simhash(text.as_py() or b"", shingle_words) for text in texts]
        return pa.array(values, pa.int64())

    return simhash((F.col(text) if isinstance(text, str) else text).cast("binary"))


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    All fingerprints within Hamming distance ``max_distance`` are connected, with no false
    negatives. ``component_id`` is the smallest id in the row's connected component, and is null
    only if every id in the component is null. Texts with no words are clustered like any other.
    Clustering depends only on the full text, regardless of length, so an id with dissimilar texts
    appears in multiple components. Other columns are ignored, and empty input gives empty output.
    """
    clusters = _assign_clusters(docs, shingle_words, max_distance)
    return clusters.selectExpr(
        "document.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one unchanged row from each cluster found by :func:`cluster_near_duplicates`.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by text digest,
    then by the remaining columns.

    Duplicates may stop matching after different lines are removed from them. If ``originals`` is
    provided, each row also inherits the edges of its original text, as long as its id has exactly
    one original version and that version contains all of the row's lines.
    """
    clusters = _assign_clusters(docs, shingle_words, max_distance, originals)
    doc_counts = materialize(clusters.groupBy("document", "keeper").count())
    keyed_docs = with_document_key(docs)
    duplicate_keys = build_key_table(
        doc_counts.filter("document != keeper OR count > 1")
    )
    deduplicated = keyed_docs.join(duplicate_keys, "document", "left_anti")
    tied_docs = doc_counts.filter("document = keeper AND count > 1")
    if not tied_docs.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("document").orderBy(F.to_json("row"))
        )
        ranked = keyed_docs.join(
            build_key_table(tied_docs), "document", "left_semi"
        ).withColumn("copy", row_number)
        deduplicated = deduplicated.union(ranked.filter("copy = 1").drop("copy"))
    return deduplicated.select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return enough edges to connect all near-duplicates in a column of distinct fingerprints."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the keys guarantee distances from 0 to {golay.MAX_DISTANCE} only"
        )
    # Each fingerprint explodes into many keys, so these small partitions must not be coalesced.
    repartitioned = fingerprints.repartition(
        get_parallelism(fingerprints.sparkSession), fingerprints[0]
    )
    keyed = repartitioned.mapInArrow(_explode_fuzzy_keys, "key long, fingerprint long")
    buckets = materialize(keyed.groupBy("key").count().filter("count > 1"))
    hot_keys = skew.Shards(buckets, ["key"], skew.THIN_SHARD_ROWS, counted="count")
    # Force a sort-merge join: Spark estimates one key per fingerprint and would broadcast them.
    blocks = (
        hot_keys.join(keyed, buckets.hint("merge"), "fingerprint")
        .withColumn("n_blocks", F.ceil(F.col("count") / BLOCK_FINGERPRINTS))
        .groupBy(
            "key", "n_blocks", F.expr("pmod(hash(fingerprint), n_blocks) AS block")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    low_blocks = blocks.selectExpr(
        "key",
        "block AS low",
        "explode(sequence(block, n_blocks - 1)) AS high",
        "members AS lows",
    )
    high_blocks = blocks.selectExpr(
        "key", "explode(sequence(0, block)) AS low", "block AS high", "members AS highs"
    )
    tiles = low_blocks.join(high_blocks.hint("merge"), ["key", "low", "high"]).select(
        "lows", "highs"
    )
    return tiles.mapInArrow(partial(_verify_tiles, max_distance), EDGE_SCHEMA)


def _assign_clusters(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and canonical key (``keeper``)."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    line_hashes = F.transform(
        F.split("text", "\n"), lambda line: F.xxhash64(line)
    ).alias("lines")
    hashed_docs = with_row_ids(
        docs.select(
            document_key(), fingerprint_col, *([line_hashes] if originals else [])
        )
    )
    sort_key = F.struct(F.isnull("document.doc_id").alias("has_no_id"), "document")
    aggregates = F.min(sort_key).alias("claim"), F.count("*").alias("n_rows")
    fingerprint_stats = materialize(hashed_docs.groupBy("fingerprint").agg(*aggregates))

    fingerprints = fingerprint_stats.select("fingerprint")
    if originals:
        original_edges = _link_original_fingerprints(
            hashed_docs,
            originals.select(
                "doc_id", F.struct(fingerprint_col, line_hashes).alias("version")
            ),
        )
        fingerprints = fingerprints.union(original_edges.select("original")).distinct()
    edges = find_near_duplicate_edges(fingerprints, max_distance)
    components = connected_components(
        edges.union(original_edges) if originals else edges
    )
    clustered = fingerprint_stats.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered = materialize(
        clustered.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical_key = F.min("claim")["document"].alias("keeper")
    canonical_docs = clustered.groupBy("root").agg(
        canonical_key, F.count("*").alias("n_members")
    )
    assignments = salted_join(
        clustered, canonical_docs, ["root"], "fingerprint", counted="n_members"
    )
    assignments = assignments.select("fingerprint", "keeper", "n_rows")
    return salted_join(
        hashed_docs, assignments, ["fingerprint"], "row_id", counted="n_rows"
    )


def _link_original_fingerprints(
    hashed_docs: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return edges from each row's ``fingerprint`` to its ``original``, where the two differ."""
    version_bounds = F.min("version").alias("first"), F.max("version").alias("last")
    unambiguous = (
        materialize(versions)
        .groupBy("doc_id")
        .agg(*version_bounds)
        .filter("first = last")
    )
    current = hashed_docs.select("document.doc_id", "fingerprint", "lines", "row_id")
    joined = salted_join(current, unambiguous.drop("last"), ["doc_id"], "row_id")
    subset_matches = joined.filter("size(array_except(lines, first.lines)) = 0")
    edges = subset_matches.select(
        "fingerprint", F.col("first.fingerprint").alias("original")
    )
    return materialize(edges.filter("fingerprint != original").distinct())


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        stop = min(start + _SHINGLE_BATCH_SIZE, n_shingles)
        shingles = map(
            b" ".join, zip(*(words[start + i : stop + i] for i in range(width)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _explode_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    code = golay.GolayCode()
    for batch in batches:
        keys, fingerprints = code.fuzzy_keys(batch.column(0).to_numpy())
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints})


def _verify_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in batches:
        lows = flatten_values(tiles["lows"])
        highs = flatten_values(tiles["highs"])
        n_lows = row_lengths(tiles["lows"])
        n_highs = row_lengths(tiles["highs"])
        # Compare each fingerprint in `lows` with the slice of `highs` from the same tile.
        high_starts = sizes_to_offsets(n_highs)[:-1].repeat(n_lows)
        pair_counts = n_highs.repeat(n_lows)
        star_edges = []
        for start, stop in chunk_ranges(pair_counts, _PAIR_BATCH_SIZE):
            sizes = pair_counts[start:stop]
            pair_starts = sizes_to_offsets(pair_counts[start:stop])
            shifts = (high_starts[start:stop] - pair_starts[:-1]).repeat(sizes)
            left = lows[start:stop].repeat(sizes)
            right = highs[np.arange(pair_starts[-1]) + shifts]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            star_edges.append(
                contract_to_stars(
                    pa.table({"node": left[is_match], "neighbour": right[is_match]})
                )
            )
        if star_edges:
            yield from contract_to_stars(pa.concat_tables(star_edges)).to_batches()
