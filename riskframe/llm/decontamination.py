"""Benchmark decontamination: find short test items inside long documents, with built-in functions.

The containment of an item in a document is the fraction of its shingles found in that document. The
Jaccard similarity of such a pair is tiny, so MinHash has to be tuned to the set sizes, which is
done by partitioning the sets by size (Zhu et al., "LSH Ensemble", 2016).

Items are partitioned by size at powers of two. An item's sketch holds its smallest hashes, with
those unique to the item first. The partition's maximum size determines the sketch length, chosen
so that any document containing the item must match several of those hashes. The largest hash in a
partition's sketches is its ceiling. A document's sketch holds all its hashes up to the highest
ceiling among the partitions whose items it is long enough to contain. Pairs with enough sketch
overlap become candidates and are verified against the actual shingles. Unlike LSH banding, this
produces no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm import bloom
from riskframe.llm.frames import (
    document_key,
    build_key_table,
    with_document_key,
    salted_join,
    sanitize_text,
)
from riskframe.operators import skew
from riskframe.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana and ideographs.
UNSPACED_SCRIPTS = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{3400}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{323AF}"
)

# Listing a-z first lets most letters skip the slower Unicode category lookups.
_WORD = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPTS}]]]+|[\p{{L}}\p{{M}}\p{{N}}]"

# Extra hashes per sketch, beyond the number a containing document may be missing. This prevents a
# common phrase in an item from generating a candidate pair by itself.
SPARE_HASHES = 3

# Indexes with up to this many hashes are broadcast. For larger ones, a Bloom filter is broadcast
# instead, and only the shingles that pass it are shuffled.
MAX_BROADCAST_HASHES = 1_000_000

# The items themselves are broadcast only if their shingle text also fits within this size.
MAX_BROADCAST_BYTES = 32 << 20


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return one row per (document, test item) pair with containment of at least ``threshold``.

    ``items`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, ``item_shingles`` (the
    item's distinct shingle count), ``shared_shingles`` and their ratio, ``containment``.

    Words are lowercased runs of letters, marks and digits, so matching ignores formatting and
    punctuation. In ``UNSPACED_SCRIPTS`` each character is a word. An item shorter than
    ``shingle_words`` becomes a single shorter shingle and matches wherever it appears verbatim.
    Null texts and texts without words never match, and long texts are not truncated. Rows are
    deduplicated by id and text, while identical items with different ids are each reported. Null
    ids are preserved, other columns are ignored, and the result is empty if either input is empty.
    """
    matches = _find_contained_items(docs, items, threshold, shingle_words)
    containment = (F.col("shared_shingles") / F.col("item_shingles")).alias(
        "containment"
    )
    return matches.select(
        "document.doc_id",
        "item.item_id",
        "item_shingles",
        "shared_shingles",
        containment,
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` not flagged by :func:`find_contamination`, unchanged."""
    contaminated = build_key_table(
        _find_contained_items(docs, items, threshold, shingle_words)
    )
    return (
        with_document_key(docs)
        .join(contaminated, "document", "left_anti")
        .select("row.*")
    )


def _find_contained_items(
    docs: DataFrame, items: DataFrame, threshold: float, width: int
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    docs = docs.select(document_key(), "text")
    item_key = F.struct("item_id", F.sha2("text", 256).alias("digest")).alias("item")
    item_width = F.least(F.size("words"), F.lit(width))
    shingles = materialize(
        _explode_shingles(items.select(item_key, "text"), item_width, width).distinct()
    )
    widths = sorted(
        row.width for row in shingles.select("width").distinct().collect()
    ) or [width]
    shingles = salted_join(shingles, shingles.groupBy("hash").count(), ["hash"], "item")
    # Sort frequent shingles last, or any document with template text would pair with every item
    # that uses the template.
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "hash", "shingle")))
    items = materialize(
        shingles.groupBy("item").agg(
            sorted_shingles.alias("set"), F.count("*").alias("item_shingles")
        )
        # Round first so floating-point error cannot push a product like 0.8 * 15 above an integer.
        .withColumn("needed", F.ceil(F.round(F.col("item_shingles") * threshold, 9)))
    )
    return _verify_candidates(
        docs,
        items,
        materialize(_find_candidate_pairs(docs, items, threshold, widths)),
        widths,
    )


def _explode_document_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Apply :func:`_explode_shingles` for every shingle width used by the items."""
    width_col = F.explode(F.lit(list(widths))) if len(widths) > 1 else F.lit(widths[0])
    return _explode_shingles(docs, width_col, max(widths))


def _explode_shingles(texts: DataFrame, width: Column, max_width: int) -> DataFrame:
    """Return one row per ``shingle``, with its ``hash``, ``width`` and the text's ``n_shingles``.

    The hash is computed from the words, so the shingle string is only built if the plan needs it.
    """
    keys = texts.drop("text").columns
    tokens = F.regexp_extract_all(F.lower(sanitize_text()), F.lit(_WORD), 0)
    # Use a generator to evaluate the expression once; the optimiser might inline a plain column.
    tokenized = texts.select(*keys, F.explode(F.array(tokens)).alias("words"))
    sized = tokenized.withColumn("width", width).withColumn(
        "last", F.size("words") - F.col("width")
    )
    sized = sized.filter("width > 0 AND last >= 0").withColumn(
        "n_shingles", F.col("last") + 1
    )
    exploded = sized.withColumn("at", F.explode(F.sequence(F.lit(0), "last")))
    # Both xxhash64 and concat_ws skip the nulls beyond a shingle's width.
    words = [
        F.when(F.col("width") > n, F.col("words")[F.col("at") + n])
        for n in range(max_width)
    ]
    shingle = F.concat_ws(" ", *words).alias("shingle")
    return exploded.select(
        *keys, "width", "n_shingles", F.xxhash64(*words).alias("hash"), shingle
    )


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, threshold: float, widths: Sequence[int]
) -> DataFrame:
    """Return (``document``, ``item``) pairs with enough sketch overlap to reach the threshold."""
    max_size = F.pow(2, "partition")
    sketch_length = (F.ceil(max_size * (1 - threshold)) + SPARE_HASHES).cast("int")
    sketches = (
        items.withColumn("partition", F.ceil(F.log2("item_shingles")))
        .withColumn("sketch", F.slice("set.hash", 1, sketch_length))
        .withColumn(
            "least_hits", F.size("sketch") - (F.col("item_shingles") - F.col("needed"))
        )
    )
    # There is one partition per power of two, so this collects a few dozen rows at most.
    partitions = sketches.groupBy("partition").agg(
        F.min("needed").alias("needed"),
        F.max(F.array_max("sketch")).alias("ceiling"),
        F.sum(F.size("sketch")).alias("n_hashes"),
    )
    partitions = partitions.collect()
    in_sketch = F.lit(False)
    for partition in partitions:
        is_long_enough = F.col("n_shingles") >= partition.needed
        in_sketch |= is_long_enough & (F.col("hash") <= partition.ceiling)

    index = sketches.select("item", "least_hits", F.explode("sketch").alias("hash"))
    probes = (
        _explode_document_shingles(docs, widths)
        .filter(in_sketch)
        .select("document", "hash")
    )
    hits = _join_shingle_index(
        probes, index, sum(partition.n_hashes for partition in partitions), "inner"
    )
    pairs = hits.groupBy("document", "item", "least_hits")
    hit_counts = pairs.agg(F.count_distinct("hash").alias("hits"))
    return hit_counts.filter("hits >= least_hits").select("document", "item")


def _verify_candidates(
    docs: DataFrame, items: DataFrame, candidates: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Count exact shingle matches per candidate pair and keep the pairs that meet the threshold."""
    sizes = "item_shingles", F.octet_length(F.array_join("set.shingle", ""))
    n_hashes, n_bytes = items.agg(
        *(F.zeroifnull(F.sum(size)) for size in sizes)
    ).first()
    item_hashes = items.select(F.explode("set.hash").alias("hash"))
    candidate_docs = docs.join(build_key_table(candidates), "document", "left_semi")
    probes = _explode_document_shingles(candidate_docs, widths).drop(
        "width", "n_shingles"
    )
    doc_shingles = (
        _join_shingle_index(probes, item_hashes, n_hashes, "left_semi")
        .drop("hash")
        .distinct()
    )

    if n_hashes <= MAX_BROADCAST_HASHES and n_bytes <= MAX_BROADCAST_BYTES:
        pair_shingles = candidates.join(F.broadcast(items), "item")
    else:
        # The join key can be skewed: one item may have leaked into a large part of the corpus.
        hot_items = skew.Shards(candidates, ["item"], skew.WIDE_SHARD_ROWS)
        pair_shingles = hot_items.join(candidates, items, "document")
    pair_shingles = pair_shingles.withColumn("shingle", F.explode("set.shingle"))
    shared = pair_shingles.join(doc_shingles, ["document", "shingle"], "left_semi")
    pairs = shared.groupBy("document", "item", "item_shingles", "needed")
    return pairs.agg(F.count("*").alias("shared_shingles")).filter(
        "shared_shingles >= needed"
    )


def _join_shingle_index(
    probes: DataFrame, index: DataFrame, n_hashes: int, how: str
) -> DataFrame:
    """Join document shingles on ``hash`` to an index of at most ``n_hashes`` rows."""
    if n_hashes <= MAX_BROADCAST_HASHES:
        return probes.join(F.broadcast(index), "hash", how)
    filtered_probes = materialize(
        bloom.might_match(probes, index, "hash", n_hashes).distinct()
    )
    return salted_join(filtered_probes, index.distinct(), ["hash"], "document", how)
