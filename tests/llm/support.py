"""Synthetic test corpora: edge-case documents and randomly generated text."""

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "row_id",
        "document",
        "digest",
        "count",
        "copy",
        "shard",
        "slot",
        "host",
        "lines",
    ),
    *(
        "hash",
        "words",
        "key",
        "fingerprint",
        "score",
        "ids",
        "block",
        "slice",
        "n_words",
        "kept",
    ),
)


def generate_text(seed: int, n_words: int, line_words: int = 20) -> str:
    """Generate lines of random words. Different seeds share no lines and almost no word n-grams."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiou"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


# Null, empty, blank and very long texts, unusual characters, duplicates, and null and repeated IDs.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "two WORDS"),
    (
        6,
        "ÄÖÜ İstanbul naïve\u00a0space\u2003wide\u3000 日本語のテキスト 🙂🙂 \x00\x1c\x85 end",
    ),
    (
        7,
        "it's  I'M they'll\n\n\n<|endoftext|> a \n\n<|endoftext|>b<|endof text|> 12,345.6 !?  ",
    ),
    (
        8,
        "#1 *a* $b% & | <c>\r\nsame line\nsame line\n\n \nsame line\r\nx y z x y z x y",
    ),
    (9, generate_text(9, 70_000)),
    (10, "z" * 30_000),
    (11, generate_text(11, 80)),
    (11, generate_text(11, 80)),
    (11, generate_text(12, 80)),
    (12, generate_text(11, 80)),
    (-5, generate_text(13, 60)),
    (None, generate_text(11, 80)),
    (None, generate_text(14, 60)),
    (None, None),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples.

    If ``clashing`` is set, add columns whose names conflict with those the operators use.
    """
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table)
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "odd.name"], F.lit("extra"))
    )


def load_sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def load_sample_texts() -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in load_sample_table("documents")]


def to_sorted_tuples(rows: DataFrame | Sequence[tuple]) -> list[tuple]:
    """Return rows as tuples in a null-safe sort order, for comparison with ``==``."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
