"""Read and write raw price files on the executors, as ``file_name``, ``file_text`` rows.

A symbol may contain characters that are invalid in file names or that Spark treats as wildcards,
and Spark treats names starting with a dot or an underscore as temporary files. Such characters are
percent-encoded on disk, so the symbol ``.DJI`` is stored as ``%2EDJI.csv``. Ordinary names are
unchanged, as are names from other tools that this encoding could not have produced.

``listing`` always means a DataFrame with one row per file and its on-disk name in ``stored_name``.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import materialize, get_parallelism
from riskframe.sources.file_streams import stream_files
from riskframe.sources.files import Folder, resolve_arrow_filesystem
from riskframe.sources.listing import list_files

_STREAM_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_UNSAFE_NAME_PATTERN = re.compile(r"\A[._]|_(?=COPYING_\Z)|[\x00-\x1f%/:\\*?\[\]{}]")
_BATCH_BYTES = 16 << 20

# The stream never opens files. The default 4 MB open cost would limit each task to 32 file names.
_LISTING_ONLY_CONF = {"spark.sql.files.openCostInBytes": 4_096}

# An empty or overlong name is replaced by its hash and stored on the first line of the file.
_MAX_NAME_BYTES = 240
_HASHED_NAME_PATTERN = re.compile("%LONG-[0-9a-f]{64}")


def read_raw_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read every file in the folder in parallel. The folder is listed once, in batches."""
    return read_listed_files(list_raw_files(spark, raw_dir), raw_dir)


def list_raw_files(
    spark: SparkSession, raw_dir: str, only_unstreamed: bool = False
) -> DataFrame:
    """List the files in the folder, or only those that :func:`stream_listing` skips.

    The latter are empty files and CSV files given a hidden name by another tool. Other hidden
    files are incomplete writes and are never listed.
    """
    name = F.col("stored_name")
    include_visible = F.col("n_bytes") == 0 if only_unstreamed else True
    is_listed = F.when(name.rlike("^[._]"), name.endswith(".csv")).otherwise(
        include_visible
    )
    return list_files(spark, raw_dir).filter(is_listed).select(name)


def stream_listing(
    spark: SparkSession, raw_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the name of each file once, as it appears, skipping hidden and empty files."""
    url = Folder(spark, raw_dir).url
    new_files = stream_files(
        spark, url, "binaryFile", _STREAM_SCHEMA, files_per_batch, _LISTING_ONLY_CONF
    )
    return new_files.select(F.substring_index("path", "/", -1).alias("stored_name"))


def read_listed_files(listing: DataFrame, raw_dir: str) -> DataFrame:
    """Read the listed files, skipping any from another tool that a fetch has since superseded."""
    spark = listing.sparkSession
    repartitioned = listing.select("stored_name").repartition(
        get_parallelism(spark), "stored_name"
    )
    read_batches = partial(_read_file_batches, Folder(spark, raw_dir).url)
    return repartitioned.mapInArrow(read_batches, "file_name string, file_text string")


def write_raw_files(files: DataFrame, raw_dir: str) -> DataFrame:
    """Write each row as a file, overwriting if it exists. Return the rows without ``file_text``.

    Spark's writers cannot choose file names, so tasks write the files directly. Each file is
    published with a single move, which makes task retries idempotent.
    """
    folder = Folder(files.sparkSession, raw_dir)
    folder.create()
    return materialize(
        files.mapInArrow(
            partial(_write_file_batches, folder.url), files.drop("file_text").schema
        )
    )


def _escape_file_name(name: str) -> str:
    return _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match.group()):02X}", name)


def _encode_raw_file(name: str, text: str) -> tuple[str, str]:
    if 0 < len(_escape_file_name(name).encode()) <= _MAX_NAME_BYTES:
        return _escape_file_name(name), text
    return (
        f"%LONG-{hashlib.sha256(name.encode()).hexdigest()}",
        f"{json.dumps(name)}\n{text}",
    )


def _decode_raw_file(stored_name: str, text: str) -> tuple[str, str]:
    """Invert :func:`_encode_raw_file`. Names it could not have produced are returned unchanged."""
    if _HASHED_NAME_PATTERN.fullmatch(stored_name):
        name, _, text = text.partition("\n")
        return json.loads(name), text
    name = unquote(stored_name)
    return name if _escape_file_name(name) == stored_name else stored_name, text


def _read_file_batches(
    url: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_arrow_filesystem(url)
    rows, n_bytes = [], 0
    for stored_name in (
        name for batch in batches for name in batch.column(0).to_pylist()
    ):
        with fs.open_input_file(f"{folder}/{stored_name}") as stream:
            name, text = _decode_raw_file(
                stored_name, stream.read().decode(errors="replace")
            )
        canonical_name, _ = _encode_raw_file(name, "")
        if (
            canonical_name == stored_name
            or not fs.get_file_info(f"{folder}/{canonical_name}").is_file
        ):
            rows.append({"file_name": name, "file_text": text})
            n_bytes += len(text)
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _write_file_batches(
    url: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_arrow_filesystem(url)
    for batch in batches:
        for name, text in zip(batch["file_name"].to_pylist(), batch["file_text"]):
            stored_name, content = _encode_raw_file(name, text.as_py())
            temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(content.encode())
            fs.move(temp_path, f"{folder}/{stored_name}")
        yield batch.drop_columns("file_text")
