"""Arrow and NumPy helpers for the code that runs inside tasks."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MAX_MATRIX_ENTRIES = 1 << 21


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some items starts when they lie end to end, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into even runs ``(start, stop)`` that exceed ``limit`` by one item at most."""
    offsets = sizes_to_offsets(sizes)
    n_runs = max(1, -(-offsets[-1] // limit))
    cuts = np.searchsorted(offsets[:-1], np.arange(n_runs) * (offsets[-1] / n_runs))
    return pairwise(np.unique(np.append(cuts, len(sizes))).tolist())


def text_sizes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).to_numpy(zero_copy_only=False)


def rebatch_texts(
    batches: Iterable[pa.Array], block_bytes: int, row_bytes: int = 1
) -> Iterator[pa.Array]:
    """The same texts in arrays of about ``block_bytes``, each row counting ``row_bytes`` extra."""
    for texts in batches:
        for start, stop in chunk_ranges(text_sizes(texts) + row_bytes, block_bytes):
            yield texts[start:stop]


def rebatch_vectors(batches: Iterable[pa.Array], width: int) -> Iterator[pa.Array]:
    """The same vectors in arrays whose :func:`padded_matrix` is of a bounded size."""
    n_rows = _MAX_MATRIX_ENTRIES // max(width, 1)
    return (
        batch[at : at + n_rows]
        for batch in batches
        for at in range(0, len(batch), n_rows)
    )


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors without null entries as rows, cut or filled with zeros to ``width``."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    if lengths.max() > width:
        vectors = pc.list_slice(vectors, 0, max(width, 1))
    entries = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(width, 1)), entries.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, np.newaxis]] = entries
    return matrix[:, :width]


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and the offsets of the strings in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The reverse of :func:`byte_view`; the bytes are not copied."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def split_words(
    texts: pa.Array, trim: str = ""
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, each occurrence's index among them, and words per text.

    A word is a run of anything but ASCII white space, less the ``trim`` characters at its ends.
    """
    split = pc.ascii_split_whitespace(texts)
    words = pc.ascii_trim(split.flatten(), trim) if trim else split.flatten()
    is_word = text_sizes(words) > 0
    encoded = words.filter(is_word).dictionary_encode()
    n_words = np.diff(sizes_to_offsets(is_word)[split.offsets.to_numpy()])
    return encoded.dictionary, encoded.indices.to_numpy(), n_words


def hash_words(words: pa.Array) -> np.ndarray:
    as_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(words))


def release_memory() -> None:
    """Give back what Arrow and the C library keep for reuse, since neither can use the other's."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(ctypes.pythonapi, "malloc_trim"):
        ctypes.pythonapi.malloc_trim(ctypes.c_size_t(0))
