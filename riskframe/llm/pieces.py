"""Byte-level BPE tokenizer loading, and encoding that deduplicates pieces of text.

These tokenizers pre-tokenize with a fixed pattern before applying any merges. This module splits
texts only where that pattern is guaranteed to split, giving pieces of about one word. Each distinct
piece in a block of texts is encoded once, and its token ids are reused for every occurrence.
"""

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.batches import (
    binary_array,
    byte_view,
    list_array,
    sizes_to_offsets,
    release_memory,
    rebatch_texts,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Tokenizer files are broadcast, so files larger than this are rejected.
MAX_TOKENIZER_BYTES = 64 << 20

# Pieces are deduplicated per block, and each block is processed one slice at a time.
BLOCK_BYTES = 32 << 20
SLICE_BYTES = 1 << 20
PIECES_PER_CALL = 20_000

# Takes sorted pieces; returns their concatenated token ids and each piece's offset into them.
PieceEncoder = Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]

# Every whitespace character starts with one of these bytes in UTF-8.
_SPACE_LEADS = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_ID_BYTES = np.dtype(np.int32).itemsize


def read_tokenizer(path: str | None = None) -> dict:
    """Load a ``tokenizer.json``, by default the standard one in the folder ``$TOKENIZER_DIR``.

    Raises ``ValueError`` unless it is plain byte-level BPE, for which the cuts made here are safe.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is larger than {MAX_TOKENIZER_BYTES} bytes")
    spec = json.loads(file.read_bytes())
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in model_options)
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]
        )
        and byte_alphabet().keys() <= model["vocab"].keys()
    )
    if not is_supported:
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return {**spec, "truncation": None, "padding": None}


def byte_alphabet() -> dict[str, int]:
    """Map each vocabulary character to its byte. Unprintable bytes use code points above U+00FF."""
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    unprintable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(code_point): byte for code_point, byte in enumerate(unprintable, 0x100)
    }


def added_tokens(spec: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in spec["added_tokens"]}


def token_bytes(spec: dict) -> pa.BinaryArray:
    """Return the bytes of every token, indexed by token id."""
    alphabet = byte_alphabet()
    bytes_by_id = {
        id_: bytes(map(alphabet.get, token))
        for token, id_ in spec["model"]["vocab"].items()
    }
    bytes_by_id |= {
        id_: content.encode() for content, id_ in added_tokens(spec).items()
    }
    return pa.array(
        [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)], pa.binary()
    )


def encode_by_pieces(
    batches: Iterable[pa.Array], encode: PieceEncoder, added: Iterable[str]
) -> Iterator[pa.ListArray]:
    """Yield token ids for each non-null text in order, never splitting in or before added tokens."""
    protected = [token.encode() for token in added]
    for texts in rebatch_texts(batches, BLOCK_BYTES):
        release_memory()
        yield from _encode_block(texts, encode, protected)
    release_memory()


def merge_pieces(
    pieces: pa.StringArray, added: Iterable[str], max_run_length: int
) -> list[str]:
    """Concatenate pieces at safe split points, giving far fewer strings with the same token ids."""
    data, offsets = byte_view(pieces)
    is_safe = np.isin(
        offsets,
        _find_split_points(data, offsets[[0, -1]], [token.encode() for token in added]),
    )
    # Only a split before a space is guaranteed to hold however the preceding piece ends.
    is_safe[:-1] &= (data[offsets[:-1]] == ord(" ")) & (np.diff(offsets) > 1)
    is_safe[::max_run_length] = is_safe[-1] = False
    return binary_array(data, offsets[~is_safe]).cast(pa.string()).to_pylist()


def _encode_block(
    texts: pa.Array, encode: PieceEncoder, protected: list[bytes]
) -> Iterator[pa.ListArray]:
    """Yield token ids per slice. Pieces are deduplicated within each slice, then across slices."""
    slices = (
        _split_into_pieces(batch, protected)
        for batch in rebatch_texts([texts], SLICE_BYTES)
    )
    pieces, piece_indices, text_offsets = zip(*slices)
    slice_starts = sizes_to_offsets(list(map(len, pieces)))
    pieces = pa.concat_arrays(pieces)
    release_memory()
    pieces = pieces.dictionary_encode()
    release_memory()
    ids_by_piece = _encode_distinct(pieces.dictionary.cast(pa.string()), encode)
    for start, indices, text_starts in zip(slice_starts, piece_indices, text_offsets):
        packed, byte_offsets = byte_view(
            ids_by_piece.take(pieces.indices[start:].take(indices))
        )
        yield list_array(packed.view(np.int32), byte_offsets[text_starts] // _ID_BYTES)


def _split_into_pieces(
    texts: pa.Array, protected: list[bytes]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into pieces and dictionary-encode them.

    Returns the distinct pieces, each occurrence's dictionary index, and each text's offset into
    those indices.
    """
    data, text_starts = byte_view(texts)
    split_points = _find_split_points(data, text_starts, protected)
    pieces = binary_array(data, split_points).dictionary_encode()
    indices = pieces.indices.to_numpy().astype(
        np.min_scalar_type(len(pieces.dictionary))
    )
    return pieces.dictionary, indices, np.searchsorted(split_points, text_starts)


def _find_split_points(
    data: np.ndarray, text_starts: np.ndarray, protected: list[bytes]
) -> np.ndarray:
    """Return the byte offsets of safe split points.

    Splits occur between texts, before the last character of a whitespace run, and between a letter
    and a following punctuation mark.
    """

    def is_in(values: np.ndarray, members: set[int]) -> np.ndarray:
        table = bytes(byte in members for byte in range(256))
        return np.frombuffer(values.tobytes().translate(table), bool)

    protected_bytes = set(b"".join(protected))
    protected_leads = {token[0] for token in protected}
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = is_in(data[:-1], set(b" \n") - protected_bytes)
    is_split[:-2] &= is_in(
        data[1:], set(range(256)) - set(_SPACE_LEADS) - protected_leads
    )
    is_split[text_starts - 1] = False
    punctuation = np.flatnonzero(is_in(data[1:], set(b".,;:!?") - protected_bytes)) + 1
    is_split[
        punctuation[is_in(data[punctuation - 1], set(string.ascii_letters.encode()))]
    ] = True
    is_split[text_starts] = True
    return np.flatnonzero(is_split)


def _encode_distinct(pieces: pa.StringArray, encode: PieceEncoder) -> pa.BinaryArray:
    """Return each piece's packed token ids. Sorting batches pieces that share a prefix together."""
    order = pc.sort_indices(pieces)
    encoded = [pa.array([], pa.binary())]
    for start in range(0, len(order), PIECES_PER_CALL):
        ids, offsets = encode(pieces.take(order[start : start + PIECES_PER_CALL]))
        encoded.append(
            binary_array(ids.astype(np.int32).view(np.uint8), offsets * _ID_BYTES)
        )
    return pa.concat_arrays(encoded).take(pc.sort_indices(order))
