"""Token shard file format: a wavelet matrix stored in compressed pages.

A wavelet matrix ("The Wavelet Matrix", SPIRE 2012) stores a sequence as one bit plane per bit of a
token id. The first plane holds every token's most significant bit. The tokens are then stably
partitioned by that bit, zeros first, and the next plane holds their next bit. Rank queries trace a
token down through the planes and select queries trace it back up, so the file is self-indexing.

A file contains ``MAGIC``, the pages of all planes as one Zstandard frame each, a directory in Arrow
IPC stream format, and the directory's length in eight bytes. The directory stores page and document
offsets and the number of ones before each page, so a lookup reads only the pages it needs.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from riskframe.llm.batches import sizes_to_offsets

MAGIC = b"RFWAVE01"
PAGE_BITS = 1 << 16

_LENGTH_BYTES = 8


def write_shard(
    sink: pa.NativeFile,
    tokens: np.ndarray,
    doc_ids: Sequence[int | None],
    lengths: Sequence[int],
) -> None:
    """Write a shard of non-negative ``tokens`` for documents with the given ids and lengths."""
    codec = pa.Codec("zstd")
    page_bytes = []
    page_ones = []
    sink.write(MAGIC)
    for bit in reversed(range(max(int(tokens.max(initial=0)).bit_length(), 1))):
        zeros, ones = [tokens[:0]], []
        for start in range(0, len(tokens), PAGE_BITS):
            page = tokens[start : start + PAGE_BITS]
            is_one = (page & (1 << bit)) != 0
            zeros.append(page.take(np.flatnonzero(~is_one)))
            ones.append(page.take(np.flatnonzero(is_one)))
            page_ones.append(len(ones[-1]))
            page_bytes.append(sink.write(codec.compress(np.packbits(is_one))))
        tokens = np.concatenate(zeros + ones)

    entries = {
        "page_starts": sizes_to_offsets(page_bytes) + len(MAGIC),
        "ones_before": sizes_to_offsets(page_ones),
        "doc_starts": sizes_to_offsets(lengths),
        "doc_ids": doc_ids,
    }
    directory = pa.table(
        {name: pa.array([v], pa.list_(pa.int64())) for name, v in entries.items()}
    )
    start = sink.tell()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, directory.schema, options=options) as writer:
        writer.write(directory)
    sink.write((sink.tell() - start).to_bytes(_LENGTH_BYTES, "little"))


class Shard:
    """Reader for an open token shard file."""

    def __init__(self, file: pa.NativeFile):
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a token shard")
        end = file.size() - _LENGTH_BYTES
        length = int.from_bytes(file.read_at(_LENGTH_BYTES, end), "little")
        directory = pa.ipc.open_stream(
            file.read_at(length, end - length)
        ).read_next_batch()
        self.doc_ids = directory["doc_ids"].values
        self.doc_starts = directory["doc_starts"].values.to_numpy()
        self.n_tokens = int(self.doc_starts[-1])
        self._file, self._codec = file, pa.Codec("zstd")
        self._page_starts = directory["page_starts"].values.to_numpy()
        self._ones_before = directory["ones_before"].values.to_numpy()
        self._n_pages = -(-self.n_tokens // PAGE_BITS)
        self._n_planes = (len(self._page_starts) - 1) // max(self._n_pages, 1)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        tokens = np.zeros(len(positions), np.int64)
        for plane in range(self._n_planes):
            rank, next_rank = self._rank(plane, np.stack([positions, positions + 1]))
            tokens = tokens << 1 | (next_rank - rank)
            positions = np.where(
                next_rank > rank, self._n_zeros(plane) + rank, positions - rank
            )
        return tokens

    def count(self, tokens: np.ndarray) -> np.ndarray:
        """Count the occurrences of each given token."""
        first, stop = self._final_runs(tokens)
        return stop - first

    def occurrences(self, token: int) -> Iterator[np.ndarray]:
        """Yield all positions of a token in ascending order, in batches of up to ``PAGE_BITS``."""
        (first,), (stop,) = self._final_runs(np.array([token]))
        for start in range(first, stop, PAGE_BITS):
            positions = np.arange(start, min(start + PAGE_BITS, stop))
            for bit, plane in enumerate(reversed(range(self._n_planes))):
                is_one = bool(token >> bit & 1)
                positions = self._select(
                    plane, is_one, positions - is_one * self._n_zeros(plane)
                )
            yield positions

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, last plane first."""
        tokens = np.zeros(self.n_tokens, np.min_scalar_type((1 << self._n_planes) - 1))
        for bit, plane in enumerate(reversed(range(self._n_planes))):
            zeros, ones = np.split(tokens, [self._n_zeros(plane)])
            ones |= 1 << bit
            tokens = np.empty_like(tokens)
            for page in range(self._n_pages):
                is_one = self._bits(plane, page)
                restored = tokens[page * PAGE_BITS :]
                zero_idx = np.flatnonzero(~is_one)
                one_idx = np.flatnonzero(is_one)
                restored[zero_idx], zeros = (
                    zeros[: len(zero_idx)],
                    zeros[len(zero_idx) :],
                )
                restored[one_idx], ones = ones[: len(one_idx)], ones[len(one_idx) :]
        return tokens

    def _final_runs(self, tokens: np.ndarray) -> np.ndarray:
        """Return the start and stop offsets of each token's run after the final permutation."""
        tokens = tokens.astype(np.int64)
        in_range = (tokens >= 0) & (tokens >> self._n_planes == 0)
        bounds = np.outer([0, self.n_tokens], in_range)
        for plane, bit in enumerate(reversed(range(self._n_planes))):
            ranks = self._rank(plane, bounds)
            bounds = np.where(
                tokens >> bit & 1, self._n_zeros(plane) + ranks, bounds - ranks
            )
        return bounds

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Count the ones before each position."""
        pages, offsets = np.divmod(positions.ravel(), PAGE_BITS)
        ranks = self._before(plane, True)[pages]
        for page, indices in _group_by_page(pages):
            if page < self._n_pages:
                ranks[indices] += sizes_to_offsets(self._bits(plane, page))[
                    offsets[indices]
                ]
        return ranks.reshape(positions.shape)

    def _select(self, plane: int, is_one: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the ones (or zeros) with the given zero-based ranks."""
        page_ranks = self._before(plane, is_one)
        positions = np.empty_like(ranks)
        for page, indices in _group_by_page(
            np.searchsorted(page_ranks, ranks, side="right") - 1
        ):
            offsets = np.flatnonzero(self._bits(plane, page) == is_one)
            positions[indices] = (
                page * PAGE_BITS + offsets[ranks[indices] - page_ranks[page]]
            )
        return positions

    def _before(self, plane: int, is_one: bool) -> np.ndarray:
        """Return cumulative counts of ones (or zeros) at each page start and at the plane's end."""
        ones = self._ones_before[plane * self._n_pages :][: self._n_pages + 1]
        bit_offsets = np.minimum(
            np.arange(self._n_pages + 1) * PAGE_BITS, self.n_tokens
        )
        return ones - ones[0] if is_one else bit_offsets - (ones - ones[0])

    def _n_zeros(self, plane: int) -> int:
        return int(self._before(plane, False)[-1])

    def _bits(self, plane: int, page: int) -> np.ndarray:
        start, stop = self._page_starts[plane * self._n_pages + page :][:2].tolist()
        n_bits = min(PAGE_BITS, self.n_tokens - page * PAGE_BITS)
        packed = self._codec.decompress(
            self._file.read_at(stop - start, start), -(-n_bits // 8)
        )
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=n_bits).view(bool)


def _group_by_page(pages: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct page with its indices in ``pages``."""
    order = np.argsort(pages)
    unique_pages, starts = np.unique(pages[order], return_index=True)
    return zip(unique_pages.tolist(), np.split(order, starts[1:]))
