"""Fuzzy keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance three of exactly one of the 4,096 codewords. Decoding a
word and its 23 neighbours gives either one or six indices, and two words at most two bits apart
always share an index, since they have a common neighbour (Berkovich and El-Qawasmeh, "Reversing the
Error-Correction Scheme for a Fault-Tolerant Indexing", 2000).

A 12-bit index alone would create huge buckets, so a key combines the index of one segment with the
exact bits of another. Each half of a fingerprint is split into thirds, and dropping the same third
from both halves gives such a pair of segments. If two fingerprints differ in at most three bits,
then one half contains at most one of them. Drop the third containing that bit or, if there is none,
a third with a differing bit in the other half: one segment then matches exactly and the other is
within two bits.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

WORD_BITS = 23
CHECK_BITS = 11
INDEX_BITS = WORD_BITS - CHECK_BITS

# The generator polynomial of the code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b1100_0111_0101

# Bit ranges that split a 32-bit half into thirds.
_BIT_RANGES = ((0, 11), (11, 22), (22, 32))
_MAX_INDICES = 6


class GolayCode:
    """Lookup tables for syndrome decoding. A codeword's index is its upper twelve bits."""

    def __init__(self):
        self._check = np.arange(1 << INDEX_BITS) << CHECK_BITS
        for bit in reversed(range(INDEX_BITS)):
            self._check ^= (self._check >> (bit + CHECK_BITS) & 1) * (GENERATOR << bit)

        masks = [1 << bit for bit in range(WORD_BITS)]
        errors = np.array(
            [sum(bits) for weight in range(4) for bits in combinations(masks, weight)]
        )
        self._error = errors[np.argsort(self._syndrome(errors))]

        # The code is linear, so the XOR deltas to nearby indices depend only on a word's syndrome.
        neighbour_indices = self.decode(
            np.arange(1 << CHECK_BITS)[:, None] ^ np.array([0, *masks])
        )
        self._nearby = np.full((1 << CHECK_BITS, _MAX_INDICES), -1)
        for syndrome, indices in enumerate(map(set, neighbour_indices.tolist())):
            self._nearby[syndrome, : len(indices)] = sorted(indices)

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the nearest codeword for each word."""
        return (words ^ self._error[self._syndrome(words)]) >> CHECK_BITS

    def nearby_indices(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode each word and its neighbours into (word position, codeword index) pairs."""
        deltas = self._nearby[self._syndrome(words)]
        rows, cols = np.nonzero(deltas >= 0)
        return rows, (words[rows] >> CHECK_BITS) ^ deltas[rows, cols]

    def fuzzy_keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Generate about 32 (key, fingerprint) pairs for each signed 64-bit fingerprint."""
        low = fingerprints & 0xFFFF_FFFF
        high = fingerprints >> 32 & 0xFFFF_FFFF
        keys, key_fingerprints = [], []
        for start, stop in _BIT_RANGES:
            segments = [
                half >> stop << start | half & (1 << start) - 1 for half in (low, high)
            ]
            for exact, fuzzy in (segments, segments[::-1]):
                rows, indices = self.nearby_indices(fuzzy)
                keys.append(
                    (len(keys) << WORD_BITS | exact[rows]) << INDEX_BITS | indices
                )
                key_fingerprints.append(fingerprints[rows])
        return np.concatenate(keys), np.concatenate(key_fingerprints)

    def _syndrome(self, words: np.ndarray) -> np.ndarray:
        return self._check[words >> CHECK_BITS] ^ words & (1 << CHECK_BITS) - 1
