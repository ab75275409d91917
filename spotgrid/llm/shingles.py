"""Word shingles of texts as sorted arrays of 64-bit hashes, and signatures of those sets."""

from __future__ import annotations

import math

import numpy as np
import xxhash

_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``size`` words of a UTF-8 text.

    Words lie between ASCII white space; A-Z are in lower case. Fewer words are one shingle.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = len(words) - size + 1
    found = np.full(runs, size, np.uint64)
    for k in range(size):
        found = found * _STEP + hashes[k : k + runs]
    found ^= found >> np.uint64(32)
    found *= _MIX
    found ^= found >> np.uint64(29)
    return np.unique(found)


def keys_needed(similarity: float, rows: int, missed: float) -> int:
    """How many keys of ``rows`` minima each let a pair at ``similarity`` miss all with
    probability ``missed`` at most."""
    return math.ceil(math.log(missed) / math.log1p(-(similarity**rows)))


class MinHash:
    """Keys that two sets share with the probability of their similarity to the power ``rows``."""

    def __init__(self, keys: int, rows: int):
        draw = np.random.default_rng(20_240_501)
        self.rows = rows
        self.flips = draw.integers(0, 1 << 32, (keys * rows, 1), np.uint64).astype(np.uint32)
        self.factors = draw.integers(0, 1 << 32, (keys * rows, 1), np.uint64).astype(np.uint32) | np.uint32(1)
        self.weights = draw.integers(0, 1 << 63, rows, np.uint64) | np.uint64(1)
        self.place = draw.integers(0, 1 << 63, keys, np.uint64)

    def keys(self, members: np.ndarray) -> np.ndarray:
        short = (members >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.flips), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(short), 512):  # stays in the processor's cache
            least = np.minimum(least, ((short[None, at : at + 512] ^ self.flips) * self.factors).min(axis=1))
        mixed = (least.reshape(-1, self.rows).astype(np.uint64) * self.weights).sum(axis=1, dtype=np.uint64)
        return (mixed ^ self.place) * _MIX


def _size_bands() -> np.ndarray:
    """The smallest set size of each band; sizes in a band differ by 4 % at most."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, starts[-1] * 26 // 25))
    return np.array(starts)


_BANDS = _size_bands()


def rare_member_keys(members: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share one at least if their similarity is ``percent`` / 100 or more.

    Sets that share so many members also share one among the first few, in any order that holds for all
    sets. Here, the members with the smallest of ``counts`` come first, so what a whole group has in
    common gives no key. How many members count as the first few depends on both sizes, so
    there are keys for each band of sizes that a similar set can have. The lowest two bits are the role of the set
    under the key: 0 if the bands of both sets are the same, else 1 for the smaller and 2 for the larger set. A larger
    set can only match a smaller one there. The length of ``counts`` is a power of two;
    a member's place in it is that of its low bits.
    """
    size = len(members)
    ordered = members[np.lexsort((members, counts[members & np.uint64(len(counts) - 1)]))]
    smallest, largest = -(-percent * size // 100), 100 * size // percent
    own, low, high = (int(i) - 1 for i in np.searchsorted(_BANDS, [size, smallest, largest], "right"))
    keys = []
    for other in range(low, high + 1):
        least = max(smallest, int(_BANDS[other]))
        shared = -(-percent * (size + least) // (100 + percent))
        bands = np.array([min(own, other) << 32 | max(own, other)], np.uint64) * _STEP
        role = np.uint64((own < other) + 2 * (own > other))
        keys.append((ordered[: size - shared + 1] ^ bands) * _MIX << np.uint64(2) | role)
    return np.unique(np.concatenate(keys))


#: 64-bit numbers in a bitmap.
BITMAP_LONGS = 16


def bitmap(members: np.ndarray) -> np.ndarray:
    """A bitmap that tells for each bit whether an odd number of members falls on it."""
    bits = 64 * BITMAP_LONGS
    count = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((count & 1).astype(np.uint8)).view(np.uint64)
