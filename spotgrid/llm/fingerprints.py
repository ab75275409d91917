"""Document fingerprints that tell how two versions differ: invertible Bloom lookup sketches.

A text is a set of pieces, each a word and the word before it. They are the same for texts of any
length, so any two texts can be compared, and an added word doesn't change the pieces after it.
A sketch adds each piece's digest to three of its cells, which hold a count and the XOR of
digests and of their checksums. Subtracting two sketches cancels what the texts share. A cell left
with one digest reveals it, and taking it out of its other cells reveals more: peeling recovers all
differences if the cells suffice. If not, both versions are sketched again with as many cells as the
spread of the counts suggests, and ``GROWTH`` times as many at least. Whole batches of documents are
sketched and peeled at once, side by side in one table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructType

CELLS, GROWTH = 12, 3

_ODD = np.random.default_rng(7).integers(0, 1 << 63, 8, np.uint64) | np.uint64(1)
_TEXTS_AT_ONCE = 100


def _mixed(values: np.ndarray, factor: np.uint64) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * factor
    return values ^ (values >> np.uint64(29))


def digests(text: str | None) -> np.ndarray:
    """A digest of each piece. The second of equal pieces gets a digest of its own, and so on."""
    words = (text or "").encode("utf-8", "replace").split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    hashes[1:] += hashes[:-1] * _ODD[4]
    hashes.sort()
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
    repeat = np.arange(len(hashes)) - np.repeat(first, np.diff(first, append=len(hashes)))
    return _mixed(hashes + repeat.astype(np.uint64) * _ODD[0], _ODD[1])


class Sketches(NamedTuple):
    """Sketches of several sets side by side; ``starts`` has the first cell of each, and the end."""

    starts: np.ndarray
    count: np.ndarray
    keys: np.ndarray
    checks: np.ndarray

    def cells_of(self, keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
        first, third = self.starts[owner], (np.diff(self.starts) // 3)[owner]
        half, room = np.uint64(32), third.astype(np.uint64)
        places = [((_mixed(keys, _ODD[5 + j]) >> half) * room) >> half for j in range(3)]
        return np.concatenate([first + j * third + place.astype(np.int64) for j, place in enumerate(places)])

    def add(self, keys: np.ndarray, at: np.ndarray, sign: np.ndarray | int) -> None:
        """Adds digests to their cells ``at``, as ``cells_of`` gives them."""
        checks = _mixed(keys, _ODD[2])
        for cells in at.reshape(3, -1):
            np.add.at(self.count, cells, sign)
            np.bitwise_xor.at(self.keys, cells, keys)
            np.bitwise_xor.at(self.checks, cells, checks)


def sketch(sets: Sequence[np.ndarray], cells: np.ndarray | int) -> Sketches:
    starts = np.concatenate([[0], np.cumsum(np.broadcast_to(cells, len(sets)))])
    made = Sketches(starts, np.zeros(starts[-1], np.int64), *np.zeros((2, starts[-1]), np.uint64))
    if sets:
        keys = np.concatenate(sets)
        made.add(keys, made.cells_of(keys, np.repeat(np.arange(len(sets)), [len(x) for x in sets])), 1)
    return made


def peel(one: Sketches, two: Sketches) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of ``one`` minus ``two``: the recovered digests, whose they are, 1 if only the first version
    has them, else -1; and for each pair whether everything was recovered."""
    left = Sketches(one.starts, one.count - two.count, one.keys ^ two.keys, one.checks ^ two.checks)
    of_cell = np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts))
    found = []
    alone, changed = np.zeros(len(of_cell), bool), np.arange(len(of_cell))
    for _ in range(10_000):
        pure = changed[np.abs(left.count[changed]) == 1]
        pure = np.unique(pure[left.checks[pure] == _mixed(left.keys[pure], _ODD[2])])
        if not len(pure):
            break
        # One digest may be alone in several of its cells; the first of them counts.
        at = left.cells_of(left.keys[pure], of_cell[pure]).reshape(3, -1)
        alone[pure] = True
        once = at[np.argmax(alone[at], axis=0), np.arange(len(pure))] == pure
        alone[pure] = False
        pure, changed = pure[once], at[:, once].ravel()
        keys, owner, sign = left.keys[pure], of_cell[pure], left.count[pure]
        found.append((keys, owner, sign))
        left.add(keys, changed, -sign)
    whole = np.ones(len(left.starts) - 1, bool)
    whole[of_cell[(left.count != 0) | (left.keys != 0)]] = False
    none = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return *(np.concatenate(x) for x in zip(none, *found, strict=True)), whole


def _cells_wanted(one: Sketches, two: Sketches) -> np.ndarray:
    """Cells for another try with each pair. Differences fall into cells at random, so their number
    shows in the variance of the counts."""
    cells = np.diff(one.starts)
    count = (one.count - two.count).astype(float)
    sums, squares = (np.add.reduceat(x, one.starts[:-1]) for x in (count, count**2))
    differing = (squares - sums**2 / cells) / (3 - 9 / cells)
    return np.maximum(cells * GROWTH, 3 * np.ceil(differing * 2 / 3).astype(np.int64))


def differences(
    one: Sequence[np.ndarray], two: Sequence[np.ndarray], smallest: tuple[Sketches, Sketches] | None = None
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of versions, the digests that only the first has and that only the second has.

    ``smallest`` are the sketches of both sides with ``CELLS`` cells, if they are there already.
    """
    out: list = [None] * len(one)
    todo = np.arange(len(one))
    a, b = smallest or (sketch(one, CELLS), sketch(two, CELLS))
    while len(todo):
        keys, owner, sign, whole = peel(a, b)
        order = np.argsort(owner, kind="stable")
        ends = np.searchsorted(owner[order], np.arange(len(todo) + 1))
        for k in np.flatnonzero(whole):
            mine = order[ends[k] : ends[k + 1]]
            out[todo[k]] = keys[mine][sign[mine] > 0], keys[mine][sign[mine] < 0]
        todo, cells = todo[~whole], _cells_wanted(a, b)[~whole]
        a, b = (sketch([side[i] for i in todo], cells) for side in (one, two))
    return out


def likeness(
    one: Sequence[np.ndarray], two: Sequence[np.ndarray], smallest: tuple[Sketches, Sketches] | None = None
) -> list[float]:
    """Shared pieces as a part of all pieces, from the recovered differences; 1 if both are empty."""
    out = []
    for a, b, (gone, new) in zip(one, two, differences(one, two, smallest), strict=True):
        every = len(a) + len(new)
        out.append((len(a) - len(gone)) / every if every else 1.0)
    return out


def fingerprint(made: Sketches) -> list[str]:
    """Sketches with ``CELLS`` cells in hexadecimal digits."""
    rows = np.stack([made.count.astype("<u8"), made.keys, made.checks], axis=1).astype("<u8").tobytes()
    return [rows[i : i + 24 * CELLS].hex() for i in range(0, len(rows), 24 * CELLS)]


def stored_differences(one: str, two: str) -> tuple[set[int], set[int]] | None:
    """The digests that only one of two fingerprinted texts has, without the texts.

    None if they differ in more pieces than the fingerprints can tell, which is sure beyond ``CELLS``.
    """
    cells = [np.frombuffer(bytes.fromhex(x), "<u8").reshape(CELLS, 3).T for x in (one, two)]
    starts = np.array([0, CELLS])
    a, b = (Sketches(starts, count.astype(np.int64), keys.astype(np.uint64), checks.astype(np.uint64)) for count, keys, checks in cells)
    keys, _, sign, whole = peel(a, b)
    return (set(keys[sign > 0].tolist()), set(keys[sign < 0].tolist())) if whole[0] else None


def add_fingerprints(
    rows: DataFrame, fingerprints: dict[str, str], near: dict[str, tuple[str, str]], keep: Sequence[str]
) -> DataFrame:
    """The columns ``keep`` of ``rows`` with fingerprints and comparisons of texts.

    ``fingerprints`` maps new columns to columns of texts, ``near`` new columns to pairs of them
    whose likeness (0 to 1) is wanted. Null and empty texts have no pieces and are alike. Equal texts
    have equal fingerprints. Every row gives one row.
    """
    texts = sorted({*fingerprints.values(), *(c for pair in near.values() for c in pair)})

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch = whole.slice(at, _TEXTS_AT_ONCE)
                sets = {c: [digests(x) for x in batch.column(c).to_pylist()] for c in texts}
                small = {c: sketch(sets[c], CELLS) for c in texts}
                out = {c: batch.column(c) for c in keep}
                out |= {new: pa.array(fingerprint(small[c]), pa.string()) for new, c in fingerprints.items()}
                out |= {new: pa.array(likeness(sets[a], sets[b], (small[a], small[b])), pa.float64()) for new, (a, b) in near.items()}
                yield pa.RecordBatch.from_pydict(out)

    kinds = StructType([rows.schema[c] for c in keep])
    for new in fingerprints:
        kinds.add(new, StringType())
    for new in near:
        kinds.add(new, DoubleType())
    return rows.select(*dict.fromkeys([*keep, *texts])).mapInArrow(make, kinds)
