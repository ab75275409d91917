"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments of about ``SEGMENT`` characters, at places where the tokenizer always
starts a new pre-token: white space after a visible character. A segment tree holds each segment's
characters and tokens, and their sums. An edit re-encodes only the segments that it touches with
the ones beside it, so that the cuts around them stay valid, and updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

from .encoder import TextEncoder, encoder

SEGMENT = 256
_CUT = re.compile(r"(?<=\S)[ \n]")
EDITS = "array<struct<at:int,removed:int,inserted:string>>"


def segments(text: str) -> list[str]:
    out, start = [], 0
    while cut := _CUT.search(text, start + SEGMENT):
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]]


class Tree:
    """Sums over pairs, pairs of pairs and so on: row 1 has the totals, the last half the segments."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums  # columns: characters, tokens

    @classmethod
    def of(cls, leaves: np.ndarray) -> Tree:
        size = 1 << max(0, len(leaves) - 1).bit_length()
        sums = np.zeros((2 * size, 2), np.int64)
        sums[size : size + len(leaves)] = leaves
        while size > 1:
            sums[size // 2 : size] = sums[size : 2 * size].reshape(-1, 2, 2).sum(axis=1)
            size //= 2
        return cls(sums)

    def find(self, char: int) -> tuple[int, int]:
        """The segment that holds a character, and where it starts; the last one for the text's end."""
        node, start = 1, 0
        char = min(char, int(self.sums[1, 0]) - 1)
        while 2 * node < len(self.sums):
            node *= 2
            if char >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node, start

    def put(self, node: int, chars: int, tokens: int) -> None:
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


def edit(tree: Tree, text: str, at: int, removed: int, inserted: str, encode: TextEncoder) -> tuple[str, int]:
    """Apply an edit to ``tree``. Returns the new text and how many characters were encoded."""
    at = min(max(at, 0), len(text))
    removed = min(max(removed, 0), len(text) - at)
    if not text:
        first, start, last, end = len(tree.sums) // 2, 0, len(tree.sums) // 2, 0
    else:
        first, start = tree.find(max(at - 1, 0))
        last, end = tree.find(at + removed)
        end += int(tree.sums[last, 0])
    region = text[start:at] + inserted + text[at + removed : end]
    tree.put(first, len(region), len(next(encode.encode([region]))) // encode.width)
    for node in range(first + 1, last + 1):
        tree.put(node, 0, 0)
    return text[:at] + inserted + text[at + removed :], len(region)


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``documents`` with ``n_tokens`` and ``tree`` (its sums, row by row) in place of any such.

    Null and empty texts have no tokens. Every row gives one row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        for batch in batches:
            parts = [segments(text or "") for text in batch.column("text").to_pylist()]
            flat = [part for own in parts for part in own]
            sizes = np.array([(len(x), len(ids) // encode.width) for x, ids in zip(flat, encode.encode(flat), strict=False)]).reshape(-1, 2)
            ends = np.cumsum([0, *map(len, parts)])
            trees = [Tree.of(sizes[a:b]).sums for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield _with(batch, {"n_tokens": pa.array([int(x[1, 1]) if len(x) > 1 else 0 for x in trees], pa.int64()), "tree": _flat(trees)})

    rows = documents.drop("n_tokens", "tree")
    return rows.mapInArrow(count, StructType([*rows.schema]).add("n_tokens", "long").add("tree", ArrayType(IntegerType())))


def count_after_edits(counted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply the column ``edits`` of counted documents, one after another, to ``text``, ``n_tokens``
    and ``tree``, and add ``n_encoded``, the characters that had to be encoded.

    An edit removes ``removed`` characters from place ``at`` and inserts a text there; places beyond
    the text count as its end. Null edits change nothing.
    """

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        for batch in batches:
            texts, trees, encoded = [], [], []
            rows = zip(*(batch.column(c).to_pylist() for c in ("text", "edits")), batch.column("tree"), strict=True)
            for text, edits, sums in rows:
                tree, size = Tree(sums.values.to_numpy().astype(np.int64).reshape(-1, 2)), 0
                for x in edits or []:
                    if x is not None:
                        text, more = edit(tree, text or "", x["at"] or 0, x["removed"] or 0, x["inserted"] or "", encode)
                        size += more
                texts.append(text)
                trees.append(tree.sums)
                encoded.append(size)
            counts = pa.array([int(x[1, 1]) for x in trees], pa.int64())
            yield _with(batch, {"text": pa.array(texts, pa.string()), "n_tokens": counts, "tree": _flat(trees), "n_encoded": pa.array(encoded, pa.int64())})

    rows = counted.drop("n_encoded")
    return rows.mapInArrow(change, StructType([*rows.schema]).add("n_encoded", "long"))


def _flat(trees: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *(x.size for x in trees)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *(x.ravel().astype(np.int32) for x in trees)]))


def _with(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names} | columns)
