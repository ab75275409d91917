"""Fast encoding of many texts by a byte-level BPE tokenizer file.

Such a tokenizer splits a text into pre-tokens before it merges bytes, and a pre-token never
runs across a single space or line break that follows a visible character. Each space-separated
piece can therefore be encoded alone. Pieces repeat, so their ids are remembered. Texts
with other white space, with several in a row, or that spell one of the tokenizer's added tokens, are
encoded whole.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np

#: After so many new pieces a worker process forgets those that it has not met since the last time. It
#: then holds twice as many at most, about 60 MB.
REMEMBERED = 150_000
#: Characters encoded at once.
BATCH_CHARS = 2_000_000

#: White space other than one space or line break at a time; the second part is not in ASCII texts.
_UNUSUAL_SPACE = ("  ", " \n", "\n ", "\n\n", *"\t\r\x0b\f\x1c\x1d\x1e\x1f")
_WIDE_SPACE = tuple(x for x in map(chr, range(128, 0x3001)) if x.isspace())
_START = "\t"  # marks a text's first piece, which has no space before it


def _literal(piece: str) -> str:
    if piece[:1] == _START:
        return piece[1:]
    return piece if piece[:1] == "\n" else " " + piece


class TextEncoder:
    """Encodes texts to ids, as bytes of little-endian unsigned integers of ``width`` bytes."""

    def __init__(self, tokenizer_file: str, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.remembered = remembered
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.dtype = np.dtype(f"<u{self.width}")
        parts = json.loads(self.tokenizer.to_str())
        splitter = parts["pre_tokenizer"] or {}
        self.whole_texts = (*_UNUSUAL_SPACE, *(token["content"] for token in parts["added_tokens"]))
        self.by_piece = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and parts["normalizer"] is None
        )
        # Pieces met lately, and those met before them; what is met again moves up, the rest is forgotten.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        if self.by_piece:
            vocabulary = self.tokenizer.get_vocab()
            space = self.tokenizer.encode(" ", add_special_tokens=False).tokens[0]
            self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
            self.after_space[[i for token, i in vocabulary.items() if token.startswith(space)]] = True

    def _unusual(self, text: str) -> bool:
        """Whether a text must be encoded whole."""
        return (
            not self.by_piece
            or any(x in text for x in self.whole_texts)
            or not text.isascii() and any(x in text for x in _WIDE_SPACE)
        )

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece. Plain words are encoded as one text and cut where a token begins with a space."""
        words = [x for x in pieces if x and x[0] not in "\n\t"]
        others = [x for x in pieces if not x or x[0] in "\n\t"]
        out = dict(zip(others, self._whole([_literal(x) for x in others]), strict=True)) if others else {}
        if words:
            ids = np.frombuffer(self._whole([" " + " ".join(words)])[0], self.dtype)
            data, starts = ids.tobytes(), (np.flatnonzero(self.after_space[ids]) * self.width).tolist()
            stops = [*starts[1:], len(data)]
            out.update((word, data[a:b]) for word, a, b in zip(words, starts, stops, strict=True))
        return out

    def _encode(self, texts: list[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(texts)
        unusual = [i for i, x in enumerate(texts) if self._unusual(x)]
        if unusual:
            for i, ids in zip(unusual, self._whole([texts[i] for i in unusual]), strict=True):
                out[i] = ids
        skip = set(unusual)
        split = {i: (_START + x.replace("\n", " \n")).split(" ") for i, x in enumerate(texts) if i not in skip}
        pieces = list(chain.from_iterable(split.values()))
        found = list(map(self.known.get, pieces))
        gaps = [at for at, ids in enumerate(found) if ids is None]
        missing = {pieces[at] for at in gaps}
        again = missing & self.older.keys()
        new = {piece: self.older[piece] for piece in again} | self._pieces(list(missing - again))
        for at in gaps:
            found[at] = new[pieces[at]]
        at = 0
        for i, own in split.items():
            out[i] = b"".join(found[at : at + len(own)])
            at += len(own)
        self.known.update(new)
        if len(self.known) > self.remembered:
            self.known, self.older = {}, self.known
        return out

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; a null text has none."""
        batch: list[str] = []
        size = 0
        for text in texts:
            batch.append(text or "")
            size += len(batch[-1])
            if size >= BATCH_CHARS:
                yield from self._encode(batch)
                batch, size = [], 0
        yield from self._encode(batch)


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_file: str, remembered: int = REMEMBERED) -> TextEncoder:
    """One encoder for each worker process and file, kept between tasks."""
    return TextEncoder(tokenizer_file, remembered)
