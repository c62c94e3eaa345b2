"""Token ids of whole texts, with a memory of the words already encoded."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np

#: Little-endian unsigned 32-bit ids, the form in which ids are stored and checksummed.
ID_TYPE = np.dtype("<u4")

# Byte-level BPE never merges across the gap before a word when a single space
# stands between two other characters, so a text may be cut there.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_LONG = 64


def _byte_letters() -> dict[int, str]:
    """The printable letter by which byte-level BPE writes each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _OddGap(Exception):
    """A text has white space other than single gaps between words."""


class WordEncoder(dict):
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    The result equals ``Tokenizer.encode(text, add_special_tokens=False)``.
    The encoder is the memory of its words: it maps a word to the ids that it
    has after one space or, if it starts with a line feed, after that.
    ``memory`` is how many words are kept; the memory starts anew beyond it.
    """

    def __init__(self, path: str, memory: int = 700_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.memory = memory
        self.tails: dict[str, bytes] = {}
        self.line_feed = self._plain("\n")

    def _plain(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, text: str) -> bytes:
        """The ids of letters, with or without a space before them, which the splitting step keeps whole."""
        ids = self.merge(text.encode().decode("latin-1").translate(self.letters))
        return array("I", [t.id for t in ids]).tobytes()

    def _tail(self, marks: str) -> bytes:
        if marks not in self.tails:
            self.tails[marks] = self._plain(marks)
        return self.tails[marks]

    def __missing__(self, word: str) -> bytes:
        """The ids of a new word; letters with full stops or commas behind them skip the splitting step."""
        gap, body = ("", word[1:]) if word[:1] == "\n" else (" ", word)
        if not body or body[0].isspace() or body[-1].isspace():
            raise _OddGap
        core = body.rstrip(".,")
        if core.isalpha() and max(core) <= "ɏ":
            ids = (b"" if gap else self.line_feed) + self._letters(gap + core)
            if len(core) < len(body):
                ids += self._tail(body[len(core):])
        else:
            ids = self._plain(gap + word)
        if len(word) <= _LONG:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if len(self) > self.memory:
            self.clear()
        first, *words = text.replace("\n", " \n").split(" ")
        try:
            if not first[-1:].isspace():
                return self._plain(first) + b"".join(map(self.__getitem__, words))
        except _OddGap:
            pass
        first, *words = _CUT.split(text)
        return self._plain(first) + b"".join(
            self._plain(" " + w) if w[-1].isspace() else self[w] for w in words)


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
