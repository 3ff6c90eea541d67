"""Encode whole texts with a tokenizers file, reusing the ids of words seen before.

Both kinds of byte-pair file used here treat the start of a run of white space
as a border, so a text is the sum of its words. Most texts have single spaces
and line ends only; there the words come from plain splits. Any other white
space sends the text through the tokenizer in one go, which costs more time and
gives the same ids.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

ID = "<u4"

_OTHER_SPACE = re.compile(r"[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_RUNS = ("  ", "\n\n", " \n", "\n ")
_LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
_PLAIN_WORD = re.compile(f"([{_LATIN}]+)([.,]?)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file of that name in the folder, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[int, str]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


def _evenly_spaced(text: str) -> bool:
    """Single spaces and line ends between words, and no other white space."""
    return not (text[0] in " \n" or text[-1] in " \n" or any(run in text for run in _RUNS) or _OTHER_SPACE.search(text))


class _Words(dict):
    """Ids by word; a word that is missing is encoded and kept."""

    def __init__(self, tokenizer, before: str, fold: bool, room: int) -> None:
        self.tokenizer, self.before, self.fold, self.room = tokenizer, before, fold, room
        self.model, self.letters = tokenizer.model, _byte_letters()
        self.code = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if not plain:
            ids = self._ids(self.before + word)
        elif plain[2]:
            ids = self[plain[1]] + self.stop(plain[2])
        elif self.fold and not word.islower():
            ids = self[word.lower()]
        else:  # one letter run is one unit of the model; this skips the tokenizer's general preparation
            letters = self.before + word
            if self.before or not word.isascii():
                letters = letters.encode().decode("latin-1").translate(self.letters)
            ids = b"".join([self.code[t.id] for t in self.model.tokenize(letters)])
        if len(self) >= self.room:
            self.clear()
        self[word] = ids
        return ids

    @lru_cache(8)
    def stop(self, mark: str) -> bytes:
        return self._ids(mark)

    __hash__ = object.__hash__


class Encoder:
    """Texts to ids, as little-endian unsigned 32-bit integers in bytes.

    Files that drop white space and case (fold) need one store of words; the
    others tell a word after a space from one at a line's start. With plain, the
    strings of special tokens are ordinary text.
    """

    def __init__(self, description: str, plain: bool = False, remembered: int = 400_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = plain
        self.fold = self.tokenizer.normalizer is not None
        self.inner = _Words(self.tokenizer, "" if self.fold else " ", self.fold, remembered)
        self.first = self.inner if self.fold else _Words(self.tokenizer, "", False, remembered // 8)
        self.line_end = self.inner._ids("\n")

    def encode(self, text: str | None, spaced: bool = False) -> bytes:
        """The ids of a text, or of a space and the text; a null or empty text has none."""
        if not text:
            return b""
        if not _evenly_spaced(text):
            return self.inner._ids(" " + text if spaced else text)
        if self.fold:
            return b"".join(map(self.inner.__getitem__, text.split()))
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            begin = self.inner if spaced and not lines else self.first
            lines.append(begin[first] + b"".join(map(self.inner.__getitem__, rest)))
        return self.line_end.join(lines)


@lru_cache(2)
def encoder(description: str, plain: bool = False) -> Encoder:
    """One encoder for each Python worker, so that it keeps what it has learnt between tasks."""
    return Encoder(description, plain)


def ids(encoded: bytes) -> np.ndarray:
    return np.frombuffer(encoded, ID)


def encoded_texts(column, description: str, plain: bool = False, spaced: bool = False) -> Iterator[bytes]:
    """The ids of each text of an Arrow column; see Encoder for plain and encode for spaced.

    The collector of reference cycles rests meanwhile: it would go through all
    remembered words again and again, for a quarter of the time, and find none.
    """
    encode, collecting = encoder(description, plain).encode, gc.isenabled()
    gc.disable()
    try:
        for text in column:
            yield encode(text.as_py(), spaced)
    finally:
        if collecting:
            gc.enable()
