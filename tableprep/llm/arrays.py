"""Whole texts as flat numpy arrays: words, hashes and windows without per-word Python.

An Arrow text column already is one byte buffer with offsets. These helpers cut
it into blocks of whole documents and work on the block's bytes at once. A word
is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; a null text has no words.

Hashes are polynomials over 64-bit integers with a mixing step, so equal byte
runs hash alike in every block, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES, BLOCK_DOCS = 1 << 20, 1 << 12
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F | 1)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_lower_values = _values.copy()
_lower_values[65:91] = _values[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class _Powers:
    """Powers of an odd base and of its inverse, modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64) -> None:
        self.base, self.inverse = base, np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = (1 << max(16, (n - 2).bit_length())) + 1  # one more than a power of two, as a full block needs
            steps = np.full(size, self.base, np.uint64)
            back = np.full(size, self.inverse, np.uint64)
            steps[0] = back[0] = 1
            self.up, self.down = np.cumprod(steps, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)
        return self.up[:n], self.down[:n]


_byte_powers, _word_powers = _Powers(_BASE), _Powers(_WORD_BASE)


class Block:
    """Consecutive documents of one Arrow batch.

    rows: slice of the batch; data: their bytes; offsets: where each document
    starts in data, with the end at last. Words lie at starts:ends in data, and
    those of document i are numbered first[i]:first[i + 1].
    """

    def __init__(self, rows: slice, data: np.ndarray, offsets: np.ndarray) -> None:
        self.rows, self.data, self.offsets = rows, data, offsets
        self.docs = len(offsets) - 1
        self._words = self._sums = None

    @property
    def space(self) -> np.ndarray:
        return IS_SPACE[self.data]

    def _find(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if self._words is None:
            letter = ~self.space
            begins, ends = letter.copy(), letter.copy()
            begins[1:] &= ~letter[:-1]
            ends[:-1] &= ~letter[1:]
            cuts = self.offsets[:-1][np.diff(self.offsets) > 0]
            begins[cuts] = letter[cuts]
            inner = cuts[cuts > 0] - 1
            ends[inner] = letter[inner]
            starts = np.flatnonzero(begins)
            self._words = starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets)
        return self._words

    @property
    def starts(self) -> np.ndarray:
        return self._find()[0]

    @property
    def ends(self) -> np.ndarray:
        return self._find()[1]

    @property
    def first(self) -> np.ndarray:
        return self._find()[2]

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A hash of the bytes of each span; lower: A to Z count as a to z."""
        if self._sums is None or self._sums[0] != lower:
            up, _ = _byte_powers.get(len(self.data) + 1)
            sums = np.zeros(len(self.data) + 1, np.uint64)
            values = (_lower_values if lower else _values)[self.data]
            values *= up[:-1]
            np.cumsum(values, out=sums[1:])
            self._sums = lower, sums
        sums = self._sums[1]
        return mix((sums[ends] - sums[starts]) * _byte_powers.get(len(self.data) + 1)[1][starts])

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends, lower)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, first word, hash) of each run of `size` words inside one document."""
        counts = np.maximum(self.n_words - size + 1, 0)
        doc = np.repeat(np.arange(self.docs), counts)
        at = np.arange(len(doc)) + np.repeat(self.first[:-1] - np.cumsum(counts) + counts, counts)
        return doc, at, window_hashes(hashes, at, size)


def window_hashes(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` consecutive values from each position on."""
    up, down = _word_powers.get(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[at + size] - sums[at]) * down[at])


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about `size` bytes and BLOCK_DOCS texts at most; a longer text is a block of its own."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        last = min(last, row + BLOCK_DOCS, len(texts))
        yield Block(slice(row, last), data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def byte_sums(block: Block, table: np.ndarray) -> np.ndarray:
    """Per document, the sum of table[byte] over its bytes."""
    sums = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum(table[block.data], out=sums[1:], dtype=np.int64)
    return np.diff(sums[block.offsets])


def repeated(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(has an equal entry in its document, has an earlier one), for entries in document order."""
    key = mix(hashes + doc.astype(np.uint64) * _BASE)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later = np.zeros(len(key), bool)
    any_other = np.zeros(len(key), bool)
    later[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return any_other, later
