"""Words of many texts at once, as NumPy arrays over the texts' UTF-8 bytes.

A word is a run of bytes of one class, so that a whole Arrow batch is split,
folded and hashed without a Python loop over words. Bytes from 0x80 up belong
to non-ASCII characters; a class takes all of them or none, which makes the
split by bytes equal to the split by characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Everything but a space and the control characters tab to carriage return.
NON_BLANK = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
#: ASCII digits, ASCII lower-case letters and all non-ASCII characters.
ALPHANUMERIC = np.array([0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])

SAME_CASE = np.arange(256, dtype=np.uint8)
#: Turns A-Z into a-z and leaves every other byte alone.
LOWER_CASE = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)

#: Texts are handled in groups of about so many bytes, which bounds memory.
GROUP_BYTES = 1 << 20

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD_BASE = np.uint64(0xD1342543DE82EF95)
#: Tables for groups of the usual size; workers live long, so longer ones are not kept.
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64 at least."""
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        table = np.full(n + (1 << 16), base, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if n <= GROUP_BYTES + 1:
            _powers[int(base)] = table
    return table


@dataclass
class Words:
    """Words of a group of texts, in order."""

    data: np.ndarray  # folded bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # one past its last byte
    first: np.ndarray  # text i has the words first[i] .. first[i + 1] - 1
    _hashes: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    @property
    def hashes(self) -> np.ndarray:
        """64-bit hash of each word; equal words have equal hashes everywhere."""
        if self._hashes is None:
            power = _power_table(_BYTE_BASE, len(self.data) + 1)[: len(self.data)]
            total = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * power, out=total[1:])
            inverse = _power_table(_BYTE_BASE_INVERSE, len(self.data) + 1)
            self._hashes = mix((total[self.end] - total[self.start]) * inverse[self.start])
        return self._hashes

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Word runs of length n inside one text: index of the first word, and hash."""
        h = self.hashes
        if len(h) < n:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        total = np.zeros(len(h) - n + 1, dtype=np.uint64)
        for j in range(n):
            total = total * _WORD_BASE + h[j : len(h) - n + 1 + j]
        owner = self.owner
        at = np.flatnonzero(owner[: len(total)] == owner[n - 1 :])
        return at, mix(total[at])

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def split_words(texts: pa.Array, keep: np.ndarray, fold: np.ndarray = SAME_CASE) -> Words:
    """Split Arrow strings into words: runs of bytes that ``keep`` marks after ``fold``.

    A null text has no words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(values, dtype=np.uint8)[bounds[0] : bounds[-1]] if values is not None and bounds[-1] > bounds[0] else np.empty(0, dtype=np.uint8)
    bounds = bounds - bounds[0]
    data = fold[raw]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = keep[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]  # a word ends where its text ends
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts + 1]
    closes[cuts - 1] = inside[cuts]
    start = np.flatnonzero(opens)
    return Words(data, start, np.flatnonzero(closes) + 1, np.searchsorted(start, bounds))


def text_groups(batch: pa.RecordBatch, column: str, limit: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts have about ``limit`` bytes; a longer text stands alone."""
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
