"""Membership of many 64-bit hashes in a small sorted table, or in a large one by a filter of fixed size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 20


class HashTable:
    """Finds hashes in a table; most of those that are not in it are ruled out by their top bits."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys.astype(np.uint64))
        self.maybe = np.zeros(1 << _BITS, dtype=bool)
        self.maybe[(self.keys >> np.uint64(64 - _BITS)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` of those in the table, and their places in ``keys``."""
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(64 - _BITS)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        found = self.keys[place] == hashes[at] if len(self.keys) else np.zeros(0, dtype=bool)
        return at[found], place[found]


class BitFilter:
    """One bit for the top ``bits`` bits of a hash: finds all hashes of a table, and few others.

    Its size depends on ``bits`` and not on the table. Only words with a set bit are sent to tasks.
    """

    def __init__(self, places: np.ndarray, words: np.ndarray, bits: int):
        self.places, self.words, self.bits = places, words, bits
        self._all: np.ndarray | None = None

    @classmethod
    def of(cls, rows: DataFrame, column: str, bits: int) -> BitFilter:
        """Filter for a column of 64-bit hashes; ``bits`` is 6 at least."""
        top = F.shiftrightunsigned(column, 64 - bits)
        bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - bits}) & 63 as int))")
        words = rows.groupBy(F.shiftrightunsigned(top, 6).alias("place")).agg(F.bit_or(bit).alias("word")).toArrow()
        return cls(words["place"].to_numpy(), words["word"].to_numpy().view(np.uint64), bits)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that may be in the table."""
        if self._all is None:
            self._all = np.zeros(1 << (self.bits - 6), dtype=np.uint64)
            self._all[self.places] = self.words
        top = hashes >> np.uint64(64 - self.bits)
        return np.flatnonzero((self._all[(top >> np.uint64(6)).astype(np.int64)] >> (top & np.uint64(63))) & np.uint64(1))


def expand(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All members of ranges: for each, the number of its range and its own index."""
    of = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    return of, starts[of] + within
