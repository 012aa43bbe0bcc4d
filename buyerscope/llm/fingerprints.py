"""Fuzzy fingerprints of texts: which hashed byte triplets are common and which are rare.

Every text's byte triplets are counted in 128 buckets. The digest holds the
quarter in which each bucket's count lies, and the text's length on a
logarithmic scale. Small edits move few buckets, so near versions of a text
have near digests.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from buyerscope.llm.words import mix, text_groups

BUCKETS = 128
#: The difference at which two texts count as wholly unlike.
FULL_DIFFERENCE = 300
#: Buckets two or more quarters apart count more than in proportion, as random changes seldom move them so far.
_STEP_COST = np.array([0, 1, 3, 6])
_LENGTH_COST, _LENGTH_LIMIT = 4, 20

_SCATTER = (mix(np.arange(1, 769, dtype=np.uint64)) & np.uint64(BUCKETS - 1)).astype(np.uint8).reshape(3, 256)


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """A digest of 68 hex digits for each text; a null text counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, dtype=np.uint8)[bounds[0] : bounds[-1]] if bounds[-1] > bounds[0] else np.empty(0, dtype=np.uint8)
    bounds = bounds - bounds[0]
    counts = np.zeros((len(texts), BUCKETS), dtype=np.int64)
    if len(data) > 2:
        bucket = _SCATTER[0][data[:-2]] ^ _SCATTER[1][data[1:-1]] ^ _SCATTER[2][data[2:]]
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:] - 2, strict=True)):
            if b > a:
                counts[i] = np.bincount(bucket[a:b], minlength=BUCKETS)
    ordered = np.sort(counts, axis=1)
    quarters = sum((counts > ordered[:, [BUCKETS * q // 4 - 1]]).astype(np.uint8) for q in (1, 2, 3))
    packed = quarters.reshape(-1, BUCKETS // 4, 4) @ np.array([64, 16, 4, 1], dtype=np.uint8)
    length = np.minimum(255, np.round(12 * np.log2(1 + np.diff(bounds)))).astype(np.uint8)
    check = [zlib.crc32(data[a:b]) & 0xFF for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return [f"{n:02x}{c:02x}{body.tobytes().hex()}" for n, c, body in zip(length, check, packed.astype(np.uint8), strict=True)]


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """From 0 (unlike) to 1 (the same) for each pair of digests."""
    a, b = (np.frombuffer(bytes.fromhex("".join(side)), dtype=np.uint8).reshape(len(side), -1) for side in (left, right))
    quarters = lambda x: (x[:, 2:, None] >> np.array([6, 4, 2, 0], dtype=np.uint8)) & 3
    steps = np.abs(quarters(a).astype(np.int64) - quarters(b))
    length = np.minimum(_LENGTH_LIMIT, np.abs(a[:, 0].astype(np.int64) - b[:, 0]) // _LENGTH_COST)
    difference = _STEP_COST[steps].sum(axis=(1, 2)) + length + (a[:, 1] != b[:, 1])
    return np.maximum(0.0, 1 - difference / FULL_DIFFERENCE)


def add_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps each text column to the new name.

    All other columns stay. Null and empty texts have the same fingerprint.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch, next(iter(columns))):
                made = [pa.array(fingerprint_texts(group.column(i)), pa.string()) if name in columns else group.column(i) for i, name in enumerate(group.schema.names)]
                yield pa.RecordBatch.from_arrays(made, [columns.get(name, name) for name in group.schema.names])

    fields = ", ".join(f"`{columns[f.name]}` string" if f.name in columns else f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(fingerprints, fields)


def add_likeness(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a column for each entry of ``pairs``: how like two fingerprint columns are; null if either is."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for a, b in pairs.values():
                known = [(i, x, y) for i, (x, y) in enumerate(zip(batch.column(a).to_pylist(), batch.column(b).to_pylist(), strict=True)) if x and y]
                values = [None] * batch.num_rows
                if known:
                    at, left, right = zip(*known, strict=True)
                    for i, v in zip(at, likeness(left, right).tolist(), strict=True):
                        values[i] = v
                made.append(pa.array(values, pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *pairs])

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), *(f"`{name}` double" for name in pairs)])
    return rows.mapInArrow(compared, fields)
