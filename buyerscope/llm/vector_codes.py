"""Product-quantisation codes for vectors, learnt with ball k-means in integer arithmetic.

A vector is cut into equal parts. Each part position has a codebook, and a part's code
is the index of its nearest entry. The parts of an entry lie in a ball around it. Only
entries that are at most twice the ball's radius away can be nearer to any of them (by
the triangle inequality): these are the entry's neighbours. Inside the ball, a part in
the stable core is nearer to its entry than half the way to the first neighbour and
keeps its code unseen. A part in the ring behind the k-th neighbour's half way is
compared with k neighbours and no others. Distances are integers, so the codes equal
those of a comparison with every entry, ties included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.llm.scratch import Scratch

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: A component x becomes floor(STEPS * x).
STEPS = 256
#: Components beyond this size would overflow the 64-bit distances.
LARGEST = float(1 << 20)

Codebooks = np.ndarray  # int64, by part, entry and position within the part


def nearest_entries(parts: np.ndarray, book: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code and squared distance of each part (a row), given the codes of the round before.

    Ties go to the lower code. Any given codes lead to the same result; good ones save work.
    """
    codes = codes.astype(np.int64)
    apart = ((book[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)
    np.fill_diagonal(apart, np.iinfo(np.int64).max)  # an entry is no neighbour of its own
    own = ((parts - book[codes]) ** 2).sum(axis=1)
    radius = np.zeros(len(book), dtype=np.int64)
    np.maximum.at(radius, codes, own)
    others = np.argsort(apart, axis=1, kind="stable")
    half_way = np.take_along_axis(apart, others, axis=1)  # of squares: (2 * distance)**2 is compared with it
    ring = np.zeros(len(parts), dtype=np.int64)
    for entry in np.flatnonzero(np.bincount(codes, minlength=len(book))):
        members = np.flatnonzero(codes == entry)
        neighbours = half_way[entry][half_way[entry] <= 4 * radius[entry]]
        ring[members] = np.searchsorted(neighbours, 4 * own[members], side="right")
    best, distance = codes.copy(), own.copy()
    at = np.arange(len(parts))
    for k in range(len(book)):
        at = at[ring[at] > k]
        if not len(at):
            break
        entry = others[codes[at], k]
        found = ((parts[at] - book[entry]) ** 2).sum(axis=1)
        closer = (found < distance[at]) | ((found == distance[at]) & (entry < best[at]))
        best[at[closer]], distance[at[closer]] = entry[closer], found[closer]
    return best, distance


def _cut(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The stored integers of a batch, by vector, part and position."""
    steps = batch.column(batch.schema.get_field_index("steps"))
    return steps.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(batch.num_rows, parts, -1)


def _codes(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("codes").to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1)


def _assign(rows: DataFrame, books: Codebooks) -> DataFrame:
    """Replace codes and error by those of the nearest entries in ``books``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            steps, before = _cut(batch, len(books)), _codes(batch)
            codes, error = np.empty_like(before), np.zeros(batch.num_rows, dtype=np.int64)
            for part, book in enumerate(books):
                codes[:, part], distance = nearest_entries(steps[:, part], book, before[:, part])
                error += distance
            new = {"codes": pa.array([row.tobytes() for row in codes], pa.binary()), "error": pa.array(error)}
            yield pa.RecordBatch.from_arrays([new.get(name, batch.column(name)) for name in batch.schema.names], names=batch.schema.names)

    return rows.mapInArrow(assign, rows.schema)


def _moved(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry at the componentwise floor of its parts' mean; entries without parts stay.

    Every task adds up its own parts first and sends one row for each entry.
    """
    n_parts, n_entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts * n_entries, width), dtype=np.int64)
        counts = np.zeros(n_parts * n_entries, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                entry = (_codes(batch) + np.arange(n_parts) * n_entries).ravel()
                steps = _cut(batch, n_parts).reshape(-1, width)
                counts += np.bincount(entry, minlength=len(counts))
                for i in range(width):  # sums of one batch are exact in a double
                    sums[:, i] += np.bincount(entry, weights=steps[:, i], minlength=len(counts)).astype(np.int64)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"entry": used, "n": counts[used], "sums": list(sums[used])}, pa.schema([("entry", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))

    partial = rows.select("steps", "codes").mapInArrow(add_up, "entry long, n long, sums array<long>")
    totals = partial.groupBy("entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)])
    moved = books.reshape(-1, width).copy()
    for entry, n, *sums in totals.collect():  # one row for each entry at most
        moved[entry] = [s // n for s in sums]
    return moved.reshape(books.shape)


def _usable(vectors: DataFrame, parts: int) -> DataFrame:
    """Vectors whose components are all finite numbers, as integers."""
    fits = lambda x: x.isNotNull() & (F.abs(x) <= LARGEST)  # NaN is larger than any number
    kept = vectors.where((F.size("embedding") >= parts) & (F.size("embedding") % parts == 0) & F.forall("embedding", fits))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("int"))
    return kept.select("vec_id", "label", steps.alias("steps"))


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks that they point into.

    ``vectors`` has vec_id, embedding, label. The result has vec_id, label, codes (one byte
    for each part) and error (squared distances to the entries, summed over the parts).
    Codebooks start as the vectors with the smallest vec_id, at most ``entries`` of them.

    Vectors are left out if they are null, empty, or hold a null, NaN or infinite
    component or one beyond ``LARGEST``, or if their length is no multiple of ``parts``. All
    others must have one length. Repeated rows count as often as they occur. Without
    any vector, the codebooks are empty.
    """
    store = Scratch(vectors.sparkSession, "vector-codes")
    kept = _usable(vectors, parts)
    first = [r["steps"] for r in kept.orderBy("vec_id", "steps").limit(entries).collect()]
    if len({len(steps) for steps in first}) > 1:
        raise ValueError("vectors differ in length")
    books = np.array(first, dtype=np.int64).reshape(len(first), parts, -1 if first else 0).swapaxes(0, 1)
    start = F.lit(bytes(parts))  # the method needs some codes to begin with: entry 0
    coded = kept.select("*", start.alias("codes"), F.lit(0).cast("long").alias("error"))
    if first:
        coded = store(_assign(coded, books))
        for _ in range(rounds):
            books = _moved(coded, books)
            before, coded = coded, store(_assign(coded, books))
            store.drop(before)
    return coded.drop("steps"), books


def codebook_digest(books: Codebooks) -> str:
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def code_report(vectors: DataFrame) -> DataFrame:
    """Per usable vector: its codes as hex digits, its error, its label's total error, and a digest of the codebooks."""
    coded, books = compress(vectors.select("vec_id", "embedding", "label"))
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same_label")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id",
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"),
    )
