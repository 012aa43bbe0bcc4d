"""Benchmark passages in documents.

Every benchmark item is a set of windows: each run of ``WINDOW`` words, or the
whole item if it is shorter. A window can only stand in a document that has all of
its word shingles, so one shingle is enough to find it: the one that is rarest
among the documents. Documents and windows are joined on that shingle. Its place in
the window says where the window would begin, and there all of its words are compared.

Windows and shingle counts stay tables. Tasks hold only a filter of a fixed size, which
rules out most words of the documents before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.llm.lookup import BitFilter, expand
from buyerscope.llm.scratch import Scratch
from buyerscope.llm.words import ALPHANUMERIC, LOWER_CASE, split_words, text_groups

WINDOW = 10
SHINGLE = 3
#: The filter for shingles has 2 ** FILTER_BITS bits (16 MB).
FILTER_BITS = 27

_CANDIDATE = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("words", pa.list_(pa.int64()))])
_SPANS = "array<struct<first: long, end: long>>"


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the word runs of ``size``."""
    total = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for j in range(size if len(total) else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[j : len(total) + j]
    return total


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Columns item_id, words (hashes of the window's words) and shingles, one row for each window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch, "text"):
                words = split_words(group.column("text"), ALPHANUMERIC, LOWER_CASE)
                owner, found, shingles = [], [], []
                for item, first, end in zip(group.column("item_id").to_pylist(), words.first[:-1], words.first[1:], strict=True):
                    size = min(window, end - first)
                    for i in range(first, end - size + 1 if size else first):
                        owner.append(item)
                        found.append(words.hashes[i : i + size].view(np.int64))
                        shingles.append(_shingles(words.hashes[i : i + size], min(SHINGLE, size)).view(np.int64))
                hashes = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(owner, pa.string()), pa.array(found, hashes), pa.array(shingles, hashes)], ["item_id", "words", "shingles"])

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(cut, "item_id string, words array<long>, shingles array<long>")


def _documents_with(docs: DataFrame, shingles: BitFilter, sizes: list[int]) -> DataFrame:
    """In how many documents each shingle stands, for all shingles that pass the filter."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (group for batch in batches for group in text_groups(batch, "text")):
            words = split_words(group.column("text"), ALPHANUMERIC, LOWER_CASE)
            for size in sizes:
                found = _shingles(words.hashes, size)
                at = shingles.find(found)
                order = np.lexsort((words.owner[at], found[at]))
                key, owner = found[at][order], words.owner[at][order]
                new = np.ones(len(key), dtype=bool)
                new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
                key, count = np.unique(key[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(count, pa.int64())], ["shingle", "docs"])

    return docs.select("text").mapInArrow(counted, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))


def _filed_windows(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Each distinct window under its rarest shingle, with the shingle's ``offset`` in it.

    A window goes if no document has one of its shingles.
    """
    places = windows.select("words", "shingles").distinct().select("words", F.posexplode("shingles").alias("offset", "shingle"))
    counted = places.join(counts, "shingle", "left").select("words", F.struct(F.coalesce("docs", F.lit(0)).alias("docs"), "offset", "shingle").alias("place"))
    return counted.groupBy("words").agg(F.min("place").alias("place")).where("place.docs > 0").select("words", "place.offset", "place.shingle")


def _candidates(docs: DataFrame, shingles: BitFilter, sizes: list[int], window: int) -> DataFrame:
    """doc_id, n_words and ``candidates``: places of shingles that pass the filter, with the words around them."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (group for batch in batches for group in text_groups(batch, "text")):
            words = split_words(group.column("text"), ALPHANUMERIC, LOWER_CASE)
            owner, first, parts = words.owner, words.first, []
            for size in sizes:
                found = _shingles(words.hashes, size)
                at = shingles.find(found)
                reach = window - size if size == SHINGLE else 0  # a shorter shingle is a whole window
                low = np.maximum(at - reach, first[owner[at]])
                parts.append((at, found[at], low, np.minimum(at + size + reach, first[owner[at] + 1])))
            at, key, low, high = (np.concatenate(p) for p in zip(*parts, strict=True))
            order = np.argsort(at, kind="stable")
            at, key, low, high = at[order], key[order], low[order], high[order]
            near = words.hashes[expand(low, high - low)[1]].view(np.int64)
            around = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(high - low)]), pa.int32()), pa.array(near))
            columns = [pa.array(key.view(np.int64)), pa.array(at - first[owner[at]], pa.int64()), pa.array(at - low, pa.int32()), around]
            ends = pa.array(np.searchsorted(at, first), pa.int32())
            candidates = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, fields=list(_CANDIDATE)))
            yield pa.RecordBatch.from_arrays([group.column("doc_id"), pa.array(words.counts, pa.int64()), candidates], ["doc_id", "n_words", "candidates"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    candidate = "struct<shingle: long, at: long, before: int, words: array<long>>"
    return docs.select("doc_id", "text").mapInArrow(searched, f"doc_id {kind}, n_words long, candidates array<{candidate}>")


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Where windows of ``items`` (item_id, text) stand in ``docs`` (doc_id, text).

    Returns one row for each row of ``docs``, repeated ones and those without an id
    included: doc_id, n_words, spans (first word and end of each window found, from
    0) and items (ids as strings, sorted). Null texts have no words; an item
    without an id marks words but isn't listed. An item_id given to several texts
    has the windows of all of them. A smaller filter gives the same result with more work.
    """
    store = Scratch(docs.sparkSession, "benchmark-passages")
    windows = store(item_windows(items, window))
    sizes = sorted(r["size"] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("size")).distinct().collect())
    if not sizes:
        sizes = [SHINGLE]
    every = BitFilter.of(windows.select(F.explode("shingles").alias("shingle")), "shingle", filter_bits)
    filed = store(_filed_windows(windows, _documents_with(docs, every, sizes)))
    rarest = BitFilter.of(filed, "shingle", filter_bits)
    # Stored, so that the row numbers stay the same.
    found = store(_candidates(docs, rarest, sizes, window).withColumn("row", F.monotonically_increasing_id()))

    places = found.select("row", F.explode("candidates").alias("c")).select("row", "c.shingle", "c.at", "c.before", F.col("c.words").alias("near"))
    begin = F.col("before") - F.col("offset")
    stands = (begin >= 0) & (F.slice("near", F.greatest(begin, F.lit(0)) + 1, F.size("words")) == F.col("words"))
    start = F.col("at") - F.col("offset")
    hits = store(places.join(filed, "shingle").where(stands).select("row", "words", F.struct(start.alias("first"), (start + F.size("words")).alias("end")).alias("span")))
    spans = hits.groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("spans"))
    owners = windows.where("item_id is not null").select("words", "item_id").distinct()
    named = hits.select("row", "words").distinct().join(owners, "words").groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))

    none = F.array().cast(_SPANS), F.array().cast("array<string>")
    clean = found.where("size(candidates) = 0").select("doc_id", "n_words", none[0].alias("spans"), none[1].alias("items"))
    others = found.where("size(candidates) > 0").select("row", "doc_id", "n_words").join(spans, "row", "left").join(named, "row", "left")
    return clean.unionByName(others.select("doc_id", "n_words", F.coalesce("spans", none[0]).alias("spans"), F.coalesce("items", none[1]).alias("items")))


def words_covered(spans: str) -> F.Column:
    """Number of different words in a column of spans, which may overlap."""
    return F.expr(f"""aggregate(array_sort({spans}), named_struct('end', 0L, 'n', 0L),
        (a, s) -> named_struct('end', greatest(a.end, s.end), 'n', a.n + greatest(0L, s.end - greatest(s.first, a.end))), a -> a.n)""")


def leak_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items they come from."""
    return find_passages(docs, items).select(
        "doc_id",
        "n_words",
        words_covered("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark window stands, with all their columns.

    A document without an id can't be traced and stays.
    """
    leaks = find_passages(docs, items).where(F.size("spans") > 0).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
