"""Removal of passages that an earlier document has already.

Every window of ``WINDOW`` words is looked up by its hash among those of all documents
with smaller ids. Neighbouring windows that are found are joined into a factor, whose
parts may stand in different documents.

The reference is cut into blocks by content. Every window of words has an anchor, the
smallest hash of the short word runs in it, and goes to the block of its anchor. As
equal windows have equal anchors, a stretch of a document has to be matched in that
one block only, and the blocks together hold every window of every document. Inside a
block a factor is extended as long as its windows stand in an earlier document. A
factor that ends only because its anchor does is continued in the next block; so
the windows across each boundary are checked too, and no repeat is cut short.

The hashes of all windows take several times the room of the texts. As no block needs
another, the blocks are searched in rounds, and only the windows of one round are
shuffled at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.llm.scratch import Scratch
from buyerscope.llm.words import NON_BLANK, mix, split_words, text_groups

#: The shortest repeat, in words.
WINDOW = 13
#: Repeats within a group of texts of so many bytes need no shuffle.
GROUP_BYTES = 4 << 20
#: Length of the word runs from which anchors are chosen.
ANCHOR_WORDS = 5
#: Rounds in which the blocks are searched. More need less disk, and each reads all texts again.
ROUNDS = 3

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs that begin where ``breaks`` is set; the first element begins one."""
    starts = np.flatnonzero(np.append(True, breaks))
    return starts, np.diff(np.append(starts, len(breaks) + 1))


def _stretches(group: pa.RecordBatch, window: int, number: int) -> pa.RecordBatch | None:
    """Stretches of windows with one anchor, for their block, if it is searched in round ``number``.

    Windows that an earlier document of the same group has are settled here: they
    come out of the first round as stretches without hashes. A passage in many
    documents so reaches its block once for each group.
    """
    group = group.take(pc.sort_indices(group, sort_keys=[("doc_id", "ascending")]))
    words = split_words(group.column("text"), NON_BLANK)
    at, whole = words.runs(window)
    if not len(at):
        return None
    short = np.zeros(len(words.start), dtype=np.uint64)
    short_at, hashes = words.runs(ANCHOR_WORDS)
    short[short_at] = hashes
    anchor = _sliding_minimum(short, window - ANCHOR_WORDS + 1)[at]
    row = words.owner[at]
    doc = group.column("doc_id").to_numpy()[row]
    _, first_seen, which = np.unique(whole, return_index=True, return_inverse=True)
    settled = doc[first_seen][which] < doc
    starts, size = _runs((row[1:] != row[:-1]) | (settled[1:] != settled[:-1]) | ~settled[1:] & (anchor[1:] != anchor[:-1]))
    now = anchor % np.uint64(ROUNDS) == number
    taken = np.where(settled[starts], number == 0, now[starts])
    starts, size = starts[taken], size[taken]
    begins = at[starts] - words.first[row[starts]]
    spread = mix(doc[starts].astype(np.uint64) * _ODD + begins.astype(np.uint64))
    hashed = np.where(settled[starts], 0, size)
    flat = whole[~settled & now].view(np.int64)
    return pa.RecordBatch.from_pydict(
        {
            "anchor": np.where(settled[starts], spread, anchor[starts]).view(np.int64),
            "doc_id": doc[starts],
            "first": begins,
            "size": size.astype(np.int32),
            "windows": pa.ListArray.from_arrays(np.append(0, np.cumsum(hashed)).astype(np.int32), flat),
        }
    )


def _factors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Factors of a block's stretches, which come by anchor and document.

    Only the windows of the latest anchor are kept from one batch to the next.
    """
    last, seen, seen_doc = None, np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, doc, first, size = (batch.column(c).to_numpy() for c in ("anchor", "doc_id", "first", "size"))
        lists = batch.column("windows")
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        row = np.repeat(np.arange(len(counts)), counts)
        key = lists.flatten().to_numpy().view(np.uint64)
        if last != anchor[0]:
            seen, seen_doc = seen[:0], seen_doc[:0]
        every, owner = np.append(seen, key), np.append(seen_doc, doc[row])
        distinct, at, which = np.unique(every, return_index=True, return_inverse=True)
        repeated = (owner[at][which] < owner)[len(seen) :]
        of_last = (at < len(seen)) & (anchor[0] == anchor[-1])
        of_last[at >= len(seen)] = anchor[row[at[at >= len(seen)] - len(seen)]] == anchor[-1]
        last, seen, seen_doc = anchor[-1], distinct[of_last], owner[at[of_last]]

        place = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        hit = np.flatnonzero(repeated)
        starts, length = _runs((row[hit[1:]] != row[hit[:-1]]) | (hit[1:] != hit[:-1] + 1)) if len(hit) else (hit, hit)
        begins, settled = hit[starts], np.flatnonzero(counts == 0)
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": np.append(doc[row[begins]], doc[settled]),
                "first": np.append(place[begins], first[settled]),
                "end": np.append(place[begins] + length, first[settled] + size[settled]) + window - 1,
            }
        )


def find_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document that lie in a window of an earlier one: doc_id and spans (first word, end).

    ``docs`` has integer doc_id and text. Documents without repeats have no row, nor
    have those without an id. Rows with the same id are one document and don't repeat
    each other. Spans may overlap. The result is stored, so that no shuffle of windows
    is left when it is read.
    """
    store = Scratch(docs.sparkSession, "repeated-passages")
    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def search(number: int) -> DataFrame:
        def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for group in text_groups(batch, "text", GROUP_BYTES):
                    if (found := _stretches(group, window, number)) is not None:
                        yield found

        blocks = rows.mapInArrow(stretches, "anchor long, doc_id long, first long, size int, windows array<long>")
        ordered = blocks.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
        return store(ordered.mapInArrow(lambda batches: _factors(batches, window), "doc_id long, first long, end long"))

    spans = reduce(DataFrame.union, [search(number) for number in range(ROUNDS)])
    return store.keep_only(store(spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))))


def _without(text: str | None, spans: list[dict] | None, layout: bool) -> tuple[int, int, str]:
    data = (text or "").encode()
    words = data.split()
    if not spans:
        return len(words), 0, data.decode() if layout else b" ".join(words).decode()
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(depth, [min(s["first"], len(words)) for s in spans], 1)
    np.add.at(depth, [min(s["end"], len(words)) for s in spans], -1)
    keep = np.cumsum(depth[:-1]) == 0
    if layout:
        # A word goes with the blanks behind it.
        starts = [m.start() for m in _WORD.finditer(data)] + [len(data)]
        kept = data[: starts[0]] + b"".join(data[a:b] for a, b, k in zip(starts, starts[1:], keep.tolist()) if k)
    else:
        kept = b" ".join(compress(words, keep.tolist()))
    return len(words), len(words) - int(keep.sum()), kept.decode()


def remove_repeats(docs: DataFrame, window: int = WINDOW, layout: bool = False) -> DataFrame:
    """The rows of ``docs`` with n_words, n_removed and kept_text: the words that are left, with single spaces,
    or with ``layout`` as they stand in the text, with its line breaks and indentation.

    Null texts have no words. Rows without an id keep all words. Rows that share an
    id should have the same text; each loses the words at the places found in any of
    them. Input columns with the names of the added ones are replaced.
    """
    added = ["n_words", "n_removed", "kept_text"]
    rows = docs.drop(*added, "_spans")
    kept = rows.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch, "text"):
                done = [_without(t, s, layout) for t, s in zip(group.column("text").to_pylist(), group.column("_spans").to_pylist(), strict=True)]
                columns = [c for c, name in zip(group.columns, group.schema.names, strict=True) if name != "_spans"]
                made = [pa.array([x[i] for x in done], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays([*columns, *made], [*kept, *added])

    spans = find_repeats(docs, window).withColumnRenamed("spans", "_spans")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    joined = rows.join(spans, "doc_id", "left").select(*kept, "_spans")
    return joined.mapInArrow(cut, f"{fields}, n_words long, n_removed long, kept_text string")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: words, words removed and a digest of those kept."""
    rows = remove_repeats(docs.select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
