"""Groups of documents that share most of their word shingles.

Two documents link when the Jaccard similarity of their shingle sets is at least
three quarters, and a group is everything that links connect. The join is exact. It
rests on one fact: of a document's n shingles, a linked one lacks at most n / 4, and at
most n / 7 if it isn't the larger of the two.

1. Shingles that no other document has are dropped by one shuffle. A document with
   more than n / 4 of them links with nothing, which settles most documents,
   also those that only share common passages.
2. Of the shingles left, only the rarest are needed: so many that a linked document
   can't lack them all (the prefix). Documents with the same prefix and size are
   collapsed into one group.
3. Members are verified against the first document of their group. What links is one
   component.
4. Documents whose prefixes meet in frequent shingles form crowds. A crowd is cut into
   tiles, and each pair of tiles goes to one task, which counts the common shingles of
   all its documents by matrix products and returns only what links components.
5. What is left has rare shingles. Two groups make a pair if they share a shingle of the
   larger one's prefix and of the smaller one's short prefix, for n / 7. Pairs within a
   crowd or a component are done. The members of the others are verified with each other.

Hashes below a threshold stand for the shingles of long documents: what holds for a
set holds for its part with small hashes too, as long as that has more than n / 4.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.llm.components import connected_components
from buyerscope.llm.scratch import Scratch
from buyerscope.llm.words import LOWER_CASE, NON_BLANK, mix, split_words, text_groups

SHINGLE = 5
#: Sizes above which a smaller share of the hashes is enough. Each share leaves over
#: seven standard deviations to n / 4. Sizes up to a third above the next bound count
#: in both classes, so that any two linked documents have a class in common.
SIZE_CLASSES = ((0, 1.0), (128, 0.6), (512, 0.42), (2048, 0.335), (8192, 0.295))
#: Documents that share a prefix shingle with at least so many others form a crowd.
CROWD = 64
#: A tile of a crowd has about so many documents or shingles at most.
TILE_DOCS, TILE_SHINGLES = 512, 250_000
#: Columns of the matrices that are multiplied at once.
MATRIX_COLUMNS = 4096
#: Tables of at most so many rows are sent to all tasks; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted: the text's number and the hash of every shingle.

    A text with fewer words than a shingle has one shingle, all of its words.
    """
    words = split_words(texts, NON_BLANK, LOWER_CASE)
    at, found = words.runs(SHINGLE)
    of = words.owner[at]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == size)
        if len(short):
            at, hashes = words.runs(size)
            whole = np.isin(at, words.first[short])
            of, found = np.append(of, words.owner[at[whole]]), np.append(found, mix(hashes[whole] + np.uint64(size)))
    order = np.lexsort((found, of))
    of, found = of[order], found[order]
    new = np.append(True, (of[1:] != of[:-1]) | (found[1:] != found[:-1]))[: len(of)]
    return of[new], found[new]


def _entries(group: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """One row for each document and size class, and one for each shingle in that class.

    Documents of the group with equal sets are collapsed at once: only the one with
    the smallest id has shingles, the others name it in ``copy_of``.
    """
    doc = group.column("doc_id").to_numpy()
    of, shingle = shingle_sets(group.column("text"))
    size = np.bincount(of, minlength=len(doc))
    ends = np.cumsum(size)
    total = np.append(np.uint64(0), np.cumsum(mix(shingle + np.uint64(1)), dtype=np.uint64))
    identity = np.stack([total[ends] - total[ends - size], size.astype(np.uint64)], axis=1)
    order = np.argsort(doc, kind="stable")
    _, first, which = np.unique(identity[order], axis=0, return_index=True, return_inverse=True)
    copy_of = np.empty_like(doc)
    copy_of[order] = doc[order][first[which.ravel()]]
    leads = np.zeros(len(doc), dtype=bool)
    leads[order[first]] = True
    for number, (above, share) in enumerate(SIZE_CLASSES):
        below = SIZE_CLASSES[number + 1][0] * 4 // 3 if number + 1 < len(SIZE_CLASSES) else np.inf
        inside = (size > above) & (size <= below) & leads
        taken = inside[of] & (shingle <= np.uint64(min(int(share * 2.0**64), 2**64 - 1)))
        emitted = np.bincount(of[taken], minlength=len(doc))
        listed = np.flatnonzero(inside | (~leads | (size == 0)) & (number == 0))
        yield _batch(mix(doc[listed].astype(np.uint64)), doc[listed], number, size[listed], emitted[listed], copy_of[listed])
        yield _batch(mix(shingle[taken] + np.uint64(number)), doc[of[taken]], number)


_ABOUT = pa.struct([("size", pa.int64()), ("emitted", pa.int64()), ("copy_of", pa.int64())])


def _batch(shingle: np.ndarray, doc: np.ndarray, number: int, *about: np.ndarray) -> pa.RecordBatch:
    told = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in about], fields=list(_ABOUT)) if about else pa.nulls(len(doc), _ABOUT)
    return pa.RecordBatch.from_pydict({"shingle": shingle.view(np.int64), "doc_id": doc, "size_class": np.full(len(doc), number, dtype=np.int32), "about": told})


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose shingle has another row, and all rows about documents; rows come by shingle."""
    held, joined = None, False  # the last row waits for the next one
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()[0]
        shingle = rows.column("shingle").to_numpy()
        same = shingle[1:] == shingle[:-1]
        keep = np.append(joined, same) | np.append(same, False) | rows.column("about").is_valid().to_numpy(zero_copy_only=False)
        held, joined = rows.slice(len(shingle) - 1), bool(keep[-1])
        yield rows.slice(0, len(shingle) - 1).filter(pa.array(keep[:-1]))
    if held and joined:
        yield held


def _few(rows: DataFrame) -> DataFrame:
    """The stored table, to be sent to all tasks if it is small."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


def _alive(rows: DataFrame, about: DataFrame, store: Scratch) -> DataFrame:
    """Documents that may have a link, with the number of their rarest shared shingles that are needed."""
    each = rows.groupBy("doc_id", "size_class").agg(F.count("*").alias("shared"))
    needed = F.floor(F.col("size") / 4) - F.col("emitted") + F.col("shared") + 1
    return store(each.join(about, ["doc_id", "size_class"]).withColumn("needed", needed).where("needed > 0").select("doc_id", "size_class", "size", "needed"))


def _prefixes(shared: DataFrame, about: DataFrame, store: Scratch) -> DataFrame:
    """The rarest shared shingles of every document that may have a link.

    Shingles that only settled documents share are single again, which settles
    further documents. The table of all shared shingles is dropped as soon as possible.
    """
    entries = shared.where("about is null").select("shingle", "doc_id", "size_class")
    alive = _alive(entries, about, store)
    dealt = entries.join(_few(alive.select("doc_id", "size_class")), ["doc_id", "size_class"]).repartition("shingle")
    counts = dealt.groupBy("shingle").agg(F.count("*").alias("docs")).where("docs > 1")
    rows = store(dealt.join(counts, "shingle"))
    store.drop(shared)
    alive = _alive(rows, about, store)
    rarest = F.row_number().over(Window.partitionBy("doc_id", "size_class").orderBy("docs", "shingle"))
    ranked = rows.join(_few(alive), ["doc_id", "size_class"]).withColumn("rank", rarest).where("rank <= needed")
    short = F.col("rank") <= F.col("needed") - F.floor(F.col("size") / 4) + F.floor(F.col("size") / 7)
    prefixes = store(ranked.select("shingle", "doc_id", "size_class", "size", short.alias("short")))
    store.drop(rows)
    return prefixes


def _verified(pairs: DataFrame, sets: DataFrame, store: Scratch) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    pairs = store(pairs.select("a", "b").distinct())
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")).join(_few(pairs), "a")
    wanted = store(pairs.select("b").distinct())
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")).join(_few(wanted), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    linked = left.join(right, "b").withColumn("common", common).where(4 * F.col("common") >= 3 * (F.size("of_a") + F.size("of_b") - F.col("common")))
    return store(linked.select("a", "b"))


def _labelled(prefixes: DataFrame, labels: DataFrame) -> DataFrame:
    """Prefix rows with their component, of the shingles that still join several components."""
    rows = prefixes.join(_few(labels.withColumnRenamed("node", "doc_id")), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("shingle")
    return rows.join(mixed, "shingle")


def common_shingles(sets: pa.ListArray) -> np.ndarray:
    """How many shingles each two of n sets have in common, as an n x n matrix."""
    n = len(sets)
    size = np.diff(sets.offsets.to_numpy())
    of, shingle = np.repeat(np.arange(n), size), sets.flatten().to_numpy()
    order = np.lexsort((of, shingle))
    of, shingle = of[order], shingle[order]
    new = np.append(True, shingle[1:] != shingle[:-1])[: len(shingle)]
    column = np.cumsum(new) - 1
    holders = np.bincount(column)
    common = np.zeros((n, n), dtype=np.float32)
    # A shingle of few sets adds one for each pair of them, a frequent one is a column of ones.
    few = holders[column] <= max(2, n // 64)
    rare_of, rare_column = of[few], column[few]
    for apart in range(1, int(holders[holders <= max(2, n // 64)].max(initial=1))):
        same = rare_column[apart:] == rare_column[:-apart]
        pairs = rare_of[:-apart][same] * n + rare_of[apart:][same]
        common += np.bincount(pairs, minlength=n * n).reshape(n, n)
    common += common.T
    of, column = of[~few], np.cumsum(new & ~few)[~few] - 1
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        low, high = np.searchsorted(column, (start, start + MATRIX_COLUMNS))
        ones = np.zeros((n, MATRIX_COLUMNS), dtype=np.float32)
        ones[of[low:high], column[low:high] - start] = 1
        common += ones @ ones.T
    np.fill_diagonal(common, size)
    return common


def _linked(tiles: pa.Table) -> pa.Table:
    """Links (a, b) that connect what is similar in one pair of tiles: each document with the first of its kind."""
    tiles = tiles.sort_by("doc_id").combine_chunks()
    doc, shingles = tiles.column("doc_id").to_numpy(), tiles.column("shingles").chunk(0)
    common = common_shingles(shingles)
    size = common.diagonal()
    similar = 4 * common >= 3 * (size[:, None] + size[None, :] - common)
    first = np.full(len(doc), -1)
    for start in range(len(doc)):
        reached = np.array([start]) if first[start] < 0 else np.empty(0, dtype=np.int64)
        while len(reached):
            first[reached] = start
            reached = np.flatnonzero(similar[reached].any(axis=0) & (first < 0))
    other = first != np.arange(len(doc))
    return pa.table({"a": doc[other], "b": doc[first[other]]})


def _crowds(rows: DataFrame, store: Scratch) -> DataFrame:
    """The crowd of each document that has a frequent prefix shingle: doc_id and crowd."""
    frequent = rows.groupBy("shingle").agg(F.count("*").alias("docs"), F.min("doc_id").alias("b")).where(F.col("docs") > CROWD)
    met = rows.join(frequent.select("shingle", "b"), "shingle").select(F.col("doc_id").alias("a"), "b").distinct()
    return connected_components(met, store).select(F.col("node").alias("doc_id"), F.col("component").alias("crowd"))


def _within_crowds(rows: DataFrame, crowds: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that connect all similar documents of each crowd."""
    members = rows.select("doc_id", "component", "size").distinct().join(crowds, "doc_id")
    tiles = F.greatest(F.ceil(F.count("*") / TILE_DOCS), F.ceil(F.sum("size") / TILE_SHINGLES))
    mixed = members.groupBy("crowd").agg(tiles.alias("tiles"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    own = F.pmod(F.xxhash64("doc_id"), "tiles")
    dealt = members.join(mixed.select("crowd", "tiles"), "crowd").select("doc_id", "crowd", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    pairs = dealt.select("doc_id", "crowd", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return pairs.join(sets, "doc_id").groupBy("crowd", "low", "high").applyInArrow(_linked, "a long, b long")


def _candidates(prefixes: DataFrame, groups: DataFrame, labels: DataFrame, crowds: DataFrame) -> DataFrame:
    """Pairs of documents that may link, outside crowds and components.

    A frequent shingle has all its documents in one crowd, so only shingles of few
    documents make pairs.
    """
    known = crowds.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "full")
    members = groups.join(_few(known), "doc_id", "left").select("size_class", "lead", "doc_id", "crowd", F.coalesce("component", "doc_id").alias("component"))
    about = members.groupBy("size_class", "lead").agg(F.min("crowd").alias("crowd"), F.min("component").alias("low"), F.max("component").alias("high"))
    # Where all its pairs are done: the group's crowd, its one component, or nowhere else.
    whole = F.col("low") == F.col("high")
    place = 4 * F.when(F.col("crowd").isNotNull(), F.col("crowd")).when(whole, F.col("low")).otherwise(F.col("lead"))
    place += F.when(F.col("crowd").isNotNull(), 0).when(whole, 1).otherwise(2)
    about = about.withColumn("place", place)
    leads = prefixes.withColumnRenamed("doc_id", "lead").join(_few(about.select("size_class", "lead", "place")), ["size_class", "lead"])
    mixed = leads.groupBy("shingle").agg(F.min("place").alias("least"), F.max("place").alias("most")).where("least <> most").select("shingle")
    leads = leads.join(mixed, "shingle")
    named = lambda end: [F.col(c).alias(f"{c}_{end}") for c in ("lead", "place", "size", "short")]
    pairs = leads.where("short").select("shingle", "size_class", *named("a")).join(leads.select("shingle", *named("b")), "shingle")
    alike = "size_a <= size_b and 4 * size_a >= 3 * size_b and (size_a < size_b or short_b and lead_a < lead_b)"
    pairs = pairs.where(f"place_a <> place_b and {alike}").select("size_class", "lead_a", "lead_b").distinct()
    itself = about.where("crowd is null and low <> high").select("size_class", F.col("lead").alias("lead_a"), F.col("lead").alias("lead_b"))
    one = members.select("size_class", F.col("lead").alias("lead_a"), F.col("doc_id").alias("a"), F.col("component").alias("of_a"))
    two = members.select("size_class", F.col("lead").alias("lead_b"), F.col("doc_id").alias("b"), F.col("component").alias("of_b"))
    expanded = pairs.union(itself).join(one, ["size_class", "lead_a"]).join(two, ["size_class", "lead_b"])
    return expanded.where("of_a <> of_b and (lead_a <> lead_b or a < b)").select("a", "b")


def find_groups(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, n_shingles and component_id, the smallest doc_id it is linked with over any path.

    ``docs`` has integer doc_id and text. Texts that are null or have no words have no
    shingles and only themselves. Rows without an id are left out. Rows with the same
    id count as one document, with the largest of their sizes. The result is stored; the
    tables on the way to it are deleted.
    """
    store = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch, "text"):
                yield from _entries(group)

    schema = "shingle long, doc_id long, size_class int, about struct<size: long, emitted: long, copy_of: long>"
    emitted = texts.mapInArrow(entries, schema)
    shared = store(emitted.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(_shared, schema))
    about = store(shared.where("about is not null").select("doc_id", "size_class", "about.*"))
    prefixes = _prefixes(shared, about, store)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch, "text"):
                of, shingle = shingle_sets(group.column("text"))
                bounds = np.searchsorted(of, np.arange(group.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([group.column("doc_id"), pa.ListArray.from_arrays(bounds, shingle.view(np.int64))], ["doc_id", "shingles"])

    possible = store(prefixes.select("doc_id").distinct())
    full = store(texts.join(_few(possible), "doc_id", "left_semi").mapInArrow(sets, "doc_id long, shingles array<long>"))

    links = about.where("size > 0 and doc_id <> copy_of").select(F.col("doc_id").alias("a"), F.col("copy_of").alias("b"))
    alike = prefixes.groupBy("doc_id", "size_class", "size").agg(F.xxhash64(F.sort_array(F.collect_list("shingle"))).alias("prefix"))
    first = alike.groupBy("size_class", "size", "prefix").agg(F.min("doc_id").alias("lead"))
    groups = store(alike.join(first, ["size_class", "size", "prefix"]).select("size_class", "lead", "doc_id"))
    members = groups.where("doc_id <> lead").select(F.col("doc_id").alias("a"), F.col("lead").alias("b"))
    links = store(links.union(_verified(members, full, store)))
    labels = connected_components(links, store)

    def connect(found: DataFrame) -> None:
        nonlocal links, labels
        if not found.isEmpty():
            links = links.union(found)
            labels = connected_components(links, store)

    rows = store(_labelled(prefixes, labels))
    crowds = store(_crowds(rows, store))
    connect(store(_within_crowds(rows, crowds, full)))
    connect(_verified(_candidates(prefixes, groups, labels, crowds), full, store))

    sizes = about.groupBy("doc_id").agg(F.max("size").alias("n_shingles"))
    found = sizes.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return store.keep_only(store(found))
