"""The tree of all conversations' beginnings, with totals for each node.

Equal conversations become one path of turn hashes. The paths are sorted over all
tasks, so that each task holds one stretch of the tree, and a task cuts its stretch
into tries of a bounded size. A trie is a double array: the child of state ``s`` for
turn ``t`` is state ``BASE[s] + t`` if ``CHECK`` of that state is ``s``. Only nodes on a
trie's first and last path can also occur in its neighbours; these few are added up
over all tries, and everything else leaves its task finished.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.llm.scratch import Scratch

#: A trie takes paths until they have so many turns together; a longer path stands alone.
TRIE_TURNS = 100_000
#: Ids of equal conversations are gathered in blocks of 2 ** BLOCK_BITS possible ids.
BLOCK_BITS = 12
#: After so many places without room for several children, the search never starts before them again.
CROWDED = 64

ROOT = bytes(16)
FREE = -1

_NODE = """node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long,
    n_leaves long, saved_tokens long, ends_sha256 string, shared boolean"""
_EDGES = "part int, first array<binary>, first_chars array<long>, last array<binary>"


@dataclass
class Path:
    """The turns of equal conversations."""

    turns: list[bytes]
    chars: list[int]
    n_convs: int = 0
    conv_id: int | None = None  # the smallest
    ends_sha256: str = ""


class DoubleArray:
    """A trie over sequences of small integers; state 0 is its root."""

    def __init__(self, paths: Sequence[Sequence[int]]):
        """``paths`` are distinct, and those with a common beginning are neighbours."""
        self.base, self.check = [0], [0]
        self.states = [0]  # parents before their children
        self._lowest = self._start = 1  # where the search for one and for several free states begins
        open_nodes = deque([(0, 0, len(paths), 0)])
        while open_nodes:
            state, start, stop, depth = open_nodes.popleft()
            starts: dict[int, int] = {}
            for i in range(start, stop):
                if len(paths[i]) > depth:
                    starts.setdefault(paths[i][depth], i)
            if not starts:
                continue
            base = self.base[state] = self._room_for(list(starts))
            stops = [*list(starts.values())[1:], stop]
            for (symbol, first), after in zip(starts.items(), stops):
                self.check[base + symbol] = state
                self.states.append(base + symbol)
                open_nodes.append((base + symbol, first, after, depth + 1))

    def _is_free(self, state: int) -> bool:
        return state >= len(self.check) or self.check[state] == FREE

    def _room_for(self, symbols: list[int]) -> int:
        """A base from which all symbols lead to free states."""
        least, most = min(symbols), max(symbols)
        if len(symbols) == 1:
            while not self._is_free(self._lowest):
                self._lowest += 1
            place = self._lowest
        else:
            place, tried = self._start, 0
            while not all(self._is_free(place - least + s) for s in symbols):
                place, tried = place + 1, tried + 1
                if tried == CROWDED:
                    self._start, tried = place, 0
        if (missing := place - least + most + 1 - len(self.check)) > 0:
            self.check += [FREE] * missing
            self.base += [0] * missing
        return place - least

    def child(self, state: int, symbol: int) -> int | None:
        to = self.base[state] + symbol
        return to if 0 < to < len(self.check) and self.check[to] == state else None


def node_key(parent: bytes, turn: bytes) -> bytes:
    """Names a node in every task by all turns that lead to it."""
    return hashlib.blake2b(parent + turn, digest_size=16).digest()


def trie_nodes(paths: Sequence[Path]) -> Iterator[dict]:
    """All nodes of one trie, with totals over its paths."""
    ids: dict[bytes, int] = {}
    dense = [[ids.setdefault(turn, len(ids)) for turn in path.turns] for path in paths]
    trie = DoubleArray(dense)
    size = len(trie.check)
    n_convs, conv_id, chars, ends = [0] * size, [None] * size, [0] * size, [""] * size
    keys, depths, n_children, n_leaves, saved = [ROOT] * size, [0] * size, [0] * size, [0] * size, [0] * size
    edge = set()
    for number, (path, symbols) in enumerate(zip(paths, dense)):
        state, at_edge = 0, number in (0, len(paths) - 1)
        for depth in range(len(symbols) + 1):
            if depth:
                before, state = state, trie.child(state, symbols[depth - 1])
                if not n_convs[state]:
                    keys[state] = node_key(keys[before], path.turns[depth - 1])
                    depths[state], chars[state] = depth, path.chars[depth - 1]
            n_convs[state] += path.n_convs
            conv_id[state] = path.conv_id if conv_id[state] is None else min(conv_id[state], path.conv_id)
            if at_edge:
                edge.add(state)
        ends[state] = path.ends_sha256
    for state in reversed(trie.states):
        n_leaves[state] = n_leaves[state] or 1
        saved[state] += (n_convs[state] - 1) * chars[state]
        if state:
            parent = trie.check[state]
            n_children[parent] += 1
            n_leaves[parent] += n_leaves[state]
            saved[parent] += saved[state]
    for state in trie.states:
        parent = trie.check[state] if state else None
        yield {
            "node": keys[state],
            "parent": None if parent is None else keys[parent],
            "depth": depths[state],
            "conv_id": conv_id[state],
            "parent_conv_id": None if parent is None or parent in edge else conv_id[parent],
            "n_convs": n_convs[state],
            "n_children": n_children[state],
            "n_leaves": n_leaves[state],
            "saved_tokens": saved[state],
            "ends_sha256": ends[state] or None,
            "shared": state in edge,
        }


def counted_twice(last: Sequence[bytes], first: Sequence[bytes], chars: Sequence[int]) -> Iterator[dict]:
    """Corrections for the nodes that two neighbouring tries share.

    ``last`` is the last path of the one, ``first`` (with ``chars``) the first path of the next.
    """
    common = 0
    while common < min(len(last), len(first)) and last[common] == first[common]:
        common += 1
    goes_on = common == len(last)  # so the end of ``last`` is no leaf
    key, below = ROOT, sum(chars[:common])
    for depth in range(common + 1):
        if depth:
            key = node_key(key, first[depth - 1])
        yield {"node": key, "n_convs": 0, "n_children": -(depth < common), "n_leaves": -goes_on, "saved_tokens": below, "shared": True}
        below -= chars[depth - 1] if depth else 0


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Path]:
    """Join the sorted blocks of equal conversations; their ids are hashed as they pass by."""
    path, digest = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if path is None or row["turns"] != path.turns:
                if path:
                    path.ends_sha256 = digest.hexdigest()
                    yield path
                path, digest = Path(row["turns"], row["chars"], 0, row["conv_id"]), hashlib.sha256()
            digest.update(("," if path.n_convs else "").encode() + row["ids"].encode())
            path.n_convs += row["n_convs"]
    if path:
        path.ends_sha256 = digest.hexdigest()
        yield path


def _tries(paths: Iterator[Path], trie_turns: int) -> Iterator[list[Path]]:
    found, turns = [], 0
    for path in paths:
        if found and turns + len(path.turns) > trie_turns:
            yield found
            found, turns = [], 0
        found.append(path)
        turns += len(path.turns)
    if found:
        yield found


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Conversations as sequences of turn hashes; equal ones share a row for each block of ids.

    Columns turns, chars (code points of each text), block, conv_id (the smallest), n_convs and ids.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("key"), F.length(text).cast("long").alias("chars"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    # collect_list skips the empty turn of a conversation without any.
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = whole.select("conv_id", F.col("turns.key").alias("turns"), F.col("turns.chars").alias("chars"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    return paths.groupBy("turns", "chars", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), ids.alias("ids")
    )


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, trie_turns: int = TRIE_TURNS) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may add conv_ids without
    turns. Turns are ordered by ``turn``, null first, and equal numbers by a hash of the
    turn. A null role or text is an empty one, repeated rows are repeated turns, rows
    without a conv_id are left out, and other columns are ignored. Without conversations
    there are no nodes.

    n_convs counts the conversations that begin so, conv_id is the smallest of them and
    ends_sha256 a digest of those that also end there. n_children counts the next turns,
    n_leaves the nodes below without any. saved_tokens is what storing each turn of the
    node's subtree once saves, in code points. One task holds the hashes of a
    conversation's turns (about 60 bytes each), not their texts.
    """
    store = Scratch(turns.sparkSession, "prefix-tries")
    schema = f"{_NODE}, {_EDGES}"
    arrow = pa.schema(
        [(c, pa.binary()) for c in ("node", "parent")]
        + [(c, pa.int64()) for c in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
        + [("ends_sha256", pa.string()), ("shared", pa.bool_()), ("part", pa.int32())]
        + [("first", pa.list_(pa.binary())), ("first_chars", pa.list_(pa.int64())), ("last", pa.list_(pa.binary()))]
    )
    batch_of = lambda rows: pa.RecordBatch.from_pylist(rows, schema=arrow)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = None, None
        for paths in _tries(_paths(batches), trie_turns):
            yield batch_of(list(trie_nodes(paths)))
            if last:
                yield batch_of(list(counted_twice(last.turns, paths[0].turns, paths[0].chars)))
            first, last = first or paths[0], paths[-1]
        if first:
            yield batch_of([{"part": TaskContext.get().partitionId(), "first": first.turns, "first_chars": first.chars, "last": last.turns}])

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield batch_of(list(counted_twice(row["before"], row["first"], row["first_chars"])))

    paths = store(conversation_paths(turns, conversations))
    built = store(paths.repartitionByRange("turns").sortWithinPartitions("turns", "block").mapInArrow(build, schema))
    # One row for each task that had paths, in the order of the paths.
    edges = built.where("part is not null").withColumn("before", F.lag("last").over(Window.orderBy("part"))).where("before is not null")
    shared = built.where("shared").unionByName(edges.select("before", "first", "first_chars").mapInArrow(correct, schema))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = store(shared.groupBy("node").agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_conv_id"))
    nodes = built.where("not shared").unionByName(merged, allowMissingColumns=True).join(parents, "parent", "left")
    return nodes.select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "merged_conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
