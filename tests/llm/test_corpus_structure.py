"""Repeated lines, vector codes and prefix trees against brute force. All rows are made up."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from buyerscope.llm import prefix_tries, repeated_lines, vector_codes

BLANKS = " \t\n\x0b\x0c\r"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- lines


def kept_lines(docs: list[tuple[int | None, str | None]]) -> list[tuple]:
    key = lambda line: line.strip(BLANKS).translate({c: c + 32 for c in range(65, 91)})
    first: dict[str, int] = {}
    for doc, text in docs:
        for line in (text or "").split("\n") if doc is not None else []:
            first[key(line)] = min(doc, first.get(key(line), doc))
    found = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(key(x)) < 10 or first[key(x)] == doc]
        found.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return found


@pytest.mark.parametrize("batches", [1, 9])
def test_lines_match_brute_force(documents, batches):
    rng = random.Random(4)
    pool = ["short", "", "  exactly10 ", "EXACTLY10 ", "Ünïcode line É", "ünïcode line é", "a common line of text", "\tA common LINE of text \r", "no\x0bbreak at all"]
    pool += [f"line number {i}" for i in range(60)]
    docs = [(rng.randrange(-500, 500) * 7, "\n".join(rng.choices(pool, k=rng.choice([1, 3, 12])))) for _ in range(120)]
    docs = list(dict(docs).items()) + [(10001, None), (10002, ""), (10003, "\n\n"), (10004, "a common line of text\n" * 3000 + "end of a long text")]
    rows = repeated_lines.remove_repeated_lines(documents(docs).repartition(5).withColumn("n_lines", F.lit("clash")).withColumn("lines", F.lit("own")), batches)
    assert rows.columns == ["doc_id", "text", "lines", "n_lines", "n_dropped", "kept_text"]
    found = {r["doc_id"]: (r["doc_id"], r["n_lines"], r["n_dropped"], r["kept_text"]) for r in rows.collect()}
    assert found == {row[0]: row for row in kept_lines(docs)}


def test_lines_of_rows_without_id_and_of_repeated_rows(documents):
    docs = [(None, "one line of text"), (3, "one line of text\nx"), (3, "one line of text\nx"), (3, "other\none line of text"), (4, "one line of text")]
    rows = repeated_lines.remove_repeated_lines(documents(docs), batches=2).collect()
    assert sorted((r["doc_id"] or 0, r["n_dropped"]) for r in rows) == [(0, 0), (3, 0), (3, 0), (3, 0), (4, 1)]
    assert repeated_lines.repeated_line_report(documents([])).collect() == []


def test_full_levels_are_merged(documents, spark, tmp_path):
    runs = repeated_lines.LineRuns(spark, str(tmp_path), runs_per_level=2)
    sizes = []
    for i in range(5):
        lines = repeated_lines.hashed_lines(documents([f"this is line {i}\nseen in each batch"])).select("hash", "other_hash", "doc_id")
        sizes.append(runs.add(runs.unseen(lines)).count())
    assert sizes == [2, 1, 1, 1, 1]
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert sum(spark.table(name).count() for level in runs.levels for name in level) == 6
    runs.close()


# ---------------------------------------------------------------- vectors


def plain_codes(vectors: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    usable = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v, _ in vectors if usable(v))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v in kept[:entries]] for p in range(parts)]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members: dict[int, list] = {}
            for _, v in kept:
                members.setdefault(nearest(cut(v, p), book)[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(c) for c in zip(*members[k])] if k in members else e for k, e in enumerate(book)]
    found = {}
    for i, v in kept:
        best = [nearest(cut(v, p), books[p]) for p in range(parts)]
        found[i] = (bytes(k for _, k in best), sum(d for d, _ in best))
    return found, books


def vector_rows(n: int, length: int) -> list[tuple]:
    rng = random.Random(8)
    centres = [[rng.gauss(0, 0.3) for _ in range(length)] for _ in range(5)]
    rows = [(3 * i + 1, [float(np.float32(x + rng.gauss(0, 0.05))) for x in rng.choice(centres)], rng.choice([None, 1, 2])) for i in range(n)]
    rows += [(0, [0.0] * length, 1), (2, [0.0] * length, 1), (5, [0.25] * length, None)]  # equal entries tie
    bad = [None, [], [math.nan] * length, [math.inf] + [0.0] * (length - 1), [None] + [0.0] * (length - 1)]
    return rows + [(-1 - i, v, 1) for i, v in enumerate(bad)]


def test_codes_match_brute_force(spark):
    rows = vector_rows(150, 8)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    coded, books = vector_codes.compress(vectors.withColumn("codes", F.lit("clash")), parts=4, entries=12)
    expected, plain_books = plain_codes(rows, 4, 12, vector_codes.ROUNDS)
    assert books.tolist() == plain_books
    assert {r["vec_id"]: (bytes(r["codes"]), r["error"]) for r in coded.collect()} == expected


def test_report_sums_errors_by_label(spark):
    rows = vector_rows(40, 16)
    report = vector_codes.code_report(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert len(report) == 43 and {len(r["code"]) for r in report} == {32}
    label = {i: x for i, _, x in rows}
    for r in report:
        assert r["label_error"] == sum(x["error"] for x in report if label[x["vec_id"]] == label[r["vec_id"]])


def test_no_vectors_and_vectors_of_several_lengths(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_codes.code_report(spark.createDataFrame([], schema)).collect() == []
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [0.5] * 16, 1), (2, [0.5] * 32, 1)], schema))


def test_any_earlier_codes_lead_to_the_same_entries():
    rng = np.random.default_rng(2)
    parts, book = rng.integers(-40, 40, (500, 3)), rng.integers(-40, 40, (30, 3))
    all_distances = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
    for before in (np.zeros(500, dtype=np.int64), rng.integers(0, 30, 500), all_distances.argmin(axis=1)):
        codes, distance = vector_codes.nearest_entries(parts, book, before)
        assert (codes == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


# ---------------------------------------------------------------- prefix trees


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = []
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        has_child = {x[:-1] for x in below if len(x) > len(node)}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(x) == len(node) + 1 for x in below)
        found.append((min(convs), len(node), parent, len(convs), children, len([x for x in below if x not in has_child]), saved, sha256(ends)))
    return sorted(found, key=str)


@pytest.mark.parametrize("trie_turns", [100_000, 7])
def test_nodes_match_brute_force(spark, trie_turns):
    rng = random.Random(6)
    said = [("user", "hi"), ("user", ""), ("assistant", "hello there"), ("user", "é\U0001f600"), ("", "x" * 50)]
    conversations = {i * 37 - 900: rng.choices(said, weights=[9, 1, 3, 1, 1], k=rng.choice([0, 1, 2, 3, 6])) for i in range(150)}
    conversations |= {10**6 + i: said[:3] for i in range(9000, 9200)}
    conversations[5] = [said[0]] * 300
    rows = [(c, n, role or None, text or None) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_tries.prefix_nodes(turns.withColumn("node", F.lit("clash")), ids, trie_turns).collect()
    assert sorted(map(tuple, found), key=str) == plain_nodes(conversations)


def test_nodes_of_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (1, 0, "user", "b"), (None, 0, "user", "a"), (2, 0, "user", "a")]
    found = prefix_tries.prefix_nodes(spark.createDataFrame(rows, schema)).collect()
    a, b = ("user", "a"), ("user", "b")
    assert sorted(map(tuple, found), key=str) == plain_nodes({1: [a, b, b], 2: [a]})
    assert prefix_tries.prefix_nodes(spark.createDataFrame([], schema)).collect() == []


def test_double_array_leads_only_to_given_paths():
    rng = random.Random(1)
    paths = sorted({tuple(rng.choices(range(12), k=rng.randrange(6))) for _ in range(400)})
    trie = prefix_tries.DoubleArray(paths)
    beginnings = {p[:d] for p in paths for d in range(len(p) + 1)}
    assert len(trie.states) == len(set(trie.states)) == len(beginnings)
    for _ in range(2000):
        path, state = rng.choices(range(12), k=rng.randrange(1, 6)), 0
        for depth, symbol in enumerate(path, 1):
            state = trie.child(state, symbol)
            assert (state is not None) == (tuple(path[:depth]) in beginnings)
            if state is None:
                break
