"""Repeated passages, near duplicates and benchmark leaks against brute force. All texts are made up."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from buyerscope.llm import decontamination, near_duplicates, passages, scratch
from buyerscope.llm.words import GROUP_BYTES, NON_BLANK, _powers, split_words

WORDS = [f"w{i}" for i in range(400)]


def made_up(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Plain texts, copies, edited copies, shared passages, and odd rows."""
    rng, found = random.Random(5), []
    for i in range(30):
        found.append(made_up(i, rng.choice([3, 12, 13, 40, 300, 700])))
    for i in range(60):
        text = list(found[rng.randrange(30)])
        for _ in range(rng.choice([0, 0, 1, 2, 6, 12])):
            text[rng.randrange(len(text))] = rng.choice(WORDS)
        found.append(text)
    shared = made_up(99, 20)
    found += [made_up(100 + i, 30) + shared + made_up(200 + i, 30) for i in range(12)]
    plain = [" ".join(t) for t in found]
    rng.shuffle(plain)
    return [*plain, None, "", " \n\t", "one", "One", "a " * 500, "é ü " * 40, "é ü " * 40]


def words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, text or "")


def test_tables_for_large_groups_of_texts_are_not_kept():
    found = split_words(pa.array(["ab " * (1 << 20)]), NON_BLANK)
    assert len(set(found.hashes.tolist())) == 1
    assert all(len(table) < 2 * GROUP_BYTES for table in _powers.values())


def test_repeats_match_brute_force(documents, texts):
    split = [words(t, r"[^\x20\x09-\x0D]+") for t in texts]
    first: dict[tuple, int] = {}
    expected = {}
    for i, w in enumerate(split):
        windows = [tuple(w[j : j + 13]) for j in range(len(w) - 12)]
        gone = {j + k for j, x in enumerate(windows) if first.get(x, i) < i for k in range(13)}
        for x in windows:
            first.setdefault(x, i)
        expected[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    rows = passages.remove_repeats(documents(texts).repartition(5).withColumn("n_words", F.lit("clash")))
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in rows.collect()} == expected


def test_repeats_of_rows_without_id_and_of_repeated_rows(documents):
    text = " ".join(made_up(1, 30))
    rows = passages.remove_repeats(documents([(1, text), (1, text), (None, text), (2, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert passages.remove_repeats(documents([])).collect() == []


def test_each_round_shuffles_its_part_of_the_windows():
    alike = " ".join(made_up(3, 500))
    group = pa.RecordBatch.from_pydict({"doc_id": [0, 1, 2], "text": [alike, alike, " ".join(made_up(4, 2000))]})
    rounds = [passages._stretches(group, passages.WINDOW, number) for number in range(passages.ROUNDS)]
    sent = [len(r.column("windows").flatten()) for r in rounds]
    assert sum(sent) == (500 - 12) + (2000 - 12) and max(sent) < sum(sent) / 2
    assert [sum(size for size, found in zip(r.column("size").to_pylist(), r.column("windows").to_pylist()) if not found) for r in rounds] == [500 - 12, 0, 0]


def test_windows_that_agree_in_half_their_hash_are_no_repeats(documents):
    middle = "w390 w177 w116 w157 w296"
    alike = [f"w116 w263 w162 w138 {middle} w281 w255 w360 w212", f"w71 w115 w198 w203 {middle} w344 w119 w192 w332"]
    _, hashes = split_words(pa.array(alike), NON_BLANK).runs(passages.WINDOW)
    assert len({int(h) & 0xFFFFFFFF for h in hashes}) == 1
    assert [r["n_removed"] for r in passages.remove_repeats(documents(alike)).collect()] == [0, 0]


def test_groups_match_brute_force(documents, texts):
    sets = []
    for t in texts:
        w = words((t or "").translate({c: c + 32 for c in range(65, 91)}), r"[^\x20\x09-\x0D]+")
        sets.append({tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    rows = near_duplicates.find_groups(documents(texts).repartition(5)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("find", [near_duplicates.find_groups, passages.find_repeats])
def test_only_the_result_stays_on_disk(spark, documents, texts, tmp_path, monkeypatch, find):
    monkeypatch.setattr(scratch, "run_dir", lambda spark, name: f"{tmp_path}/{name}")
    found = find(documents(texts))
    assert len(list(tmp_path.glob("*/*"))) == 1 and found.count()


def test_groups_of_an_empty_table_and_repeated_rows(documents):
    assert near_duplicates.find_groups(documents([])).collect() == []
    rows = near_duplicates.find_groups(documents([(7, "a b c"), (7, "a b c"), (None, "a b c"), (3, "A b c")])).collect()
    assert sorted(tuple(r) for r in rows) == [(3, 1, 3), (7, 1, 3)]


@pytest.mark.parametrize("filter_bits", [decontamination.FILTER_BITS, 6])
def test_leaks_match_brute_force(documents, spark, texts, filter_bits):
    items = [(1, " ".join(made_up(99, 20)[3:18])), (2, "one"), (3, None), (10, " ".join(made_up(0, 40)[:12])), (11, "W5! w6?"), (None, "one"), (1, "w1 w2 w3")]
    plain = lambda t: words((t or "").lower(), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = plain(text)
        for j in range(max(1, len(w) - 9)):
            if w:
                windows.setdefault(tuple(w[j : j + 10]), set()).add(item)
    expected = {}
    for i, t in enumerate(texts):
        w, hit, found = plain(t), set(), set()
        for size in {len(x) for x in windows}:
            for j in range(len(w) - size + 1):
                if (x := tuple(w[j : j + size])) in windows:
                    hit |= set(range(j, j + size))
                    found |= windows[x]
        expected[i] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.find_passages(documents(texts), benchmark, filter_bits=filter_bits)
    rows = rows.withColumn("n_hit", decontamination.words_covered("spans")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == expected


def test_leaks_of_repeated_rows_and_of_rows_without_id(documents, spark):
    passage = " ".join(made_up(3, 12))
    docs = documents([(1, passage), (1, passage), (1, "other"), (None, passage), (None, "other"), (None, None)])
    benchmark = spark.createDataFrame([(5, passage), (5, passage), (6, passage)], "item_id long, text string")
    rows = decontamination.find_passages(docs.withColumn("row", F.lit("clash")), benchmark).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], len(r["spans"]), r["items"]) for r in rows) == [
        (0, 0, 0, []), (0, 1, 0, []), (0, 12, 3, ["5", "6"]), (1, 1, 0, []), (1, 12, 3, ["5", "6"]), (1, 12, 3, ["5", "6"])
    ]
    assert decontamination.leak_report(documents([]), benchmark).collect() == []


def test_nothing_leaks_without_a_benchmark(documents, spark):
    docs = documents(["a b", None])
    assert decontamination.remove_contaminated(docs, spark.createDataFrame([], "item_id long, text string")).count() == 2


def test_a_crowd_of_edited_copies_matches_brute_force(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD", 8)
    monkeypatch.setattr(near_duplicates, "TILE_DOCS", 50)
    rng, original, texts = random.Random(11), made_up(300, 60), []
    for i in range(260):
        text = list(original)
        for _ in range(rng.choice([0, 1, 1, 2, 2, 3, 4])):
            text[rng.randrange(60)] = f"own{i}"
        texts.append(text)
    sets = [{tuple(t[j : j + 5]) for j in range(56)} for t in texts]
    label = list(range(260))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 4 * len(a & b) >= 3 * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    assert 3 < len(set(label)) < 200
    rows = near_duplicates.find_groups(documents([" ".join(t) for t in texts]).repartition(3)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(label))


def test_common_shingles_are_counted_for_rare_and_frequent_ones():
    rng = random.Random(2)
    sets = [{rng.randrange(40) for _ in range(20)} | {rng.randrange(40, 4000) for _ in range(60)} for _ in range(200)] + [{7}]
    counted = near_duplicates.common_shingles(pa.array([sorted(s) for s in sets], pa.list_(pa.int64())))
    assert counted.tolist() == [[len(a & b) for b in sets] for a in sets]
