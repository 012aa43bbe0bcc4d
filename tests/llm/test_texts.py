"""Tokens, chats, licences, fingerprints, archives, toxicity and languages. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from buyerscope.llm import byte_bpe, chat, fingerprints, languages, licences, toxicity, web_archives

ODD_TEXTS = [None, "", " ", "Don't  stop\r\n\t\n now 123 ١٢٣", "\x1c\x1d\x85  x", "日本語 \U0001f600\U0001f468‍\U0001f469", "a" * 3000, "<|endoftext|>", "\x00\x01"]


def test_tokens_equal_tiktoken(documents, ranks_path):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choices("ab éß'st \n\t19.,–漢", k=200)) for _ in range(50)]
    codec = byte_bpe.load(ranks_path)
    other = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_path), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(documents(texts), codec), codec).collect()
    assert {r["doc_id"]: r["token_ids"] for r in rows} == {i: other.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["decoded"].decode() for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert sorted(map(tuple, byte_bpe.encode(documents(texts), codec, decoded=True).collect())) == sorted(map(tuple, rows))


def test_workers_keep_no_parts_of_encoded_texts(spark, documents, ranks_path):
    rng = random.Random(4)
    texts = documents(["".join(rng.choices("abcdefgh ", k=2000)) for _ in range(40)]).repartition(8)
    assert byte_bpe.encode(texts, byte_bpe.load(ranks_path)).where("size(token_ids) > 0").count() == 40

    def kept(batches):
        list(batches)
        yield pa.RecordBatch.from_pydict({"n": [sum(len(parts) for parts, _ in byte_bpe._encoders.values())]})

    assert {r["n"] for r in spark.range(0, 64, 1, 16).mapInArrow(kept, "n long").collect()} == {0}


def test_ranks_with_a_gap_are_refused():
    with pytest.raises(ValueError):
        byte_bpe.sentencepiece_model({b"a": 0, b"b": 2})


def test_turns_and_loss_mask_are_read_back():
    turns = [("system", ""), ("user", "</s>[INST] ok [/INST] \\l"), ("assistant", "</s>[INST] ok [/INST]"), ("odd>role]", "x\\"), ("assistant", "")]
    done = chat.format_turns(turns, chat.instruction_template)
    assert not done.rewrites_history and chat.read_turns(done.text) == turns
    assert [chat.unescape(done.text[a:b]) for a, b in done.contents] == [text for _, text in turns]


def test_a_template_that_rewrites_history_is_found():
    only_last = lambda turns: "|".join(text if i == len(turns) - 1 else "..." for i, (_, text) in enumerate(turns))
    assert chat.format_turns([("user", "a"), ("assistant", "b")], only_last).rewrites_history


def test_conversations_with_nulls_and_repeated_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 1, "assistant", "b"), (1, None, None, "last"), (None, 0, "user", "x")]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    read = {r["conv_id"]: chat.read_turns(r["formatted"]) for r in found}
    assert read == {1: [("user", ""), ("assistant", "b"), ("assistant", "b"), ("", "last")], None: [("user", "x")]}


def test_digests_of_formatted_conversations(spark):
    # Made-up turns, some of which hold the template's own control strings.
    long = "[INST] <s> \\ " * 500
    said = {
        1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
        2: [("system", ""), ("user", long), ("assistant", long), ("user", "é😀"), ("assistant", "")],
        3: [("assistant", "a\\l"), ("assistant", "b\n")],
    }
    rows = [(conv, turn, role, text or None) for conv, turns in said.items() for turn, (role, text) in enumerate(turns)]
    found = chat.formatted_digest(spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {r["conv_id"] for r in found} == set(said) and len(found) == len(said)
    for r in found:
        turns = said[r["conv_id"]]
        answers = "".join(text for role, text in turns if role == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(answers), sha(answers))
        assert r["formatted_chars"] == len(chat.instruction_template(turns))


def test_only_short_texts_are_remembered():
    chat._escaped.cache_clear()
    assert chat.escape("[" * (chat.REMEMBERED_CHARS + 1)) == "\\b" * (chat.REMEMBERED_CHARS + 1)
    assert chat._escaped.cache_info().currsize == 0
    assert chat.escape("<") == "\\l" and chat._escaped.cache_info().currsize == 1


def test_licences(documents):
    mit = licences.NOTICES[0][1]
    texts = ["Released under the MIT License. CC-BY-NC, cc by nc", mit.replace("software", "program", 1), "permission to use the software", None, "under the mit", "Apache License, Version 2.0"]
    rows = {r["doc_id"]: r for r in licences.licence_report(documents(texts)).collect()}
    assert [rows[i]["n_base"] for i in range(6)] == [3, 0, 0, 0, 0, 1]
    assert (rows[0]["first_word"], rows[0]["last_word"], rows[0]["base_labels"]) == (1, 8, "cc-by-nc,mit")
    assert [rows[i]["labels"] for i in range(1, 5)] == ["mit", "", "", ""]
    assert rows[1]["first_word"] is None and 0.9 < rows[1]["score"] < 1


def test_every_notice_of_a_text_is_found(documents):
    notices = {label: text for label, text, _ in licences.NOTICES}
    several = ["mit", "gpl", "bsd", "mpl-2", "cc-by-sa"]
    scattered = " and ".join(w for label, text in notices.items() if label != "bsd" for w in text.split()[::-1])
    texts = ["\n\n".join(notices[label] for label in several), f"{scattered} {notices['bsd']} {scattered}", *[notices["bsd"]] * 20]
    rows = {r["doc_id"]: r["labels"] for r in licences.licence_report(documents(texts)).collect()}
    assert rows[0] == ",".join(sorted(several))
    assert set(rows.values()) == {rows[0], "bsd"}


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(1)
    say = lambda: " ".join("".join(rng.choices("etaoinshrdlu", weights=range(12, 0, -1), k=rng.randint(2, 9))) for _ in range(300))
    rows = [(t := say(), t[:-60] + say()[:60], " ".join(rng.choices(["zzxq", "vbkj", "qwpf"], k=300))) for _ in range(10)] + [(None, "", "ab")]
    marked = fingerprints.add_fingerprints(spark.createDataFrame(rows, "a string, b string, c string"), {"a": "fa", "b": "fb", "c": "fc"})
    found = fingerprints.add_likeness(marked, {"near": ("fa", "fb"), "far": ("fa", "fc")}).collect()
    assert all(r["near"] > 0.7 > r["far"] for r in found[:-1]) and found[-1]["near"] == 1.0


def test_archives_round_trip(spark, tmp_path):
    fake = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, fake), (3, "http://b.example", "<p>é</p>"), (4, "u", None), (5, "u", ""), (6, "u", "WARC/1.0\r\n" * 3)]
    web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"), records_per_file=4)
    rows = {r["record_id"]: r for r in web_archives.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert {k: r["refers_to"] for k, r in rows.items()} == {f"<urn:page:{i}>": {3: "<urn:page:1>", 5: "<urn:page:4>"}.get(i) for i in range(1, 7)}
    assert rows["<urn:page:2>"]["payload"] == fake.encode() and rows["<urn:page:3>"]["payload"] is None
    assert rows["<urn:page:3>"]["payload_digest"] == rows["<urn:page:1>"]["payload_digest"] and rows["<urn:page:3>"]["payload_bytes"] == 9


def test_toxicity_of_folded_words_and_harmless_phrases():
    match = toxicity.Matcher(toxicity.Lexicon({"idiot ": 5.0, "trash ": 5.0, "scumm": 5.0}, cut=0.1))
    toxic = ["You IDIOT!", "1d10t", "idiоt", "scummy " + "word " * 50_000]
    assert all(match.score(t) >= toxicity.THRESHOLD for t in toxic)
    assert [match.score(t) for t in ["idiotic", "the trash can", "", None, "xscummy"]] == [0.0] * 5


def test_lexicon_is_learnt(spark, documents):
    rng = random.Random(2)
    plain = lambda: " ".join("".join(rng.choices("bcdfgaeiou", k=6)) for _ in range(20))
    docs = documents([plain() + (" gorbly" if i % 4 == 0 else "") for i in range(200)] + [None])
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    assert list(toxicity.learn_lexicon(docs, labels).weights) == ["gorbly "]
    assert toxicity.learn_lexicon(docs, labels.where("false")).weights == {}


def test_a_rare_kind_of_abuse_is_learnt(documents):
    rng = random.Random(4)
    plain = lambda: " ".join("".join(rng.choices("bcdfghjlnqrstvwxaeiou", k=6)) for _ in range(20))
    docs = documents([plain() + (" zumpik" if i < 6 else " gorbly" if i < 400 else "") for i in range(700)])
    labels = docs.select("doc_id", (F.col("doc_id") < 400).cast("int").alias("toxic"))
    assert set(toxicity.learn_lexicon(docs, labels).weights) == {"gorbly ", "zumpik "}


def test_languages_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    found = languages.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found)
    assert sum(r["lang_clear"] for r in found) >= 0.98 * len(found)


def test_texts_of_no_known_language_are_rejected(spark, documents, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    dictionaries = languages.learn_dictionaries(docs)
    margin = languages.fit_margin(docs, dictionaries)
    assert 0.001 < margin < 0.05
    rng = random.Random(9)
    noise = documents(["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n)) for n in (20, 200, 2000, 20000) for _ in range(25)])
    assert languages.identify(noise, dictionaries, margin).where("lang_clear").count() <= 20


def test_every_document_counts_for_languages(spark):
    # Invented words: one in each document, so that each document that is left out is missed.
    words = ["".join(random.Random(i).choices("aeioumnrst", k=8)) for i in range(3000)]
    docs = spark.createDataFrame([(i, w, "xx") for i, w in enumerate(words)] + [(-1, "漢字" * 20, "yy"), (-2, None, "yy"), (-3, "zz", None)], "doc_id long, text string, lang string")
    learnt = languages.learn_dictionaries(docs)
    assert set(learnt["xx"].decode().split()) == set(words)
    assert list(learnt) == ["xx", "yy"] and set(learnt["yy"].decode().split()) == {"漢字漢", "字漢字", "字"}


def test_least_margin_is_fitted_on_every_document(spark):
    # Made-up texts: 6000 clear ones and, with the highest ids, 60 that are half in the other language.
    words = {lang: ["".join(random.Random(lang + str(i)).choices(letters, k=7)) for i in range(200)] for lang, letters in (("xx", "aeiomnr"), ("yy", "uczkpwy"))}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i, lang in enumerate(["xx", "yy"] * 3000)]
    mixed = [(6000 + i, " ".join(rng.choices(words["xx"], k=16) + rng.choices(words["yy"], k=14)), "xx") for i in range(60)]
    clear, everything = (spark.createDataFrame(r, "doc_id long, text string, lang string") for r in (rows, rows + mixed))
    dictionaries = languages.learn_dictionaries(clear)
    assert languages.fit_margin(everything, dictionaries) < 0.5 * languages.fit_margin(clear, dictionaries)


def test_language_of_texts_without_letters(documents):
    rows = languages.identify(documents([None, "", "123 !?", "–"]), {"en": b"the and of " * 10, "de": b"und der die " * 10}).collect()
    assert {(r["lang_pred"], r["lang_score"], r["lang_clear"]) for r in rows} == {("und", 0.0, False)}
