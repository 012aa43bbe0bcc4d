"""Toxicity by a learnt lexicon.

Texts are folded first, so that look-alike letters and digits in place of letters
match the plain word. An Aho-Corasick automaton finds all lexicon words in one
pass; words inside a harmless phrase don't count. The lexicon holds whole words and,
where a word of abuse has many endings, its stem. The weights found are divided by
a slowly growing function of the text's length.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most so many labelled documents are learnt from.
TRAINING_DOCS = 20_000
#: A word or stem must stand in so many different toxic training documents,
LEAST_DOCS = 5
#: and so large a share of the training documents that have it must be toxic.
LEAST_PURITY = 0.85
STEM_LENGTHS = range(4, 9)
#: A stem gives way to a longer one, or to a word, that has this share of its documents.
SAME_SHARE = 0.9
#: Documents with this score or more are called toxic.
THRESHOLD = 0.7

#: Phrases in which a word of abuse has a harmless sense.
HARMLESS_PHRASES = ("trash can", "trash bin", "white trash bag", "clown fish", "idiot proof", "pond scum", "soap scum", "loser bracket", "sore loser rule")

#: Letters of other scripts, digits and a sign that pass for a Latin letter.
LOOK_ALIKES = str.maketrans(
    "аеорсухіјѕһԁӏԛԝьвкмнт" + "αοενρτυικ" + "013457@",
    "aeopcyxijshdlqwbbkmht" + "aoevptuik" + "oieasta",
)
_MARKS = re.compile("[­̀-ͯ​-‏⁠﻿]")
_WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    """Lower case, without invisible marks, and with look-alikes replaced."""
    plain = text.lower()
    return (plain if plain.isascii() else _MARKS.sub("", plain)).translate(LOOK_ALIKES)


@dataclass
class Lexicon:
    """Weights of words (which end in a space) and stems, and the weight for its length that makes a text toxic."""

    weights: dict[str, float]
    cut: float
    harmless: tuple[str, ...] = HARMLESS_PHRASES


class Matcher:
    def __init__(self, lexicon: Lexicon):
        self.cut = lexicon.cut
        self.automaton = ahocorasick.Automaton()
        for term, weight in lexicon.weights.items():
            self.automaton.add_word(term.rstrip(), (len(term.rstrip()), term.endswith(" "), weight))
        for phrase in map(fold, lexicon.harmless):
            self.automaton.add_word(phrase, (len(phrase), True, 0.0))
        self.automaton.make_automaton()

    def weight(self, text: str | None) -> float:
        """Sum of the weights of all matches, over log2 of the text's length."""
        plain = fold(text or "")
        found, harmless = [], []
        for last, (size, whole, weight) in self.automaton.iter(plain):
            first, end = last - size + 1, last + 1
            if (first == 0 or not plain[first - 1].isalnum()) and (not whole or end == len(plain) or not plain[end].isalnum()):
                (found if weight else harmless).append((first, end, weight))
        total = sum([w for a, b, w in found if not any(x <= a and b <= y for x, y, _ in harmless)])
        return total / math.log2(16 + len(plain))

    def score(self, text: str | None) -> float:
        """From 0 to 1; THRESHOLD at the cut."""
        weight = self.weight(text)
        return weight / (weight + self.cut * (1 - THRESHOLD) / THRESHOLD) if weight else 0.0


def _terms(words: list[str]) -> set[str]:
    """The words, each with a space behind it, and their stems."""
    return {w + " " for w in words} | {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}


def _version(words: list[str]) -> int:
    """The smallest hash of three words in a row, which versions of one document mostly share."""
    return min([zlib.crc32(" ".join(three).encode()) for three in zip(words, words[1:], words[2:])], default=0)


def learn_lexicon(docs: DataFrame, labels: DataFrame, most_docs: int = TRAINING_DOCS) -> Lexicon:
    """Learn from the texts of at most ``most_docs`` rows of ``labels`` (doc_id, toxic 0 or 1).

    Versions of one toxic document count once, so that words which only share a copied
    text with abuse stay out. Rows without a label or a text teach nothing.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    ids = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs)
    totals = {r["toxic"]: r["n"] for r in ids.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(ids), "doc_id")

    def toxic_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_WORD.findall(fold(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"version": pa.array(map(_version, texts), pa.int64()), "terms": pa.array([sorted(_terms(t)) for t in texts], pa.list_(pa.string()))})

    said = sample.where("toxic = 1").select("text").mapInArrow(toxic_terms, "version long, terms array<string>")
    frequent = said.select("version", F.explode("terms").alias("term")).distinct().groupBy("term").count().where(F.col("count") >= LEAST_DOCS)
    toxic = {r["term"]: r["count"] for r in frequent.collect()}  # the sample bounds their number

    def clean_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(_terms(_WORD.findall(fold(text))) & toxic.keys())
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "docs"])

    others = sample.where("toxic = 0").select("text").mapInArrow(clean_counts, "term string, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    clean = {r["term"]: r["docs"] for r in others.collect()}
    pure = {t: n for t, n in toxic.items() if n >= LEAST_PURITY * (n + clean.get(t, 0))}
    longer: dict[str, int] = {}  # the most documents that a longer pure term has
    for term, n in pure.items():
        for end in range(min(STEM_LENGTHS), len(term)):
            longer[term[:end]] = max(longer.get(term[:end], 0), n)
    best = {t: n for t, n in pure.items() if longer.get(t, 0) < SAME_SHARE * n}
    best = {t: n for t, n in best.items() if not any(t[:end] in best for end in range(min(STEM_LENGTHS), len(t)))}
    odds = (totals.get(0, 0) + 1) / (totals.get(1, 0) + 1)
    weights = {t: math.log((n + 0.5) / (clean.get(t, 0) + 0.5) * odds) for t, n in best.items()}
    weights = dict(sorted(((t, w) for t, w in weights.items() if w > 0), key=lambda x: (-x[1], x[0])))
    # One match is enough in a text of up to a million characters.
    return Lexicon(weights, cut=0.5 * min(weights.values(), default=1.0) / math.log2(16 + 1_000_000))


def add_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows with ``toxicity`` added, from 0 to 1; null and empty texts have 0.

    An input column of that name is replaced.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            scores = pa.array([matcher.score(t) for t in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "toxicity"])

    rows = docs.drop("toxicity")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(scored, f"{fields}, toxicity double")


def held_out(docs: DataFrame) -> F.Column:
    """A third of the documents, by their id, from which nothing is learnt."""
    return F.crc32(docs["doc_id"].cast("string").cast("binary")) % 3 == 1


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, with a lexicon learnt from labelled documents that are not held out."""
    lexicon = learn_lexicon(docs, labels.where(~held_out(labels)))
    found = add_scores(docs.select("doc_id", "text"), lexicon)
    return found.select("doc_id", held_out(found).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
