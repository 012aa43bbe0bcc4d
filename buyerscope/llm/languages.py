"""Language identification by compression.

Text compresses best with a dictionary of its own language. For each language a
zstandard dictionary is made of the most frequent words of all its documents; a
document takes the language whose dictionary makes it smallest, and is rejected
when the next language does almost as well.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscope.llm.words import text_groups

#: So many bytes of dictionary for each language; a compressor looks back no further.
DICTIONARY_BYTES = 110_000
#: Longer runs of characters, as in scripts without word spaces, are learnt in pieces.
LONGEST_WORD = 24
RUN_PIECE = 3
#: A language's words are ranked in so many parts first, each in a task of its own.
PARTS = 64
#: Documents are compressed in pieces of so many bytes, each with the dictionary at hand.
PIECE_BYTES = 4000
#: The next best language must need so much more room, as a share of the best size: this part of
#: the margin that all but ``LOST`` of the recognised documents exceed. The distance between the
#: two keeps unusual documents of a known language.
MARGIN_PART = 0.25
LOST = 0.001
#: Used where there are too few of them.
USUAL_MARGIN = 0.005
LEVEL = 5
UNKNOWN = "und"

_ASCII_SIGNS = bytes(b for b in range(128) if not chr(b).isalpha() and not chr(b).isspace())
_PLAIN_SPACES = bytes(32 if b < 128 and chr(b).isspace() else b for b in range(256))


def plain_letters(text: str) -> bytes:
    """The text in lower case without ASCII digits and signs; empty if it has no letter."""
    plain = text.lower().encode().translate(_PLAIN_SPACES, _ASCII_SIGNS).strip()
    if plain.isascii() or any(map(str.isalpha, text)):
        return plain
    return b""


def _known(labelled: DataFrame) -> DataFrame:
    return labelled.where("lang is not null and text is not null")


def words_of(text: str) -> list[bytes]:
    """The words of a text in plain letters, with long runs in pieces."""
    words = []
    for word in plain_letters(text).split():
        if len(word) <= LONGEST_WORD or len(letters := word.decode()) <= LONGEST_WORD:
            words.append(word)
        else:
            words.extend(letters[i : i + RUN_PIECE].encode() for i in range(0, len(letters), RUN_PIECE))
    return words


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of lang, word and how often it occurs, for each group of texts."""
    for group in (group for batch in batches for group in text_groups(batch, "text")):
        found: dict[str, Counter] = {}
        for lang, text in zip(group.column("lang").to_pylist(), group.column("text").to_pylist()):
            found.setdefault(lang, Counter()).update(words_of(text))
        for lang, counts in found.items():
            columns = [pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """For each language its most frequent words, counted over all its documents.

    ``labelled`` has text and lang; rows without a text or a language are left out.
    """
    known = _known(labelled)
    counted = known.select("lang", "text").mapInArrow(_count_words, "lang string, word binary, n long")
    words = counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    often = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    # No more words than this fit. Each part of a language's words passes on only so many, for the last choice.
    parts = Window.partitionBy("lang", "part").orderBy(F.desc("n"), "word")
    likely = words.withColumn("part", F.pmod(F.hash("word"), F.lit(PARTS))).withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= DICTIONARY_BYTES // 2)
    ranked = likely.withColumn("rank", F.row_number().over(often))
    size = F.sum(F.length("word") + 1).over(often.rowsBetween(Window.unboundedPreceding, 0))
    chosen = ranked.withColumn("size", size).where(F.col("size") <= DICTIONARY_BYTES)
    by_language: dict[str, list[bytes]] = {}
    # The most frequent words come last, as near matches take the least room.
    for row in chosen.select("lang", "word").orderBy("lang", F.desc("rank")).collect():
        by_language.setdefault(row["lang"], []).append(bytes(row["word"]))
    # The most frequent language comes first, as it wins when texts are too short to tell.
    frequency = known.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    found = {row["lang"]: b" ".join(by_language.get(row["lang"], [])) for row in frequency.collect()}
    return {lang: raw for lang, raw in found.items() if len(raw) >= 8}


class Compressors:
    """One compressor for each language."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.by_language = {}
        for lang, raw in dictionaries.items():
            words = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            self.by_language[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False)

    def classify(self, text: str | None) -> tuple[str, float]:
        """Language, and how much more room the next best one needs, as a share."""
        plain = plain_letters(text or "")
        if not plain or not self.by_language:
            return UNKNOWN, 0.0
        pieces = [plain[i : i + PIECE_BYTES] for i in range(0, len(plain), PIECE_BYTES)]
        sizes = sorted([(sum([len(c.compress(p)) for p in pieces]), lang) for lang, c in self.by_language.items()], key=lambda s: s[0])
        return sizes[0][1], sizes[1][0] / sizes[0][0] - 1 if len(sizes) > 1 else math.inf


def identify(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = USUAL_MARGIN) -> DataFrame:
    """The rows with lang_pred, lang_margin, lang_score and lang_clear added.

    A null text, or one without a letter, is ``und`` with score 0 and not clear.
    Equal sizes go to the first of ``dictionaries``, and are not clear. Input
    columns with the names of the added ones are replaced.
    """
    added = ("lang_pred", "lang_margin")

    def classified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(dictionaries)
        for group in (group for batch in batches for group in text_groups(batch, "text")):
            found = [compressors.classify(t) for t in group.column("text").to_pylist()]
            made = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*group.columns, *made], [*group.schema.names, *added])

    rows = docs.drop(*added, "lang_score", "lang_clear")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    found = rows.mapInArrow(classified, f"{fields}, lang_pred string, lang_margin double")
    margin = F.col("lang_margin")
    return found.withColumns({"lang_score": 1 - F.exp(-20 * margin), "lang_clear": (margin > 0) & (margin >= least_margin)})


def fit_margin(labelled: DataFrame, dictionaries: dict[str, bytes]) -> float:
    """The least clear margin, from all documents with a text and a language."""
    texts = _known(labelled).select("text", F.col("lang").alias("known"))
    right = identify(texts, dictionaries).where("lang_pred = known and lang_margin > 0")
    # Rounded, the margins take few values, whose counts fit one task for any number of documents.
    n, margin = right.agg(F.count("*"), F.percentile(F.round("lang_margin", 4), LOST)).first()
    return MARGIN_PART * margin if n * LOST >= 1 else USUAL_MARGIN


def held_out(docs: DataFrame) -> F.Column:
    """A fifth of the documents, by their id, from which nothing is learnt."""
    return F.crc32(docs["doc_id"].cast("string").cast("binary")) % 5 == 0


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language of every document and whether it is clear, learnt from those that are not held out."""
    known = docs.where(~held_out(docs))
    dictionaries = learn_dictionaries(known)
    found = identify(docs.select("doc_id", "text"), dictionaries, fit_margin(known, dictionaries))
    return found.select("doc_id", held_out(found).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_clear")
