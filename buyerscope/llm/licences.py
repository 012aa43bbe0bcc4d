"""Licence notices in texts, found by their rarest words.

The rarity of each licence word is counted over the texts to be scanned. Every notice
has a phrase that it can't do without, and is looked up by the rarest word of it,
wherever that stands; so notices in one text don't compete. Each licence word near the
phrase then says where the notice would have to begin; if enough different words agree
on a beginning, all its key phrases are verified there. Short phrases that must stand
word for word are found by their rarest word alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.llm.lookup import HashTable, expand
from buyerscope.llm.words import ALPHANUMERIC, LOWER_CASE, Words, split_words, text_groups

#: Phrases that count wherever their words stand one after the other.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Usual notices of public licences: label, text, and the phrases it can't do without.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", ("permission is hereby granted free of charge", "without restriction")),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", ("apache license version 2",)),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", ("gnu general public license", "version 3")),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", ("under the terms of the gnu general public license",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", ("creative commons attribution sharealike",)),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", ("creative commons attribution 4",)),
    ("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
)

#: So many different words must agree on where a notice begins.
LEAST_AGREEING = 4


def _words(text: str) -> Words:
    return split_words(pa.array([text]), ALPHANUMERIC, LOWER_CASE)


@dataclass
class _Sequence:
    label: str
    words: np.ndarray  # places of its words in the vocabulary


class LicenceIndex:
    """Vocabulary of all notices and phrases, with the places at which each word stands."""

    def __init__(self, rarity: dict[int, float] | None = None):
        texts = [*PHRASES, *(text for _, text, _ in NOTICES), *(p for *_, needed in NOTICES for p in needed)]
        self.table = HashTable(np.concatenate([_words(t).hashes for t in texts]))
        place = lambda text: np.searchsorted(self.table.keys, _words(text).hashes)
        self.rarity = np.array([(rarity or {}).get(i, 1.0) for i in range(len(self.table.keys))])
        self.phrases = [_Sequence(label, place(text)) for text, label in PHRASES.items()]
        self.notices = [_Sequence(label, place(text)) for label, text, _ in NOTICES]
        self.needed = [[place(p) for p in phrases] for *_, phrases in NOTICES]
        posts = sorted((w, n, at) for n, notice in enumerate(self.notices) for at, w in enumerate(notice.words))
        self.post_word, self.post_notice, self.post_at = np.array(posts).T
        self.first_post = np.searchsorted(self.post_word, np.arange(len(self.rarity) + 1))

    def stands_at(self, known: np.ndarray, starts: np.ndarray, phrase: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether ``phrase`` stands word for word at each start, inside its text's words first..end-1."""
        good = (starts >= first) & (starts + len(phrase) <= end)
        for j, word in enumerate(phrase):
            good &= known[np.clip(starts + j, 0, len(known) - 1)] == word
        return good

    def starts_of(self, words: Words, known: np.ndarray, phrase: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text and first word of every place of ``phrase``, looked up by its rarest word."""
        rarest = int(np.argmax(self.rarity[phrase]))
        at = np.flatnonzero(known == phrase[rarest])
        doc = np.searchsorted(words.first, at, side="right") - 1
        good = self.stands_at(known, at - rarest, phrase, words.first[doc], words.first[doc + 1])
        return doc[good], at[good] - rarest

    def phrase_places(self, words: Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every place of every phrase: its text, first word and phrase number."""
        found = []
        for n, phrase in enumerate(self.phrases):
            doc, start = self.starts_of(words, known, phrase.words)
            found.append((doc, start, np.full(len(doc), n)))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    def notice_places(self, words: Words, known: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Notices found: text, notice number and the share of the notice's words that stand at their place."""
        for n, notice in enumerate(self.notices):
            phrase = max(self.needed[n], key=lambda p: self.rarity[p].max())
            doc, start = self.starts_of(words, known, phrase)
            if not len(doc):
                continue
            size = len(notice.words)
            low = np.maximum(start + len(phrase) - size, words.first[doc])
            near, at = expand(low, np.minimum(start + size, words.first[doc + 1]) - low)
            near, at = near[known[at] >= 0], at[known[at] >= 0]
            word = known[at]
            hit, post = expand(self.first_post[word], self.first_post[word + 1] - self.first_post[word])
            votes = np.stack([doc[near[hit]], at[hit] - self.post_at[post], word[hit]], axis=1)
            votes = np.unique(votes[self.post_notice[post] == n], axis=0)
            begins, count = np.unique(votes[:, :2], axis=0, return_counts=True)
            for d, begin in begins[count >= LEAST_AGREEING]:
                first, end = max(begin, words.first[d]), min(begin + size, words.first[d + 1])
                here = known[first:end]
                if all(self._contains(here, p) for p in self.needed[n]):
                    there = notice.words[first - begin :][: len(here)]
                    yield int(d), n, float((here == there).sum()) / size

    @staticmethod
    def _contains(here: np.ndarray, phrase: np.ndarray) -> bool:
        if len(here) < len(phrase):
            return False
        return bool((np.lib.stride_tricks.sliding_window_view(here, len(phrase)) == phrase).all(axis=1).any())

    def known_words(self, words: Words) -> np.ndarray:
        """Place in the vocabulary of each word, -1 for other words."""
        known = np.full(len(words.start), -1, dtype=np.int64)
        at, place = self.table.find(words.hashes)
        known[at] = place
        return known


def word_rarity(docs: DataFrame) -> dict[int, float]:
    """Inverse document frequency over all texts of each word in the licence vocabulary (a few hundred at most)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenceIndex()
        total, texts = np.zeros(len(index.rarity), dtype=np.int64), 0
        for batch in batches:
            for group in text_groups(batch, "text"):
                words = split_words(group.column("text"), ALPHANUMERIC, LOWER_CASE)
                at, place = index.table.find(words.hashes)
                seen = np.unique(words.owner[at] * len(total) + place)
                total += np.bincount(seen % len(total), minlength=len(total))
                texts += group.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([-1, *range(len(total))]), pa.array([texts, *total.tolist()])], ["word", "docs"])

    counts = docs.select("text").mapInArrow(counted, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    found = {r["word"]: r["docs"] for r in counts.collect()}
    texts = found.pop(-1, 0)
    return {word: float(np.log((1 + texts) / (1 + n))) for word, n in found.items()}


def licence_report(docs: DataFrame) -> DataFrame:
    """Licences named in each text.

    Returns doc_id, n_words, n_base (places of the fixed phrases), first_word and
    last_word (their smallest and largest first word, null without any), base_labels,
    labels (with those of whole notices) and score: 1 with a fixed phrase, otherwise
    the best notice's share of words found, 0 without any. Null and empty texts have
    no words. Repeated rows and null ids stay.
    """
    rarity = word_rarity(docs)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenceIndex(rarity)
        for batch in batches:
            for group in text_groups(batch, "text"):
                yield _scan(index, group)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scanned,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


def _scan(index: LicenceIndex, group: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(group.column("text"), ALPHANUMERIC, LOWER_CASE)
    known = index.known_words(words)
    n = group.num_rows
    places: list[list[int]] = [[] for _ in range(n)]
    base: list[set[str]] = [set() for _ in range(n)]
    more: list[set[str]] = [set() for _ in range(n)]
    score = [0.0] * n
    for doc, start, phrase in zip(*(x.tolist() for x in index.phrase_places(words, known)), strict=True):
        places[doc].append(start - int(words.first[doc]))
        base[doc].add(index.phrases[phrase].label)
        score[doc] = 1.0
    for doc, notice, share in index.notice_places(words, known):
        more[doc].add(index.notices[notice].label)
        score[doc] = max(score[doc], share)
    columns = {
        "doc_id": group.column("doc_id"),
        "n_words": pa.array(words.counts, pa.int64()),
        "n_base": pa.array([len(p) for p in places], pa.int64()),
        "first_word": pa.array([min(p, default=None) for p in places], pa.int64()),
        "last_word": pa.array([max(p, default=None) for p in places], pa.int64()),
        "base_labels": pa.array([",".join(sorted(b)) for b in base]),
        "labels": pa.array([",".join(sorted(b | m)) for b, m in zip(base, more, strict=True)]),
        "score": pa.array(score, pa.float64()),
    }
    return pa.RecordBatch.from_pydict(columns)
