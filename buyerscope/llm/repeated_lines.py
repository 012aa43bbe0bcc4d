"""Removal of lines that an earlier document has, one batch of documents after the other.

All lines seen so far are kept as runs: tables of line hashes, bucketed and sorted
by hash. Each batch is merged against the runs to find its new lines, which become a
run of their own. Runs have levels. As soon as a level holds ``RUNS_PER_LEVEL`` runs,
they are merged into one of the next level, so a batch meets few runs and each hash
is rewritten once for each level only.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscope.llm.scratch import Scratch

#: Space and the control characters tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
#: Shorter lines are never removed.
LEAST_CHARS = 10
BATCHES = 8
RUNS_PER_LEVEL = 4

HASH = ["hash", "other_hash"]


def line_key(line: Column) -> Column:
    """The line without surrounding blanks, with A-Z (and no other letter) in lower case."""
    key = F.btrim(line, F.lit(BLANKS))
    is_ascii = F.octet_length(key) == F.length(key)
    return F.when(is_ascii, F.lower(key)).otherwise(F.translate(key, string.ascii_uppercase, string.ascii_lowercase))


def hashed_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """doc_id, text_key, line_no and a 128-bit hash for each line that is long enough to be removed."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    keyed = lines.select("doc_id", "text_key", "line_no", line_key(F.col("line")).alias("key")).where(F.length("key") >= least_chars)
    return keyed.select("doc_id", "text_key", "line_no", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("other_hash"))


class LineRuns:
    """The hashes of all lines seen so far."""

    def __init__(self, spark: SparkSession, folder: str, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark = spark
        self.folder = folder
        self.runs_per_level = runs_per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Those of ``lines`` (one for each hash) that no run holds.

        The runs are bucketed by hash like the shuffled lines, so only the lines move.
        """
        for name in (name for level in self.levels for name in level):
            lines = lines.join(self.spark.table(name).select(HASH), HASH, "left_anti")
        return lines

    def add(self, lines: DataFrame) -> DataFrame:
        """Store ``lines`` as a run and return it; merge runs where a level is full."""
        stored = self._write(lines)
        self._place(stored, 0)
        return self.spark.read.schema(lines.schema).parquet(f"{self.folder}/{stored}")

    def close(self) -> None:
        """Take the runs out of the catalog; their files stay."""
        for name in (name for level in self.levels for name in level):
            self.spark.sql(f"DROP TABLE {name}")
        self.levels = []

    def _write(self, lines: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = lines.write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
        writer.option("path", f"{self.folder}/{name}").saveAsTable(name, format="parquet")
        return name

    def _place(self, name: str, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        full = self.levels[level]
        if len(full) < self.runs_per_level:
            return
        first, *others = (self.spark.table(run).select(HASH) for run in full)
        for other in others:
            first = first.union(other)
        merged = self._write(first.repartition(self.buckets, *HASH))
        for run in full:
            self.spark.sql(f"DROP TABLE {run}")
        self.levels[level] = []
        self._place(merged, level + 1)


def _batch_numbers(docs: DataFrame, batches: int) -> Column:
    """Deals documents out to batches of about equal size, in ascending order of doc_id."""
    shares = [i / batches for i in range(1, batches)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] if shares else None
    return sum(((F.col("doc_id") > cut).cast("int") for cut in cuts or []), F.lit(0))


def repeated_line_numbers(docs: DataFrame, batches: int = BATCHES, least_chars: int = LEAST_CHARS) -> DataFrame:
    """doc_id, text_key and the sorted ``dropped`` line numbers of each text that has lines of an earlier document."""
    store = Scratch(docs.sparkSession, "repeated-lines")
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    lines = store(hashed_lines(docs, least_chars).withColumn("batch", _batch_numbers(docs, batches)), partition_by=["batch"])
    runs = LineRuns(docs.sparkSession, store.folder)
    found = []
    for batch in range(batches):
        new = lines.where(F.col("batch") == batch).drop("batch")
        firsts = runs.add(runs.unseen(new.groupBy(*HASH).agg(F.min("doc_id").alias("doc_id"))))
        # With doc_id among the keys, a very frequent line is dealt out over all tasks.
        again = new.join(firsts, [*HASH, "doc_id"], "left_anti")
        found.append(store(again.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("line_no")).alias("dropped"))))
    runs.close()
    all_found, *others = found
    for other in others:
        all_found = all_found.union(other)
    return all_found


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the sorted positions ``dropped``: the stretches between them, joined."""
    last = F.size(dropped)
    start = lambda i: F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
    end = lambda i: F.when(i == last, F.size(lines)).otherwise(F.get(dropped, i))
    return F.flatten(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(lines, start(i) + 1, end(i) - start(i))))


def remove_repeated_lines(docs: DataFrame, batches: int = BATCHES, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Add n_lines, n_dropped and kept_text to documents (doc_id, text, any other columns).

    A line goes if a document with a smaller doc_id has one with the same key
    (:func:`line_key`) of at least ``least_chars`` characters. A null or empty text is
    one empty line. Rows with one doc_id count as one document, so they keep each
    other's lines. Rows without a doc_id keep all lines and take none from others.
    Columns of ``docs`` that have the new names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    dropped = repeated_line_numbers(docs.select("doc_id", text.alias("text")), batches, least_chars)
    given = F.struct(*[c for c in docs.columns if c not in ("n_lines", "n_dropped", "kept_text")]).alias("given")
    split = docs.select(given, "doc_id", F.xxhash64(text).alias("text_key"), F.split(text, "\n", -1).alias("lines"))
    joined = split.join(dropped, ["doc_id", "text_key"], "left")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(_without(F.col("lines"), F.col("dropped")))
    done = joined.select(
        "given",
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        F.array_join(kept, "\n").alias("kept_text"),
    )
    return done.select("given.*", "n_lines", "n_dropped", "kept_text")


def repeated_line_report(docs: DataFrame) -> DataFrame:
    """Per document: its lines, how many of them an earlier document has, and a digest of the others."""
    done = remove_repeated_lines(docs.select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
