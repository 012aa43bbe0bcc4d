"""Chat formatting with templates that are only known by what they return.

A template turns a list of (role, text) turns into one string. Each turn's place
is found by rendering successive prefixes of the conversation and comparing
neighbouring outputs: what a prefix adds is the new turn. A template whose output
does not begin with the output before it rewrites history, and is reported.
Within a turn, a probe character in place of the text shows where the template
puts the text, which gives a loss mask without any marker inside.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: A private-use character that no template writes by itself.
PROBE = "\ue000"

_NAMES = {"\\": "\\", "<": "l", ">": "g", "[": "b", "]": "e"}
_ESCAPES = str.maketrans({sign: f"\\{name}" for sign, name in _NAMES.items()})
_SIGNS = {name: sign for sign, name in _NAMES.items()}


#: Longer texts are escaped anew each time, which bounds what the cache holds.
REMEMBERED_CHARS = 2048


@lru_cache(maxsize=4096)  # every turn is rendered again with each one after it
def _escaped(text: str) -> str:
    return text.translate(_ESCAPES)


def escape(text: str) -> str:
    """The text without the brackets that every control string has at its ends."""
    return _escaped(text) if len(text) <= REMEMBERED_CHARS else text.translate(_ESCAPES)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: _SIGNS[m[1]], text)


def instruction_template(turns: list[Turn]) -> str:
    """``[INST role] text [/INST]`` for what the model reads, ``<s role> text </s>`` for its answers."""
    return "".join([f"<s {escape(role)}> {escape(text)} </s>" if role == "assistant" else f"[INST {escape(role)}] {escape(text)} [/INST]" for role, text in turns])


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`instruction_template` has written."""
    found = re.findall(r"<s ([^<\[>]*)> ([^<\[]*) </s>|\[INST ([^<\[\]]*)\] ([^<\[]*) \[/INST\]", formatted)
    return [(unescape(a or c), unescape(b or d)) for a, b, c, d in found]


@dataclass
class Formatted:
    text: str
    turns: list[tuple[int, int]]  # where each turn begins and ends
    contents: list[tuple[int, int]]  # where the text in it begins and ends
    rewrites_history: bool


def format_turns(turns: list[Turn], template: Template) -> Formatted:
    """Render a conversation and locate its turns.

    After a turn that changed earlier output, spans cannot be told; the lists
    then end with the last turn before it.
    """
    before, spans, contents = template([]), [], []
    for i, (role, _) in enumerate(turns):
        after = template(turns[: i + 1])
        probe = template([*turns[:i], (role, PROBE)])
        at = probe.find(PROBE, len(before))
        if not after.startswith(before) or at < 0:
            return Formatted(template(turns), spans, contents, True)
        spans.append((len(before), len(after)))
        contents.append((at, len(after) - (len(probe) - at - 1)))
        before = after
    return Formatted(before, spans, contents, False)


def format_conversations(rows: DataFrame, template: Template = instruction_template) -> DataFrame:
    """One row per conversation: its formatted text, turn spans and loss mask.

    ``rows`` has conv_id, turn, role and text; other columns are left out. Turns
    go by number, those without one last, those with the same one by role and text;
    repeated rows are turns of their own. A null role or text is empty. ``loss`` holds the spans,
    in code points, of the assistants' texts. A conversation must fit into one
    task, as its text must into one example.
    """

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for turns in batch.column("turns").to_pylist():
                said = [(t["role"] or "", t["text"] or "") for t in turns]
                done = format_turns(said, template)
                loss = [c for c, (role, _) in zip(done.contents, said, strict=False) if role == "assistant"]
                out.append((done.text, done.turns, loss, done.rewrites_history))
            span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
            named = lambda spans: [{"first": a, "end": b} for a, b in spans]
            columns = [
                batch.column("conv_id"),
                pa.array([x[0] for x in out], pa.string()),
                pa.array([named(x[1]) for x in out], span),
                pa.array([named(x[2]) for x in out], span),
                pa.array([x[3] for x in out], pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "turns", "loss", "rewrites_history"])

    turns = F.sort_array(F.collect_list(F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text"))).alias("turns")
    grouped = rows.select("conv_id", "turn", "role", "text").groupBy("conv_id").agg(turns)
    kind = grouped.schema["conv_id"].dataType.simpleString()
    spans = "array<struct<first: long, end: long>>"
    return grouped.mapInArrow(rendered, f"conv_id {kind}, formatted string, turns {spans}, loss {spans}, rewrites_history boolean")


def formatted_digest(rows: DataFrame) -> DataFrame:
    """Per conversation: its turns and the text under its loss mask, read back from the formatted text."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist(), strict=True):
                turns = read_turns(text)
                masked = "".join([unescape(text[s["first"] : s["end"]]) for s in loss])
                said = "".join([f"{role}\n{words}\n" for role, words in turns])
                out.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(masked), hashlib.sha256(masked.encode()).hexdigest(), len(text)))
            columns = [batch.column("conv_id"), *(pa.array(x) for x in zip(*out, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    done = format_conversations(rows)
    kind = done.schema["conv_id"].dataType.simpleString()
    return done.select("conv_id", "formatted", "loss").mapInArrow(
        digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
