"""Folding typed place names into comparison keys.

City names arrive as typed: 'sao paulo', 'São Paulo', 'SAO PAULO ' and so on.
``fold_name`` trims surrounding white space, lower-cases, removes accents
(decomposes letters and drops the combining marks) and squeezes inner runs of
white space to one blank, all with built-in JVM functions.

Accent removal uses ``translate`` with a character map derived once, by rule,
from all Unicode decompositions in Python's ``unicodedata``: every letter whose
canonical decomposition is one base character followed only by combining marks
maps to that base character. Combining marks that arrive already decomposed are
removed by a regular expression.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every blank that Unicode knows, also no-break and ideographic ones.
_BLANKS = r"\p{IsWhite_Space}+"


@functools.cache
def accent_map() -> tuple[str, str]:
    """(accented letters, their base letters) for ``translate``."""
    src, dst = [], []
    for ch in map(chr, range(0x80, sys.maxunicode + 1)):
        if unicodedata.decomposition(ch):
            base, *marks = unicodedata.normalize("NFD", ch)
            if marks and all(map(unicodedata.combining, marks)):
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(value: Column) -> Column:
    src, dst = accent_map()
    return F.regexp_replace(F.translate(value, src, dst), r"\p{M}+", "")


def fold_name(value: Column) -> Column:
    """Comparison key of a typed name; NULL stays NULL."""
    trimmed = F.regexp_replace(value, f"^{_BLANKS}|{_BLANKS}$", "")
    folded = strip_accents(F.lower(trimmed))
    return F.regexp_replace(folded, _BLANKS, " ")


def fold_code(value: Column) -> Column:
    """Trimmed, upper-cased code such as a state; NULL stays NULL."""
    return F.upper(F.regexp_replace(value, f"^{_BLANKS}|{_BLANKS}$", ""))
