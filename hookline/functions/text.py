"""Text helpers that reproduce Python's string predicates as JVM expressions.

URLs arrive with every kind of surrounding white space (tabs, CR/LF, U+3000).
Spark's ``trim`` removes spaces only, so stripping here uses the exact set of
characters for which Python's ``str.isspace`` is true, derived at import time.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def _code_points(predicate) -> list[int]:
    return [c for c in range(sys.maxunicode + 1) if predicate(chr(c))]


def _ranges(points: list[int]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for c in points:
        if out and out[-1][1] == c - 1:
            out[-1] = (out[-1][0], c)
        else:
            out.append((c, c))
    return out


def _class_body(points: list[int]) -> str:
    """Body of a regex character class (Java and RE2 syntax) covering the points."""
    parts = []
    for lo, hi in _ranges(points):
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "".join(parts)


# Every character for which Python's str.isspace() is true (29 of them).
WHITESPACE = "".join(chr(c) for c in _code_points(str.isspace))

# Characters for which str.isdigit() is true but which are not decimal digits (Nd),
# e.g. superscripts and circled digits; Python counts them as digits.
_EXTRA_DIGITS = [c for c in _code_points(str.isdigit) if not chr(c).isdecimal()]

# Regex classes matching Python's isdigit() and "not isalnum()" one character at a time.
# str.isalnum() coincides with the Unicode letter and number categories.
DIGIT_CLASS = "[\\p{Nd}" + _class_body(_EXTRA_DIGITS) + "]"
NON_ALNUM_CLASS = "[^\\p{L}\\p{N}]"
WHITESPACE_CLASS = "[" + _class_body(_code_points(str.isspace)) + "]"


def strip(col: Column | str) -> Column:
    """Python ``str.strip()``: drop leading and trailing white space of any kind."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def non_blank(col: Column | str) -> Column:
    """True when the value is not null and not empty after stripping."""
    s = strip(col)
    return s.isNotNull() & (F.length(s) > 0)


def count_matches(col: Column, pattern: str) -> Column:
    """Non-overlapping matches of a regex, scanned left to right (Python ``str.count`` for literals)."""
    return F.regexp_count(col, F.lit(pattern))


def count_literal(col: Column, text: str) -> Column:
    """Non-overlapping occurrences of a literal, as Python ``str.count``, without a regex."""
    removed = F.length(col) - F.length(F.replace(col, F.lit(text), F.lit("")))
    return (removed / F.lit(len(text))).cast("int")


def longest_run(col: Column, pattern: str) -> Column:
    """Length of the longest match of ``pattern`` (a run class such as ``[0-9]+``), 0 when none."""
    runs = F.regexp_extract_all(col, F.lit(pattern), 0)
    return F.coalesce(F.array_max(F.transform(runs, lambda x: F.length(x))), F.lit(0))


# The same white-space set as a DuckDB/SQL expression, for reference SQL of the jobs.
WHITESPACE_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
