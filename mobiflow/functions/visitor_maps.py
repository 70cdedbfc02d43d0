"""Visitor maps: JSON object text of ``{origin code: visitor count}``.

A cell is accepted when it follows the grammar of a strict JSON object whose
values are whole numbers; single quotes, trailing commas, fractional or quoted
counts, trailing text and cut-off text are malformed, and so is a count of more
than 18 digits.  Spark's JSON reader is more lenient, so the grammar is checked
on the text, and only accepted text is parsed, once.  A map that repeats a key
keeps every entry.

Repetitions in the grammar never give back what they took, so the check needs
no stack and runs in linear time on maps of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAP_TYPE = "map<string,bigint>"

_SPACE = r"[ \t\r\n]*+"
_KEY = r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*+"'
_ENTRY = rf"{_KEY}{_SPACE}:{_SPACE}-?(?:0|[1-9][0-9]{{0,17}}+){_SPACE}"
_STRICT_MAP = rf"\A{_SPACE}\{{{_SPACE}(?:{_ENTRY}(?:,{_SPACE}{_ENTRY})*+)?+\}}{_SPACE}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_visitor_map(text: Column | str) -> Column:
    """True for text that is a strict visitor map; null for null."""
    return _col(text).rlike(_STRICT_MAP)


def read_visitor_map(text: Column | str) -> Column:
    """The map in a text already known to be a strict visitor map."""
    return F.from_json(_col(text), MAP_TYPE)


def parse_visitor_map(text: Column | str) -> Column:
    """Strictly parsed map, or null when the text is null or malformed."""
    return F.when(is_visitor_map(text), read_visitor_map(text))


def is_malformed(text: Column | str) -> Column:
    """True for a non-null cell that is not a strict visitor map."""
    return _col(text).isNotNull() & ~is_visitor_map(text)
