"""Normalize title queries and tokenize text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, which ends at U+3000. Excludes four separator controls that Python also treats as whitespace.
_WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)

# A term is a run of two or more letters, digits or underscores, in any script.
_TERM = r"[\p{L}\p{N}_]{2,}+"


def strip_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def search_key(typed: Column) -> Column:
    """Trim and lowercase a user-entered title for matching; null becomes an empty string."""
    return F.lower(strip_space(F.coalesce(typed, F.lit(""))))


def terms(text: Column) -> Column:
    """Tokenize ``text`` into lowercase terms, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_TERM), 0)
