"""Format film values for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.functions.numbers import finite, or_zero

# HTML special characters and their entities. The ampersand must come first to avoid double escaping.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#039;"}


def release_year(release_date: Column, missing: str = "N/A") -> Column:
    """Return the first four characters of the date, or ``missing`` if it is null."""
    return F.coalesce(F.substring(release_date, 1, 4), F.lit(missing))


def preview(text: Column, length: int = 200) -> Column:
    """Limit ``text`` to ``length`` characters for a result card, appending an ellipsis if truncated."""
    text = F.coalesce(text, F.lit(""))
    return F.when(
        F.length(text) > length, F.concat(F.substring(text, 1, length), F.lit("..."))
    ).otherwise(text)


def genre_tags(genres: Column, limit: int = 3) -> Column:
    """Return the first ``limit`` words of the space-separated genre names as tags for a result card."""
    return F.slice(F.array_remove(F.split(genres, " "), ""), 1, limit)


def verdict(
    is_successful: Column,
    yes: str = "Successful film",
    no: str = "Less successful film",
) -> Column:
    """Map a 0/1 success prediction to its display label."""
    return F.when(is_successful == 1, yes).when(is_successful == 0, no)


def grouped_digits(amount: Column) -> Column:
    """Round half up to an integer and format with thousands separators; null becomes "0"."""
    shifted = or_zero(finite(amount)) + 0.5
    return F.format_number(shifted - F.pmod(shifted, F.lit(1.0)), 0)


def percent(share: Column) -> Column:
    """Convert a fraction between 0 and 1 to a percentage with one decimal place."""
    return F.round(share * 100, 1)


def escape_html(text: Column) -> Column:
    """Escape HTML special characters in ``text``; null becomes an empty string."""
    escaped = F.coalesce(text, F.lit(""))
    for character, entity in _HTML_ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped
