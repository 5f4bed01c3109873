"""Strictly parse the top-level fields of a JSON object, preserving their types.

Spark's built-in JSON functions are lenient. With a string schema they skip over nested values but lose
track of whether a field was a JSON string, so every string, including keys, is first prefixed with a marker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.functions.binding import let, rewrite_until_stable

_STRING_MARKER = "s"
# Spark's parser rejects values whose nesting depth or digit count exceeds this limit.
_PARSER_LIMIT = 1000
_MAX_COLLAPSE_DEPTH = 3000

# JSON grammar from RFC 8259.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR = rf"{_SPACE}(?:{_STRING}|-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+|true|false|null){_SPACE}"
_MEMBER = rf"{_SPACE}{_STRING}{_SPACE}:{_SCALAR}"
_FLAT_CONTAINER = rf"\[(?:{_SCALAR}(?:,{_SCALAR})*+|{_SPACE})\]|\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_SPACE})\}}"

_STRICTLY_QUOTED_OBJECT = rf"""\A{_SPACE}\{{(?:[^"']++|{_STRING})*+\z"""
# Each match resumes where the previous one ended and skips whole strings, so their contents are never modified.
_NEXT_FLAT_CONTAINER = rf'\G((?:\A{_SPACE}\{{|[^"\[{{]++|{_STRING}|(?!{_FLAT_CONTAINER})[\[{{])*+)(?:{_FLAT_CONTAINER})'
_NEXT_LONG_DIGITS = (
    rf'\G((?:[^"0-9]++|{_STRING}|[0-9]{{1,320}}+(?![0-9]))*+[0-9]{{320}})[0-9]++'
)


def parse_object_fields(text: Column, names: Sequence[str]) -> Column:
    """Parse the named top-level fields into a struct, or return null unless ``text`` is exactly one valid JSON object.

    Read a field with ``string_value`` or ``number_value``. Absent fields are null; duplicate keys use the last value.
    """

    def parse(marked_json: Column) -> Column:
        def build_struct(values: Column) -> Column:
            defaults = (
                F.when(
                    F.array_contains(
                        F.json_object_keys(marked_json), _STRING_MARKER + name
                    ),
                    "null",
                )
                for name in names
            )
            return F.struct(
                *[
                    F.coalesce(values[_STRING_MARKER + name], default).alias(name)
                    for name, default in zip(names, defaults)
                ]
            )

        schema = ", ".join(f"{_STRING_MARKER}{name} string" for name in names)
        return F.when(
            _is_single_json_value(marked_json),
            let(F.from_json(marked_json, schema), build_struct),
        )

    marked_json = F.regexp_replace(
        _shrink_to_parser_limits(text),
        r'"((?:[^"\\]++|\\.)*+)"',
        f'"{_STRING_MARKER}$1"',
    )
    return F.when(text.rlike(_STRICTLY_QUOTED_OBJECT), let(marked_json, parse))


def string_value(field: Column) -> Column:
    """Return the value of a JSON string field, or null for any other type."""
    return F.when(field.startswith(_STRING_MARKER), F.substr(field, F.lit(2)))


def number_value(field: Column) -> Column:
    """Return the value of a JSON number field as a double, or null for any other type."""
    return F.when(field.rlike(r"\A-?[0-9]"), field.try_cast("double"))


def _shrink_to_parser_limits(text: Column) -> Column:
    """Collapse a long object's valid nested values to ``true`` and truncate digits beyond what a double can hold."""
    truncated = F.regexp_replace(text, _NEXT_LONG_DIGITS, "$1")
    max_passes = F.least(
        F.regexp_count(text, F.lit(r"[\[{]")) - _PARSER_LIMIT + 2,
        F.lit(_MAX_COLLAPSE_DEPTH),
    )
    collapsed = rewrite_until_stable(
        truncated,
        lambda nested: F.regexp_replace(nested, _NEXT_FLAT_CONTAINER, "$1 true "),
        max_passes,
    )
    return F.when(F.octet_length(text) > _PARSER_LIMIT, collapsed).otherwise(text)


def _is_single_json_value(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value.

    Spark stops after the first value and ignores trailing content. To detect this, wrap the text in an array
    with a sentinel (an unmarked string, which the text cannot contain) and check that the sentinel comes second.
    """
    return (
        F.get_json_object(F.concat(F.lit("["), text, F.lit(',"end"]')), "$[1]") == "end"
    )
