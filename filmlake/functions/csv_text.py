"""Split CSV text into records and fields.

Fields are delimited by commas and records by LF, CRLF or CR. A field that starts with a double quote
extends to the closing quote, may contain commas and line breaks, and escapes a quote by doubling it;
a quote anywhere else is a literal character. Empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"[^,\r\n]*+"
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+{_PLAIN_TEXT}'
_FIELD_PARTS = rf',(?:"({_QUOTED_TEXT})"?+)?+({_PLAIN_TEXT})'
_RECORD = rf"(?![\r\n]|\z|\A\x{{FEFF}}){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\r]*+'


def split_records(text: Column) -> Column:
    """Split a file's contents into raw records, header first, dropping any byte-order mark."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    quoted = _extract_field_parts(record, 1)
    plain = _extract_field_parts(record, 2)
    return F.zip_with(
        quoted,
        plain,
        lambda inner, suffix: F.concat(
            F.replace(inner, F.lit('""'), F.lit('"')), suffix
        ),
    )


def count_fields(record: Column) -> Column:
    """Count the fields in a record."""
    return F.size(_extract_field_parts(record, 2))


def ends_inside_quotes(line: Column) -> Column:
    """Return whether ``line`` ends inside a quoted field. It must start a record and contain no LF."""
    return ~line.rlike(rf"\A{_CLOSED_FIELD}(?:[,\r]{_CLOSED_FIELD})*+\z")


def _extract_field_parts(record: Column, group: int) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PARTS), group
    )
