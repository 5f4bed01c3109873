"""Reading the Python-literal lists in which film exports keep genres, keywords and cast.

Most lists, such as ``[{'id': 7, 'name': "Children's"}]``, have the exact layout that Python prints,
and one pattern reads them. Any other text is cut into tokens, and its brackets are folded from the
inside out. Counts and names come from that one reading, and no row leaves the JVM. Null, text that
does not parse and values that are no list count as the empty list.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.functions.binding import let, rewrite_until_stable

# The literals of the Python language.
_ESCAPE = r"\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4}|N\{[\w -]++\}|\r\n|[^xuUN\x00])"
_RAW_ESCAPE = r"\\[^\x00]"
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_EXPONENT = rf"[eE][-+]?{_DIGITS}"
_FLOAT = (
    rf"(?:{_DIGITS}\.(?:{_DIGITS})?+|\.{_DIGITS})(?:{_EXPONENT})?+|{_DIGITS}{_EXPONENT}"
)
_DECIMAL = r"[1-9][0-9]*+(?:_[0-9]++)*+|0++(?:_0++)*+"
_REAL = rf"0[xX](?:_?\p{{XDigit}})++|0[oO](?:_?[0-7])++|0[bB](?:_?[01])++|{_FLOAT}|{_DECIMAL}"
_IMAGINARY = rf"(?:{_FLOAT}|{_DIGITS})[jJ]"
_NUMBER = rf"(?:[-+]\s*+)?+(?:{_IMAGINARY}|(?:{_REAL})(?:\s*+[-+]\s*+{_IMAGINARY})?+)"
_CONSTANT = r"None|True|False"
_SPACE = r"[ \t\f\r\n]++|\\\r?\n|#[^\r\n]*+"
_SIMPLE_ESCAPES = dict(zip("\\'\"abfnrtv", "\\'\"\a\b\f\n\r\t\v"))
_MAX_DEPTH = 200


def _build_quoted_pattern(escape: str) -> str:
    forms = (
        rf"{mark * 3}(?:[^{mark}\\\x00]++|{escape}|{mark}(?!{mark * 2}))*+{mark * 3}"
        rf"|{mark}(?!{mark * 2})(?:[^{mark}\\\r\n\x00]++|{escape})*+{mark}"
        for mark in "'\""
    )
    return f"(?:{'|'.join(forms)})"


_STRING = (
    rf"[uU]?+{_build_quoted_pattern(_ESCAPE)}|[rR]{_build_quoted_pattern(_RAW_ESCAPE)}"
)
_BYTES = rf"(?:[bB][rR]?+|[rR][bB]){_build_quoted_pattern(_RAW_ESCAPE)}"
_TOKEN = (
    rf"\G(?:{_SPACE})*+((?:(?:{_STRING})(?:{_SPACE})*+)++|(?:{_BYTES}(?:{_SPACE})*+)++"
    rf"|{_NUMBER}|{_CONSTANT}|\.\.\.|(?s:.))"
)

# The printed layout of a list of flat dictionaries, and of the usual ones with just an id and a name.
_PLAIN_STRING = r"""'[^'\\\r\n\x00]++'|"[^"\\\r\n\x00]++\""""
_REPR_FIELD = rf"'\w++': (?>{_PLAIN_STRING}|{_DECIMAL}|{_CONSTANT}|{_STRING})"
_NEXT_REPR_ELEMENT = rf"\G(?:\A\[|(?!\A), )\{{(?:{_REPR_FIELD}(?:, |(?=\}})))*+\}}"
_REPR_ENTRY = rf"\{{'id': (?:{_DECIMAL}), 'name': (?:{_PLAIN_STRING})\}}"
_REPR_ENTRIES = rf"\A\[(?:{_REPR_ENTRY}(?:, {_REPR_ENTRY})*+)?\]\z"
_REPR_NAME = r"""(?s)'name': (['"])(.*?)\1"""

# In an outline each value is a mark. <s7> is the string that is token 7, <n7> one that spells "name",
# <a7> any other atom, <z> None, <t> a tuple that can be a key, <u> a list, set or other tuple, and <d>
# a dictionary, followed by the mark of its name if it has one, as in <ds7>.
_VALUE, _KEY = r"<\w++>", r"<[snazt]\d*+>"
_REDUCTION_RULES = (
    (
        rf"\{{(?=(?:{_KEY}:{_VALUE}(?:,|(?=\}})))*+\}})(?:[^{{}}]*<n\d++>:<(\w++)>)?+[^{{}}]*+\}}",
        "<d$1>",
    ),
    (r"\A\((\(*+\[.*\]\)*)\)\z", "$1"),
    (rf"\(({_VALUE})\)", "$1"),
    (rf"\((?!{_VALUE}\))(?:{_KEY}(?:,|(?=\))))*+\)", "<t>"),
    (
        rf"\{{(?:{_KEY}(?:,|(?=\}})))++\}}|(?!\A)\[(?:{_VALUE}(?:,|(?=\])))*+\](?!\)*+\z)"
        rf"|\((?!{_VALUE}\))(?=[^()]*<[ud])(?:{_VALUE}(?:,|(?=\))))++\)",
        "<u>",
    ),
)
_FLAT_LIST = rf"\A\[(?:{_VALUE}(?:,|(?=\])))*+\]\z"


def list_length(text: Column) -> Column:
    """The number of top-level elements of the list, whatever their kind."""

    def count(marks: Column) -> Column:
        # Of a list in the printed layout, one mark per element and the closing bracket are left.
        is_printed = text.endswith("}]") & marks.rlike(r"\A#++\]\z")
        return F.when(is_printed, F.length(marks) - 1).otherwise(
            _parse_list_literal(text, lambda elements, _: F.size(elements))
        )

    return let(F.regexp_replace(text, _NEXT_REPR_ELEMENT, "#"), count)


def list_names(text: Column) -> Column:
    """Each element's ``name`` that is a non-empty string, in order; none unless all elements are dictionaries."""

    def names(elements: Column, tokens: Column) -> Column:
        named = F.filter(elements, lambda element: element.rlike(r"\Ad[sn]"))
        found = F.array_remove(
            F.transform(
                named, lambda element: _unquote(_get_name_token(element, tokens))
            ),
            "",
        )
        return F.when(
            F.forall(elements, lambda element: element.startswith("d")), found
        ).otherwise(F.array())

    of_printed_list = F.regexp_extract_all(text, F.lit(_REPR_NAME), 2)
    return F.when(text.rlike(_REPR_ENTRIES), of_printed_list).otherwise(
        _parse_list_literal(text, names)
    )


def joined_names(text: Column) -> Column:
    """The list's names, separated by spaces."""
    return F.array_join(list_names(text), " ")


def extract_first_name(text: Column, default: str) -> Column:
    """The ``name`` of the first element: ``default`` if there is none, and null if it is ``None`` or no string."""

    def name(elements: Column, tokens: Column) -> Column:
        first = F.get(elements, 0)
        spelled = F.when(
            first.rlike(r"\Ad[sn]"), _unquote(_get_name_token(first, tokens))
        )
        return F.when(first.rlike(r"\Ad."), spelled).otherwise(default)

    return (
        F.when(text == "[]", default)
        .when(text.rlike(_REPR_ENTRIES), F.regexp_extract(text, _REPR_NAME, 2))
        .otherwise(_parse_list_literal(text, name))
    )


def _parse_list_literal(
    text: Column, use: Callable[[Column, Column], Column]
) -> Column:
    """``use(elements, tokens)``, with the marks of the list's elements; there are none unless it is a valid list."""

    def mark(token: Column, place: Column) -> Column:
        is_name = token.rlike(r"""\A[uUrR]?+('++|"++)name\1\s*+\z""")
        kind = (
            F.when(is_name, "<n")
            .when(token.rlike(r"""\A[uUrR]?+['"]"""), "<s")
            .otherwise("<a")
        )
        return (
            F.when(token.rlike(r"\A[^0-9]\z"), F.replace(token, F.lit("<"), F.lit("?")))
            .when(token == "None", "<z>")
            .otherwise(F.concat(kind, place.cast("string"), F.lit(">")))
        )

    def fold(outline: Column) -> Column:
        return reduce(
            lambda folded, rule: F.regexp_replace(folded, *rule),
            _REDUCTION_RULES,
            outline,
        )

    def with_tokens(tokens: Column) -> Column:
        outline = F.array_join(F.transform(tokens, mark), "")
        flat = F.regexp_extract(
            rewrite_until_stable(
                outline, fold, F.least(F.size(tokens), F.lit(_MAX_DEPTH))
            ),
            _FLAT_LIST,
            0,
        )
        return let(
            F.regexp_extract_all(flat, F.lit(r"<(\w++)>"), 1),
            lambda elements: use(elements, tokens),
        )

    return let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), 1), with_tokens
    )


def _get_name_token(element: Column, tokens: Column) -> Column:
    return F.get(tokens, F.substr(element, F.lit(3)).cast("int"))


def _unquote(token: Column) -> Column:
    """The text of a token of one or more strings in a row."""

    def content(literal: Column) -> Column:
        inner = F.regexp_extract(literal, r"""(?s)\A\w?+('{3}|"{3}|['"])(.*)\1\z""", 2)
        pieces = F.regexp_extract_all(
            inner, F.lit(rf"[^\\]++|\\[0-7]{{1,3}}|{_ESCAPE}"), 0
        )
        return F.when(literal.rlike(r"\A[rR]"), inner).otherwise(
            F.array_join(F.transform(pieces, _unescape), "")
        )

    return F.array_join(
        F.transform(
            F.regexp_extract_all(token, F.lit(rf"({_STRING})(?:{_SPACE})*+"), 1),
            content,
        ),
        "",
    )


def _unescape(piece: Column) -> Column:
    """What plain text or one escape stands for. A surrogate, which no string can hold, becomes U+FFFD."""

    def character(digits: Column) -> Column:
        return F.decode(
            F.unhex(F.concat(F.lit("0000feff"), F.lpad(digits, 8, "0"))), "UTF-32"
        )

    code = F.substr(piece, F.lit(2))
    return (
        F.when(~piece.startswith("\\"), piece)
        .when(
            code.isin(*_SIMPLE_ESCAPES),
            F.translate(code, *map("".join, zip(*_SIMPLE_ESCAPES.items()))),
        )
        .when(code.rlike(r"\A[\r\n]"), "")
        .when(code.rlike(r"\A(?:u|U0000)[dD][89a-fA-F]"), "\N{REPLACEMENT CHARACTER}")
        .when(code.rlike(r"\A[xuU]"), character(F.substr(piece, F.lit(3))))
        .when(code.rlike(r"\A[0-7]"), character(F.conv(code, 8, 16)))
        .otherwise(piece)
    )
