"""Validate the list-literal parsing functions against ``ast.literal_eval``. All inputs are synthetic."""

import ast
import random
import warnings

import pytest

from filmlake.functions.literals import (
    extract_first_name,
    joined_names,
    list_length,
    list_names,
)
from tests.support import apply_column_function

HAND_WRITTEN_LITERALS = [
    None,
    "",
    "  ",
    "[]",
    "[ ]",
    "[,]",
    "None",
    "17",
    "broken [",
    "Drama|War",
    "{'id': 7, 'name': 'Drama'}",
    "[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': 'War'}]",
    " [{'name': 'Padded'}] ",
    """[{'id': 1, 'name': "Director's cut"}]""",
    "[{'id': 4, 'name': null}]",
    "[{'id': 4, 'name': 'x', 'main': true}]",
    "[{'id': 3, 'name': 'Com",
    "[{'id': 2, 'name': None}, {'id': 3, 'name': 'Drama'}]",
    "[{'id': 5}, {'id': 3, 'name': 'Comedy'}]",
    "[{'name': ''}, {'name': 'Second'}]",
    "[{'name': 'True Crime', 'main': True, 'parent': None, 'adult': False}]",
    "[{'name': 'a, None, b: True], {'}]",
    r"[{'name': 'caf\xe9'}, {'name': 'ж'}, {'name': 'back\\xe9'}, {'name': 'it\'s'}]",
    r"[{'name': 'ends with \\'}, {'name': '\U0001f3ac clap'}, {'name': 'a\d\/b'}, {'name': 'tab\there'}]",
    "[{'name': 'Trailing', }, ]",
    "['Drama', 'War']",
    """['{"name": "inside a string"}']""",
    "[{'name': 'Mixed'}, 'War']",
    "['War', {'name': 'Mixed'}]",
    "[{'name': 'Mixed'}, None]",
    "[1, 'two', None]",
    "[[1, 2], {'roles': [{}, {}]}]",
    "[-1.5e3, +2, .5]",
    "[1] [2]",
    "[1], [2]",
    "[1], 2]",
    "[{'name': 'Extra'}]]",
    "[{'name': 'Extra'}] x",
    "[1 2]",
    "[NoneNone]",
    "[{'name': 'raw\nbreak'}]",
    "[{'name': 'raw\ttab'}]",
    "[(1, 'a'), (), (2,)]",
    "[(1], 2)]",
    "(1, 2)",
    "##]",
    "[#]",
    ", {'id': 1}]",
    "[{'id': 1}#]",
    "[{'id': 1}[{'id': 2}]",
    "[{}, {'id': 1.5}, {'id': 2, }]",
    """[{'id': 1, 'name': "'name': 'inner'"}, {'id': 2, 'name': 'a "b"\u2028c'}]""",
    "[{'id': 1, 'name': ''}, {'id': 2, 'name': 'Second'}]",
    "[{'id': 007, 'name': 'A'}]",
    r"[{'id': 7, 'name': 'A\x4'}]",
    "[{'id': 7, 'name': u'A'}]",
    "[{1,2}]",
    "[0x1F]",
    "['a' 'b']",
    "[{'id': 1, 'name': 'A', 'x': (1,2)}]",
    "[{'id': +1, 'name': 'A'}]",
    r"[{u'name': 'a' r'\n' '\101\a'}, {'name': 'first', 'name': 'last'}, {'of': {'name': 'inner'}}]",
    "[{'name': 'A', 'x': [1]}, {'id': 2}]",
    "[{[1]}]",
    "[{((1,), 2): 0, ((3)): 1_0.e-1j}]",
    "[{([], 2): 0}]",
    "(([1, # two\n 3]))",
    "[<s1>]",
]


def make_random_literals():
    rng = random.Random(7)
    tokens = [
        *"a []{},:",
        "'",
        '"',
        "\\",
        "None",
        "True",
        "é",
        "ж",
        "🎬",
        "\n",
        "x41",
        "\x07",
    ]

    def make_element():
        name = (
            None
            if rng.random() < 0.2
            else "".join(rng.choices(tokens, k=rng.randrange(7)))
        )
        return {"id": rng.randrange(99), "name": name} | rng.choice(
            [{}, {}, {"lead": True}, {"lead": False}]
        )

    valid_literals = [
        rng.choice([repr, ascii])([make_element() for _ in range(rng.randrange(5))])
        for _ in range(1500)
    ]
    atoms = [
        "0",
        "00",
        "01",
        "-2.5",
        "1e",
        "0b1",
        "1_",
        "None",
        "'name'",
        "'''q''''",
        "R'\\x'",
        "b''",
        "f''",
        '"\\u12"',
    ]

    def make_nested_literal(depth):
        if depth == 0 or rng.random() < 0.4:
            return (
                rng.choice(atoms)
                if rng.random() < 0.3
                else rng.choice(["1", "'name'", "u'x' 'y'"])
            )
        opening, closing = rng.choice(["[]", "()", "{}", "{}"])
        is_dict = opening == "{" and rng.random() < 0.8
        items = [
            f"{make_nested_literal(depth // 2)}: " * is_dict
            + make_nested_literal(depth - 1)
            for _ in range(rng.randrange(3))
        ]
        return opening + ", ".join(items) + rng.choice(["", "", "", ","]) + closing

    return (
        valid_literals
        + [text[: rng.randrange(len(text))] for text in valid_literals[:200]]
        + [f"[{make_nested_literal(3)}]" for _ in range(3000)]
    )


def reference_parse_list(text):
    try:
        with warnings.catch_warnings(action="ignore"):
            value = ast.literal_eval((text or "").strip())
    except (SyntaxError, TypeError, ValueError):
        return []
    return value if isinstance(value, list) else []


def python_names(text):
    elements = reference_parse_list(text)
    if not all(isinstance(element, dict) for element in elements):
        return []
    return [
        element["name"]
        for element in elements
        if element.get("name") and isinstance(element["name"], str)
    ]


def python_first_name(text):
    match reference_parse_list(text):
        case [{"name": name}, *_]:
            return name if isinstance(name, str) else None
    return "Unknown"


@pytest.mark.parametrize(
    "function, expected",
    [
        (list_length, lambda text: len(reference_parse_list(text))),
        (list_names, python_names),
        (joined_names, lambda text: " ".join(python_names(text))),
        (lambda text: extract_first_name(text, "Unknown"), python_first_name),
    ],
    ids=["length", "names", "joined", "first"],
)
def test_list_functions_match_literal_eval(spark, function, expected):
    texts = HAND_WRITTEN_LITERALS + make_random_literals()
    for text, actual in zip(
        texts, apply_column_function(spark, function, texts), strict=True
    ):
        assert actual == expected(text), text


def test_very_long_lists_are_parsed_without_truncation(spark):
    text = repr(
        [{"id": i, "name": f"it's \\ {i}", "lead": None} for i in range(30_000)]
    )
    assert apply_column_function(spark, list_length, [text]) == [30_000]
    assert apply_column_function(spark, list_names, [text])[0][-1] == "it's \\ 29999"
