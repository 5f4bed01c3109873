"""Edge-case tests for the numeric, text and display column functions."""

import math

import pytest
from pyspark.sql import functions as F

from filmlake.functions import display, numbers, text
from tests.support import apply_column_function


def assert_function_results(spark, function, cases, data_type="string"):
    assert apply_column_function(spark, function, list(cases), data_type) == list(
        cases.values()
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        "7": 7.0,
        " +6.50 ": 6.5,
        ".5": 0.5,
        "5.": 5.0,
        "1.2e+07": 1.2e7,
        "-1": -1.0,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "abc",
        "NaN",
        "inf",
        "-Infinity",
        "1d",
        "2f",
        "1,200",
        "1_000",
        "0x1F",
        "1e999",
        "7\n",
        "٣",
    ]
    assert_function_results(
        spark, numbers.parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_film_id_accepts_only_64_bit_integers(spark):
    valid_cases = {"0042": 42, " 7 ": 7, "-3": -3, "+5": 5, str(2**63 - 1): 2**63 - 1}
    assert_function_results(
        spark,
        numbers.parse_film_id,
        valid_cases
        | dict.fromkeys([None, "", "42.0", "1997-08-20", str(2**63), "4 2"]),
    )


def test_logs_and_ratios_fall_back_to_zero(spark):
    assert_function_results(
        spark,
        numbers.safe_log1p,
        {0.0: 0.0, -1.0: 0.0, -7.0: 0.0, None: 0.0, 1.0: math.log(2)},
        "double",
    )
    assert_function_results(
        spark,
        lambda divisor: numbers.safe_ratio(F.lit(6e300), divisor),
        {0.0: 0.0, -2.0: -3e300, 1e-300: 0.0},
        "double",
    )
    assert_function_results(
        spark, numbers.non_negative, {-5.0: 0.0, 5.0: 5.0, None: None}, "double"
    )


def test_return_on_investment(spark):
    assert_function_results(
        spark,
        lambda budget: numbers.roi_ratio(F.lit(30.0), budget),
        {10.0: 2.0, 0.0: 0.0, -1.0: -31.0},
        "double",
    )
    assert_function_results(
        spark,
        lambda budget: numbers.roi_percent(F.lit(30.0), budget),
        {10.0: 200.0, 0.0: 0.0, -1.0: 0.0},
        "double",
    )


def test_search_key_trims_unicode_whitespace_and_lowercases(spark):
    cases = {
        " ALPHA\t": "alpha",
        "\xa0Été  2\N{EM SPACE}\n": "été  2",
        None: "",
        "\r\n": "",
        "STRAßE": "straße",
    }
    assert_function_results(spark, text.search_key, cases)


def test_strip_space_and_is_blank_agree_on_whitespace(spark):
    characters = [chr(code_point) for code_point in range(0x3100)] + ["\N{BOM}"]
    stripped, blank_flags = (
        apply_column_function(spark, function, characters)
        for function in (text.strip_space, text.is_blank)
    )
    assert [value == "" for value in stripped] == blank_flags and sum(blank_flags) == 25


def test_terms_have_two_or_more_word_characters(spark):
    assert_function_results(
        spark,
        text.terms,
        {"A cat's t.r. CAT_2 仚啨丷 é-té": ["cat", "cat_2", "仚啨丷", "té"], None: []},
    )


@pytest.mark.parametrize(
    "function, cases, kind",
    [
        (
            display.release_year,
            {"1995-10-30": "1995", "1": "1", "": "", None: "N/A"},
            "string",
        ),
        (
            display.preview,
            {"🎬" * 200: "🎬" * 200, "x" * 201: "x" * 200 + "...", None: ""},
            "string",
        ),
        (
            display.genre_tags,
            {"Science Fiction  War Drama": ["Science", "Fiction", "War"], "": []},
            "string",
        ),
        (
            display.verdict,
            {1: "Successful film", 0: "Less successful film", None: None},
            "int",
        ),
        (
            display.grouped_digits,
            {1234567.5: "1,234,568", -2.5: "-2", 0.4: "0", None: "0", math.nan: "0"},
            "double",
        ),
        (display.percent, {0.12345: 12.3, 1.0: 100.0}, "double"),
        (
            display.escape_html,
            {"<a b='c'>\"&": "&lt;a b=&#039;c&#039;&gt;&quot;&amp;", None: ""},
            "string",
        ),
    ],
)
def test_display_formatting(spark, function, cases, kind):
    assert_function_results(spark, function, cases, kind)
