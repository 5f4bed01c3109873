"""Numeric parsing and safe arithmetic that always returns a finite result."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "1d", "NaN" and hexadecimal floats, so the text is validated first.
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double; any other text becomes null."""
    return F.when(text.rlike(_NUMBER), finite(text.try_cast("double")))


def parse_film_id(text: Column) -> Column:
    """Parse a 64-bit integer; any other text becomes null, which never matches in a join."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def or_zero(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0.0))


def safe_log1p(value: Column) -> Column:
    """Return ``ln(1 + value)``, or 0 where it is undefined, such as for the placeholder -1."""
    return or_zero(F.log1p(value))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 on division by zero or overflow."""
    return or_zero(finite(F.try_divide(numerator, denominator)))


def non_negative(value: Column) -> Column:
    """Clamp negative values to 0, preserving nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def roi_ratio(revenue: Column, budget: Column) -> Column:
    """Return profit divided by budget, or 0 if the budget is 0 or null."""
    return safe_ratio(revenue - budget, budget)


def roi_percent(revenue: Column, budget: Column) -> Column:
    """Compute return on investment as a percentage, or 0 if the budget is not positive."""
    return F.when(budget > 0, (revenue / budget - 1) * 100).when(
        revenue.isNotNull(), 0.0
    )
