"""Let bindings and fixed-point iteration within a single column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however many branches or lambdas reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def rewrite_until_stable(
    text: Column, rewrite: Callable[[Column], Column], max_passes: Column
) -> Column:
    """Apply ``rewrite`` to ``text`` until it reaches a fixed point, at most ``max_passes`` times."""

    def step(last_two: Column, _: Column) -> Column:
        return F.when(last_two[0] == last_two[1], last_two).otherwise(
            F.array(last_two[1], rewrite(last_two[1]))
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), max_passes),
        F.array(F.lit(None).cast("string"), text),
        step,
    )[1]
