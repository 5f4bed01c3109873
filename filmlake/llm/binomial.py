"""Exact binomial confidence bounds (Clopper and Pearson, 1934) as native column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.functions.binding import let

_BISECTION_STEPS = 45
_MAX_EXACT_FACTORIAL = 20


def upper_confidence_bound(errors: Column, trials: Column, alpha: Column) -> Column:
    """Return the error rate at which ``P(X <= errors)`` over ``trials`` equals ``alpha``, or 1 for zero trials.

    The bound is found by bisection and rounded up, so the true rate exceeds it with probability at most ``alpha``.
    """

    def bisect(log_binom_coeff: Column) -> Column:
        def bisection_step(interval: Column, _: Column) -> Column:
            midpoint = (interval[0] + interval[1]) / 2
            is_below_bound = (
                _binomial_cdf(errors, trials, log_binom_coeff, midpoint) > alpha
            )
            return F.when(is_below_bound, F.array(midpoint, interval[1])).otherwise(
                F.array(interval[0], midpoint)
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)),
            F.array(errors / trials, F.lit(1.0)),
            bisection_step,
        )[1]

    log_binom_coeff = (
        _log_factorial(trials)
        - _log_factorial(errors)
        - _log_factorial(trials - errors)
    )
    return F.when(errors < trials, let(log_binom_coeff, bisect)).otherwise(1.0)


def _binomial_cdf(
    errors: Column, trials: Column, log_binom_coeff: Column, rate: Column
) -> Column:
    """Return the probability of at most ``errors`` in ``trials``, for a ``rate`` above the observed rate.

    Terms are summed relative to the last, which is the largest. Terms more than ten standard deviations
    below it are negligible in double precision, so the cost is only ``O(sqrt(errors))``.
    """
    min_k = F.greatest(errors - F.ceil(10 * F.sqrt(errors)) - 40, F.lit(0))
    relative_sum = F.aggregate(
        F.sequence(min_k, errors),
        F.lit(0.0),
        lambda acc, k: 1 + acc * k / (trials - k + 1) * (1 - rate) / rate,
    )
    return (
        F.exp(
            log_binom_coeff + errors * F.log(rate) + (trials - errors) * F.log1p(-rate)
        )
        * relative_sum
    )


def _log_factorial(count: Column) -> Column:
    n = count.cast("double")
    stirling = (
        n * F.log(n)
        - n
        + F.log(2 * math.pi * n) / 2
        + 1 / (12 * n)
        - 1 / (360 * n**3)
        + 1 / (1260 * n**5)
    )
    return F.when(
        count <= _MAX_EXACT_FACTORIAL, F.log(F.factorial(count.cast("int")))
    ).otherwise(stirling)
