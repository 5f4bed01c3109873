"""Summaries compute exact quantiles while sorting only the values near each quantile."""

import math

import numpy as np
import pytest

from filmlake.operators import ranking
from filmlake.operators.bounded import create_local_df
from filmlake.operators.metrics import describe_features
from tests.support import collect_sorted_tuples

QUANTILES = {"least": 0.0, "low": 0.25, "median": 0.5, "most": 1.0}


def test_exact_quantiles_sort_only_a_fraction_of_values(spark, monkeypatch):
    rng = np.random.default_rng(0)
    sorted_row_counts = []
    original_sorted_ranges = ranking._sorted_ranges

    def spy_sorted_ranges(df, *args):
        if df.sparkSession is spark:
            sorted_row_counts.append(df.count())
        return original_sorted_ranges(df, *args)

    monkeypatch.setattr(ranking, "_sorted_ranges", spy_sorted_ranges)
    groups = [
        rng.normal(size=5000),
        rng.lognormal(12, 1, 5001),
        np.repeat([0.0, 1e9], 50),
        np.array([-7.0]),
    ]
    rows = [
        (group_id, value)
        for group_id, group in enumerate(groups)
        for value in group.tolist()
    ]
    summary_df = describe_features(
        create_local_df(spark, rows, "kind int, amount double"),
        ["amount"],
        QUANTILES,
        ["kind"],
    )
    expected = [
        (group_id, *np.quantile(group, list(QUANTILES.values())))
        for group_id, group in enumerate(groups)
    ]
    assert collect_sorted_tuples(summary_df, "kind", *QUANTILES) == [
        pytest.approx(row, rel=1e-14) for row in expected
    ]
    assert sum(sorted_row_counts) < len(rows) / 8


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_binning_preserves_quantiles_for_extreme_values_and_null_group_key(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(ranking, "BROADCAST_ROWS", broadcast_rows)
    values = [
        -math.inf,
        -1e308,
        -1e-9,
        -0.0,
        0.0,
        1e-9,
        2e-9,
        3e-9,
        1e308,
        math.inf,
        math.nan,
        None,
    ]
    df = create_local_df(
        spark,
        [(kind, value) for kind in (None, "a") for value in values],
        "kind string, value double",
    )
    results = (
        ranking.exact_quantiles(df, "value", QUANTILES, ["kind"], many_values=use_bins)
        for use_bins in (False, True)
    )
    unbinned, binned = (
        repr(quantiles_df.orderBy("kind").collect()) for quantiles_df in results
    )
    assert binned == unbinned
