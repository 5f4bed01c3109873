"""Test quality counts against a Python reference and check the cutoffs' false rejection bound, using synthetic data."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from filmlake.llm.binomial import upper_confidence_bound
from filmlake.llm.quality import (
    POOLED_STRATUM,
    QualityPolicy,
    calibrate,
    apply_calibration,
    filter_by_quality,
    measure,
    evaluate_quality,
)
from filmlake.operators.bounded import create_local_df
from filmlake.storage import materialize
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    has_same_rows,
    words,
)

SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_counts_match_reference(spark):
    eight_words = "a b c d e f g h"
    rows = make_edge_case_rows() + [
        (7, f"{eight_words}\n{eight_words}"),
        (8, "x\n \n \nx\nx \n#<|>&\r\nx"),
        (9, "a " * 8),
        (10, "a " * 9),
    ]
    metrics_df = measure(documents(spark, [(*row, None) for row in rows], SCHEMA))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert has_same_rows(
        metrics_df.select(columns),
        [(doc_id, *reference_quality_counts(text)) for doc_id, text in rows],
    )


def test_binomial_tail_at_upper_bound_equals_significance_level(spark):
    cases = [
        (0, 1),
        (0, 86),
        (3, 10),
        (9, 10),
        (21, 45),
        (7, 5_000),
        (40_000, 1_000_000),
        (5, 5),
        (0, 0),
    ]
    cases_df = create_local_df(spark, cases, "errors bigint, trials bigint")
    for errors, trials, bound in cases_df.select(
        "*", upper_confidence_bound(F.col("errors"), F.col("trials"), F.lit(0.0125))
    ).collect():
        if errors == trials:
            assert bound == 1
            continue
        log_coefficients = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
            for k in range(errors + 1)
        )
        tail = sum(
            math.exp(c + k * math.log(bound) + (trials - k) * math.log1p(-bound))
            for k, c in enumerate(log_coefficients)
        )
        assert tail == pytest.approx(0.0125, rel=1e-6)


@pytest.fixture(scope="module")
def overlapping(spark):
    """Return quality metrics and labels for good and bad documents whose symbol ratios overlap.

    Good documents in the "code" language contain far more symbols than those in other languages.
    """
    rng, rows = random.Random(0), []
    for doc_id in range(9_000):
        lang = rng.choices(
            ["prose", "code", "rare", "scarce", None], [45, 45, 4, 4, 2]
        )[0]
        is_good = rng.random() < 0.7
        n_symbols = int(
            40 * rng.lognormvariate(-3 + (lang == "code") + 1.5 * (not is_good), 0.6)
        )
        rows.append(
            (doc_id, prose(rng, 40).lower() + "#" * n_symbols, lang, int(is_good))
        )
    labeled_df = create_local_df(spark, rows, f"{SCHEMA}, quality int")
    return materialize(
        measure(labeled_df.repartition(4)), "measured"
    ), labeled_df.select("doc_id", "quality")


def test_held_out_false_rejection_rate_is_within_limit_per_stratum(overlapping):
    metrics_df, labels_df = overlapping
    calibration_df = calibrate(metrics_df, labels_df.where("doc_id % 3 = 0"))
    by_stratum = {row.stratum: row for row in calibration_df.collect()}
    assert by_stratum.keys() == {"prose", "code", POOLED_STRATUM} and all(
        row.risk_bound <= 0.05 for row in by_stratum.values()
    )
    assert by_stratum["code"].cutoffs.symbols > 2 * by_stratum["prose"].cutoffs.symbols

    held_out = (
        apply_calibration(metrics_df, calibration_df)
        .join(labels_df.where("doc_id % 3 != 0"), "doc_id")
        .toPandas()
    )
    held_out["stratum"] = held_out.stratum.where(
        held_out.stratum.isin(by_stratum), POOLED_STRATUM
    )
    rejection_rates = 1 - held_out.groupby(["quality", "stratum"]).kept.mean()
    assert rejection_rates[1].max() <= 0.05 and rejection_rates[0].min() > 0.3


def test_tighter_false_rejection_limit_relaxes_cutoffs(overlapping):
    loose, tight = (
        calibrate(*overlapping, QualityPolicy(max_false_rejection=limit))
        .where("stratum = 'prose'")
        .first()
        for limit in (0.1, 0.01)
    )
    assert tight.cutoffs.symbols > loose.cutoffs.symbols and tight.risk_bound <= 0.01


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1), (1, 1), (1, 0), (2, 0), (3, None), (None, 1)] * 200],
    ids=len,
)
def test_falls_back_to_base_rules_with_too_few_distinct_labels(spark, labels):
    clean_text = prose(random.Random(1), 50)
    rows = [
        (1, clean_text, "en"),
        (1, clean_text, "en"),
        (1, "short", "en"),
        (2, clean_text + "#" * 99, None),
        (3, None, "en"),
    ]
    rows += [(None, clean_text, "en"), (None, "", None)]
    docs_df = documents(spark, rows, SCHEMA)
    filtered_df = filter_by_quality(
        docs_df, create_local_df(spark, labels, LABELS_SCHEMA)
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert has_same_rows(
        filtered_df.select("doc_id", "text", "lang"),
        [row for row in rows if clean_text in (row[1] or "")],
    )


def test_handles_empty_input(spark):
    assert (
        evaluate_quality(
            documents(spark, [], SCHEMA),
            create_local_df(spark, [(1, 1)], LABELS_SCHEMA),
        ).count()
        == 0
    )
