"""Rule-based quality filtering with cutoffs calibrated to bound the false rejection rate.

The cutoffs of all rules tighten together over a grid of strictness levels. The grid is fixed before any
label is seen, so the labelled documents are a true holdout for each level. Within a stratum, a level is
*certified* if the exact binomial upper bound on its false rejection rate is within the limit. Stricter
levels reject more, so testing them in order needs no correction, and the significance level is split
equally across strata (Bonferroni correction). The guarantee then holds for all certified levels
simultaneously, so any may be selected ("Learn then Test"; Angelopoulos et al., 2021). Calibration
selects the one that misclassifies the fewest labelled documents.

Implemented entirely in native Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.functions.binding import let
from filmlake.llm.binomial import upper_confidence_bound
from filmlake.llm.corpus import (
    document_id,
    document_text,
    row_key,
    stored,
    window_starts,
    drop_rejected,
    extract_words,
)
from filmlake.operators.joins import lookup_small_table

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
POOLED_STRATUM = "(pooled)"


@dataclass(frozen=True)
class Rule:
    """Rejects a document if ``count / per`` exceeds a cutoff, which decreases from ``lenient`` to ``strict``."""

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def cutoff(self, strictness: Column) -> Column:
        """Return the cutoff for a strictness between 0 and 1, or null at 0, which disables the rule."""
        return F.when(
            strictness > 0, self.lenient * F.pow(self.strict / self.lenient, strictness)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=2.0, strict=0.02),
    Rule("capitals", "n_capitals", "word_chars", lenient=1.0, strict=0.15),
    Rule("letterless_words", "n_letterless", "n_words", lenient=1.0, strict=0.15),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", lenient=1.0, strict=0.3),
    Rule("word_length", "word_chars", "n_words", lenient=100.0, strict=10.0),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Calibration settings for the quality rules.

    With probability ``confidence``, the false rejection rate is at most ``max_false_rejection`` in every
    stratum. The rate is measured over good documents that pass the base rules. ``stratum`` names the
    column to stratify by. Strata with fewer than ``min_labels`` such labelled documents are too small
    to certify a level, so they are pooled together with the null stratum.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    min_labels: int = 150
    levels: int = 20
    rules: Sequence[Rule] = RULES

    def broken_rules(self, level: Column) -> Column:
        """Return the names of the rules that a document's metrics violate at the given strictness level."""
        violations = [
            F.when(
                F.col(rule.count) > rule.cutoff(level / self.levels) * F.col(rule.per),
                rule.name,
            )
            for rule in self.rules
        ]
        return F.array_compact(F.array(*violations))


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each document's ``measure`` columns, its stratum's ``level``, ``broken_rules`` and the ``kept`` flag.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Without enough labels, only the
    base rules apply. Null or empty text has no words and fails the base rules. Rows with a null id are
    evaluated normally but cannot be labelled.
    """
    metrics = stored(measure(docs, policy.stratum), "quality")
    return apply_calibration(metrics, calibrate(metrics, labels, policy), policy)


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    return drop_rejected(
        docs,
        evaluate_quality(docs, labels, policy).filter("not kept"),
        ("text", policy.stratum),
    )


def measure(docs: DataFrame, stratum_col: str = QualityPolicy.stratum) -> DataFrame:
    """Compute each document's quality metrics, along with its row key, ``stratum`` and ``base_failed`` flag.

    - ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their total code points
    - ``n_symbols``, ``n_capitals``: characters in ``#*$%&|<>``, and uppercase letters
    - ``n_letterless``: words that contain no letters
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by a ``REPEAT_WINDOW``-word window that occurs more than once in the text
    """
    text = F.col("text")

    def compute_metrics(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        metric_exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_letterless": F.size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[expr.cast("long").alias(name) for name, expr in metric_exprs.items()]
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    parsed = F.struct(
        extract_words(text).alias("words"), non_blank_lines.alias("lines")
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        docs.select(
            *row_key(("text", stratum_col)),
            F.col(stratum_col).cast("string").alias("stratum"),
            document_text(),
        )
        .select("*", F.inline(F.transform(F.array(parsed), compute_metrics)))
        .drop("text")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
    )


def calibrate(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Select a ``level`` for each stratum and return it with its ``cutoffs``, holdout counts and ``risk_bound``.

    Null labels are ignored. Duplicate rows and labels count once, and a document is good if any of its
    labels is good. Ties in accuracy are broken by taking the middle level, which gives the widest margin.
    """
    level_stats = stored(
        _count_holdout_errors(metrics, labels, policy), "quality-ladder"
    )
    num_strata = max(1, level_stats.filter("level = 0").count())
    upper_bound = upper_confidence_bound(
        F.col("good_rejected"),
        F.col("good"),
        F.lit((1 - policy.confidence) / num_strata),
    )
    certified_levels = (
        level_stats.withColumn(
            "risk_bound", F.when(F.col("level") > 0, upper_bound).otherwise(0.0)
        )
        .filter(F.col("risk_bound") <= policy.max_false_rejection)
        .withColumn("gain", F.col("bad_rejected") - F.col("good_rejected"))
    )
    stratum_window = Window.partitionBy("stratum")
    best_levels = certified_levels.withColumn(
        "best", F.max("gain").over(stratum_window)
    ).filter("gain = best")
    is_middle = F.row_number().over(stratum_window.orderBy("level")) == F.ceil(
        F.count("*").over(stratum_window) / 2
    )
    cutoffs = F.struct(
        *[
            rule.cutoff(F.col("level") / policy.levels).alias(rule.name)
            for rule in policy.rules
        ]
    )
    selected_levels = best_levels.withColumn("chosen", is_middle).filter("chosen")
    return stored(
        selected_levels.select(
            *level_stats.columns, "risk_bound", cutoffs.alias("cutoffs")
        ),
        "quality-cutoffs",
    )


def apply_calibration(
    metrics: DataFrame, calibration: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Apply a calibration, which may come from another part of the corpus, to document metrics."""
    pooled_level = (
        calibration.filter(F.col("stratum") == POOLED_STRATUM)
        .agg(F.max("level"))
        .first()[0]
        or 0
    )
    return (
        lookup_small_table(
            metrics,
            calibration.select("stratum", "level"),
            on=["stratum"],
            spread_by=["doc_id"],
        )
        .withColumn("level", F.coalesce("level", F.lit(pooled_level)))
        .withColumn("broken_rules", policy.broken_rules(F.col("level")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )


def _count_holdout_errors(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Count the good and bad documents that pass the base rules, and how many are rejected, per stratum and level."""
    valid_labels = labels.filter(F.col("quality").isNotNull()).select(
        document_id(), F.col("quality").cast("int")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") > 0).alias("is_good")
    )
    is_good = F.col("is_good")
    is_rejected = F.size(policy.broken_rules(F.col("level"))) > 0
    count_conditions = {
        "good": is_good,
        "good_rejected": is_good & F.col("rejected"),
        "bad": ~is_good,
        "bad_rejected": ~is_good & F.col("rejected"),
    }
    is_unpooled = F.col("stratum").isNotNull() & (F.col("good") >= policy.min_labels)
    return (
        metrics.filter("not base_failed")
        .join(doc_labels, "doc_id")
        .distinct()
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(policy.levels))))
        .withColumn("rejected", is_rejected)
        .groupBy("stratum", "level")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .groupBy(
            F.when(is_unpooled, F.col("stratum"))
            .otherwise(POOLED_STRATUM)
            .alias("stratum"),
            "level",
        )
        .agg(*[F.sum(name).alias(name) for name in count_conditions])
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. The sort is skipped when all n-gram hashes are distinct."""
    starts = window_starts(F.size(words), REPEAT_WINDOW)

    def get_ngram(start: Column) -> Column:
        return F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(ngrams, i - 1)["text"], F.get(ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = F.transform(
            dup_starts,
            lambda start, i: F.least(
                F.get(dup_starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    num_distinct_hashes = F.size(
        F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
        )
    )
    sorted_ngrams = F.sort_array(
        F.transform(
            starts,
            lambda start: F.struct(
                get_ngram(start).alias("text"), start.alias("start")
            ),
        )
    )
    return F.when(num_distinct_hashes == F.size(starts), 0).otherwise(
        let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
    )
