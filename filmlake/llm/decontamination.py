"""Benchmark decontamination using a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is a set of word shingles, sorted by ascending corpus frequency.
A document containing the window contains all of its shingles, including the rarest, so only that
prefix is joined and common phrases produce no candidates. A shingle's offset in the window determines
the candidate's start position. Length and position filters prune candidates that fall outside the
document, and the rest are verified word by word.

The implementation is native Spark SQL. The corpus is scanned twice, once to count and once to join, and
is not shuffled as long as the benchmark side's measured size is small enough to broadcast.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.corpus import (
    ROW_KEY,
    document_text,
    row_key,
    split_at_spaces,
    stored,
    window_starts,
    drop_rejected,
)
from filmlake.operators.bounded import (
    MAX_BROADCAST_BYTES,
    collect_bounded,
    fits_broadcast,
)
from filmlake.operators.joins import lookup
from filmlake.operators.ranking import top_k

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. A
    match may differ by up to ``max_changed`` words; the limit is lowered for short windows so that
    at least one shingle stays intact. The other two settings only affect performance.
    """

    window_words: int = 10
    max_changed: int = 0
    shingle_words: int = 3
    broadcast_bytes: int = MAX_BROADCAST_BYTES


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's key, ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` flag.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``hit_words`` holds
    the zero-based positions of words covered by a matching window of ``benchmark`` (``item_id``, ``text``).
    ``item_ids`` holds the distinct matching ids, sorted as strings; items with a null id contribute to
    ``hit_words`` but are not listed. Null text is treated as empty in both inputs.
    """
    item_windows = stored(_build_item_windows(benchmark, config), "benchmark-windows")
    window_shingles = stored(
        _build_window_shingles(item_windows, config), "benchmark-shingles"
    )
    widths = collect_bounded(
        window_shingles.select("width").distinct(), config.shingle_words
    )["width"].to_pylist()
    doc_shingles = _build_document_shingles(
        docs, sorted(widths) or [config.shingle_words], config
    )

    prefixes = stored(
        _prefixes(window_shingles, doc_shingles, config), "benchmark-prefixes"
    )
    verified_df = stored(
        _verify_candidates(
            _broadcast_or_salted_join(
                doc_shingles, prefixes, "shingle", "window", "left", config
            )
        ),
        "contamination",
    )

    matches = verified_df.filter(F.col("window").isNotNull())
    position = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    hit_words = _collect_sorted_sets(
        matches.select(*ROW_KEY, position.alias("hit_words")), "hit_words"
    )
    matched_items = _broadcast_or_salted_join(
        matches, item_windows, "window", "window", "inner", config
    )
    item_ids = _collect_sorted_sets(
        matched_items.withColumnRenamed("item_id", "item_ids"), "item_ids"
    )
    return (
        verified_df.filter("opens_document")
        .select(
            *ROW_KEY, F.col("n_words").cast("long"), F.struct(*ROW_KEY).alias("key")
        )
        .join(hit_words.join(item_ids, "key"), "key", "left")
        .select(
            *ROW_KEY,
            "n_words",
            *[
                F.coalesce(name, F.array()).alias(name)
                for name in ("hit_words", "item_ids")
            ],
        )
        .withColumn("contaminated", F.size("hit_words") > 0)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match any window of ``benchmark``, leaving the other rows unchanged."""
    return drop_rejected(
        docs, find_contamination(docs, benchmark, config).filter("contaminated")
    )


def _words() -> Column:
    normalized_text = F.translate(
        document_text(),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return split_at_spaces(normalized_text).alias("words")


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return distinct ``(item_id, window)`` pairs, with each window as a space-separated string."""
    items = benchmark.select(F.col("item_id").cast("string"), _words())
    exploded_items = items.withColumn(
        "start", F.explode(window_starts(F.size("words"), config.window_words))
    )
    window = F.array_join(
        F.slice("words", F.col("start") + 1, config.window_words), " "
    )
    return (
        exploded_items.select("item_id", window.alias("window"))
        .filter("window != ''")
        .distinct()
    )


def _build_window_shingles(item_windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode each distinct window into hashed shingles of ``width`` words, each with its ``offset``."""
    length, width = F.col("length"), F.col("width")
    return (
        item_windows.select("window")
        .distinct()
        .withColumn("words", split_at_spaces(F.col("window")))
        .withColumn("length", F.size("words"))
        .withColumn("width", F.least(length, F.lit(config.shingle_words)))
        .withColumn(
            "max_changed",
            F.least(F.floor((length - width) / width), F.lit(config.max_changed)),
        )
        .withColumn("offset", F.explode(window_starts(length, width)))
        .withColumn("shingle", F.xxhash64(F.slice("words", F.col("offset") + 1, width)))
        .drop("words")
    )


def _build_document_shingles(
    docs: DataFrame, widths: list[int], config: MatchConfig
) -> DataFrame:
    """Return hashed shingles and context words at every position; ``opens_document`` flags a document's first row."""
    position = F.col("position")
    context_radius = config.window_words - 1
    hashes = F.array(
        *[
            F.xxhash64(*[F.get("words", position + step) for step in range(width)])
            for width in widths
        ]
    )
    context_start = F.greatest(position - context_radius, F.lit(0))
    return (
        docs.select(*row_key(), _words())
        .withColumn("position", F.explode(window_starts(F.size("words"), widths[0])))
        .select("*", F.posexplode(hashes).alias("width_no", "shingle"))
        .select(
            *ROW_KEY,
            "position",
            "shingle",
            ((position == 0) & (F.col("width_no") == 0)).alias("opens_document"),
            F.size("words").alias("n_words"),
            context_start.alias("context_start"),
            F.slice("words", context_start + 1, 2 * context_radius + 1).alias(
                "context"
            ),
        )
    )


def _prefixes(
    window_shingles: DataFrame, doc_shingles: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select each window's rarest shingles, keeping one more than the allowed word substitutions can affect."""
    distinct_shingles = window_shingles.select("shingle").distinct()
    frequencies = (
        _broadcast_or_salted_join(
            doc_shingles, distinct_shingles, "shingle", "shingle", "inner", config
        )
        .groupBy("shingle")
        .count()
    )
    shingles_with_counts = lookup(
        window_shingles, frequencies, on=["shingle"], spread_by=["window"]
    )
    max_prefix_length = config.max_changed * config.shingle_words + 1
    return (
        top_k(
            shingles_with_counts,
            ["window"],
            [F.asc_nulls_first("count"), "shingle", "offset"],
            max_prefix_length,
        )
        .filter(F.col("rank") <= F.col("max_changed") * F.col("width") + 1)
        .select("shingle", "window", "length", "offset", "max_changed")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose ``window`` matches at ``start``, plus all rows flagged ``opens_document``."""
    start = F.col("position") - F.col("offset")
    length = F.col("length")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    candidate_words = F.slice("context", start - F.col("context_start") + 1, length)
    word_matches = F.zip_with(
        candidate_words,
        split_at_spaces(F.col("window")),
        lambda actual, expected: actual == expected,
    )
    is_match = in_bounds & (
        F.size(F.array_remove(word_matches, True)) <= F.col("max_changed")
    )
    return (
        candidates.filter(F.col("opens_document") | in_bounds)
        # The generator stops Spark from merging this expensive check into the cheap filter that drops most rows.
        .withColumn("occurs", F.explode(F.array(is_match)))
        .filter("opens_document or occurs")
        .withColumns(
            {"start": start, "window": F.when(F.col("occurs"), F.col("window"))}
        )
        .select(*ROW_KEY, "opens_document", "n_words", "window", "start", "length")
    )


def _broadcast_or_salted_join(
    corpus_df: DataFrame,
    benchmark_df: DataFrame,
    join_key: str,
    widest_col: str,
    how: str,
    config: MatchConfig,
) -> DataFrame:
    """Use a broadcast join if the measured size of ``benchmark_df`` is small enough, otherwise a salted join."""
    if benchmark_df.agg(
        fits_broadcast(F.col(widest_col).cast("string"), config.broadcast_bytes)
    ).first()[0]:
        return corpus_df.join(F.broadcast(benchmark_df), join_key, how)
    return lookup(corpus_df, benchmark_df, on=[join_key], spread_by=ROW_KEY, how=how)


def _collect_sorted_sets(df: DataFrame, column: str) -> DataFrame:
    """Collect sorted distinct values of ``column`` per document. The struct ``key`` makes joins null-safe."""
    return df.groupBy(F.struct(*ROW_KEY).alias("key")).agg(
        F.sort_array(F.collect_set(column)).alias(column)
    )
