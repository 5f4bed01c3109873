"""Exact substring search for many needles (search strings) in many texts, using equi-joins only.

Testing needles against texts would pair every needle with every text that shares a common word
with it. Instead, each text emits its candidate substrings: all short ones, plus longer ones that
match some needle's prefix (its anchor), length and bit in a 64-bit hash mask. The work per text
therefore depends on the text's length rather than the number of needles, and frequent substrings
are limited to ``k`` texts before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.operators.bounded import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    collect_bounded,
    fits_broadcast,
)
from filmlake.operators.joins import lookup
from filmlake.storage import checkpoint

ANCHOR_LENGTH = 4
SMALL_BATCH_NEEDLES = 1_000

_MIN_OFFSETS_PER_CHUNK = 256
_NUM_ANCHOR_CANDIDATES = 64
_ROW_GROUP_BYTES = 4 * 2**20


def find_texts_containing(
    needles: DataFrame,
    texts: DataFrame,
    k: int,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``(needle, rank, id)`` for the ``k`` lowest ids whose ``text`` contains each distinct ``needle``.

    Short and long needles are each broadcast if their measured size fits within ``broadcast_bytes``.
    """
    needles = checkpoint(needles)
    is_short = F.length("needle") < ANCHOR_LENGTH
    short_needles = needles.filter(is_short)
    long_needles = needles.filter(~is_short)
    size_checks = [
        fits_broadcast(F.when(condition, F.col("needle")), broadcast_bytes)
        for condition in (is_short, ~is_short)
    ]
    broadcast_short, broadcast_long, max_length = needles.agg(
        *size_checks, F.max(F.length("needle"))
    ).first()
    suffixes = _explode_suffixes(texts, max_length or 1)
    short_candidates = _extract_prefixes(
        suffixes.withColumn("length", F.explode(F.lit(list(range(1, ANCHOR_LENGTH)))))
    )
    long_candidates = _find_anchor_candidates(suffixes, long_needles, broadcast_long)
    return _select_first_matches(
        short_candidates, short_needles, broadcast_short, k
    ).union(_select_first_matches(long_candidates, long_needles, broadcast_long, k))


@dataclass(frozen=True)
class AnchorIndex:
    """A persisted inverted index from anchors to texts, which lets a small batch avoid searching all texts.

    ``postings`` holds ``(anchor, id)``, sorted so that scans can skip other anchors, and ``counts`` holds the
    number of postings per anchor. Shorter substrings are also indexed, but only with their lowest text ids.
    """

    postings: DataFrame
    counts: DataFrame

    @staticmethod
    def write(texts: DataFrame, max_k: int, path: str) -> None:
        """Write an index of ``(id, text)`` rows to a new directory, supporting up to ``max_k`` matches per needle."""
        # A short substring's lowest ids are among those of the longest short substrings that it is a prefix of.
        ngram_postings = _first_ids(
            _explode_suffixes(texts, ANCHOR_LENGTH - 1).withColumnRenamed(
                "suffix", "needle"
            ),
            max_k,
        )
        prefix_lengths = ngram_postings.withColumn(
            "length", F.explode(F.sequence(F.lit(1), F.length("needle")))
        )
        short_postings = _first_ids(
            prefix_lengths.select(F.left("needle", "length").alias("needle"), "id"),
            max_k,
        ).drop("rank")
        full_postings = (
            _explode_suffixes(texts, ANCHOR_LENGTH)
            .filter(F.col("room") == ANCHOR_LENGTH)
            .select("suffix", "id")
        )
        partitioned = (
            short_postings.union(full_postings)
            .toDF("anchor", "id")
            .repartitionByRange("anchor", "id")
        )
        postings = partitioned.distinct().sortWithinPartitions("anchor", "id")
        postings.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            f"{path}/postings", compression="zstd"
        )
        texts.sparkSession.read.parquet(f"{path}/postings").groupBy(
            "anchor"
        ).count().write.parquet(f"{path}/counts")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> AnchorIndex:
        """Load an index saved by ``write``."""
        return cls(
            spark.read.parquet(f"{path}/postings"), spark.read.parquet(f"{path}/counts")
        )

    def narrow(
        self,
        texts: DataFrame,
        needles: DataFrame,
        few_needles: int = SMALL_BATCH_NEEDLES,
    ) -> DataFrame:
        """Filter the indexed ``texts`` to those containing some needle's rarest anchor; search results are unchanged.

        With more than ``few_needles`` needles, most texts would match anyway, so all are returned.
        """
        prefixes = needles.select(
            F.substring("needle", 1, _NUM_ANCHOR_CANDIDATES + ANCHOR_LENGTH - 1).alias(
                "opening"
            )
        )
        collected = prefixes.limit(few_needles + 1).toArrow()
        if collected.num_rows > few_needles:
            return texts
        starts = F.sequence(
            F.lit(1), F.greatest(F.length("opening") - ANCHOR_LENGTH + 1, F.lit(1))
        )
        candidate_anchors = (
            texts.sparkSession.createDataFrame(collected, prefixes.schema)
            .withColumn("start", F.explode(starts))
            .withColumn("anchor", F.substring("opening", F.col("start"), ANCHOR_LENGTH))
        )
        rarest_anchors = (
            self.counts.join(F.broadcast(candidate_anchors), "anchor")
            .groupBy("opening")
            .agg(F.min_by("anchor", "count"))
        )
        matched_postings = self.postings.filter(
            F.col("anchor").isin(
                collect_bounded(rarest_anchors, few_needles)[1].unique().to_pylist()
            )
        )
        return texts.join(
            broadcast_if_small(matched_postings.select("id").distinct()),
            "id",
            "left_semi",
        )


def _explode_suffixes(texts: DataFrame, max_length: int) -> DataFrame:
    """Emit every suffix of every text, truncated to ``max_length`` characters, with its length as ``room``.

    Long texts are first split into overlapping chunks, so the work is linear rather than quadratic in text length.
    """
    step = max(max_length, _MIN_OFFSETS_PER_CHUNK)
    return (
        texts.filter(F.col("text") != "")
        .select(
            "id",
            "text",
            F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(step))).alias(
                "start"
            ),
        )
        .select(
            "id",
            F.substring("text", F.col("start"), step + max_length - 1).alias("piece"),
        )
        .select(
            "*",
            F.explode(
                F.sequence(F.lit(1), F.least(F.length("piece"), F.lit(step)))
            ).alias("start"),
        )
        .select("id", F.substring("piece", F.col("start"), max_length).alias("suffix"))
        .withColumn("room", F.length("suffix"))
    )


def _find_anchor_candidates(
    suffixes: DataFrame, needles: DataFrame, use_broadcast: bool
) -> DataFrame:
    anchors = (
        needles.groupBy(
            F.substring("needle", 1, ANCHOR_LENGTH).alias("anchor"),
            F.length("needle").alias("length"),
        )
        .agg(F.bit_or(_hash_bit()).alias("bits"))
        .groupBy("anchor")
        .agg(F.collect_list(F.struct("length", "bits")).alias("lengths"))
    )
    suffixes = suffixes.filter(F.col("room") >= ANCHOR_LENGTH)
    suffixes = suffixes.withColumn("anchor", F.substring("suffix", 1, ANCHOR_LENGTH))
    if use_broadcast:
        joined = suffixes.join(F.broadcast(anchors), "anchor")
    else:
        joined = lookup(suffixes, anchors, on=["anchor"], spread_by=["id"], how="inner")
    return _extract_prefixes(joined.select("*", F.inline("lengths"))).filter(
        _hash_bit().bitwiseAND(F.col("bits")) != 0
    )


def _extract_prefixes(suffixes: DataFrame) -> DataFrame:
    return suffixes.filter("length <= room").withColumn(
        "needle", F.left("suffix", "length")
    )


def _hash_bit() -> Column:
    return F.expr("shiftleft(1L, hash(needle) & 63)")


def _select_first_matches(
    candidates: DataFrame, needles: DataFrame, use_broadcast: bool, k: int
) -> DataFrame:
    if use_broadcast:
        candidates = candidates.join(F.broadcast(needles), "needle", "left_semi")
    top_k = _first_ids(candidates, k)
    # A semi-join would be pushed down below the top-k step, where frequent substrings are still hot keys.
    return top_k if use_broadcast else top_k.join(needles, "needle")


def _first_ids(candidates: DataFrame, k: int) -> DataFrame:
    if k == 1:
        return candidates.groupBy("needle").agg(
            F.lit(1).alias("rank"), F.min("id").alias("id")
        )
    # A text may contain a substring more than once; dense_rank counts it only once.
    rank = F.dense_rank().over(Window.partitionBy("needle").orderBy("id"))
    return (
        candidates.select("needle", rank.alias("rank"), "id")
        .filter(F.col("rank") <= k)
        .distinct()
    )
