"""Ordinal encoding of categorical string columns for use as model features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.bounded import (
    MAX_BROADCAST_BYTES,
    collect_bounded,
    fits_broadcast,
)
from filmlake.operators.joins import lookup
from filmlake.operators.ranking import with_row_index
from filmlake.storage import checkpoint


class CategoryCodes:
    """Ordinal encoder backed by a ``(category, value, code)`` lookup ``table``.

    Each column's values are indexed from 0 in sorted order, and the codes carry no ML metadata.
    ``StringIndexer`` would collect every distinct value to the driver and mark the column as nominal,
    which changes how tree models split on it. ``fallbacks`` maps each column to the value whose code
    is used for unseen values.
    """

    def __init__(
        self,
        table: DataFrame,
        fallbacks: Mapping[str, str],
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.table = table
        fallback = F.create_map(
            *[F.lit(text) for pair in fallbacks.items() for text in pair]
        )[F.col("category")]
        summary_df = table.groupBy("category").agg(
            fits_broadcast("value", broadcast_bytes).alias("is_small"),
            F.max(F.when(F.col("value") == fallback, F.col("code"))).alias(
                "fallback_code"
            ),
        )
        self._categories = (
            collect_bounded(summary_df, len(fallbacks)).sort_by("category").to_pylist()
        )

    @classmethod
    def fit(cls, df: DataFrame, fallbacks: Mapping[str, str]) -> CategoryCodes:
        """Assign a code to each distinct non-null value of the columns named in ``fallbacks``."""
        values_df = (
            df.unpivot([], list(fallbacks), "category", "value").dropna().distinct()
        )
        return cls(
            checkpoint(with_row_index(values_df, ["value"], "code", ["category"])),
            fallbacks,
        )

    def encode(
        self, df: DataFrame, key: str, default_code: int | None = None
    ) -> DataFrame:
        """Add ``<column>_encoded`` for each fitted column of ``df``, whose rows are identified by ``key``.

        Unseen values get the fallback's code, or ``default_code`` if the fallback is also unseen.
        A column's codes are broadcast if their measured size allows it; otherwise a salted join is used.
        """
        for category in self._categories:
            column = category["category"]
            encoded_col = f"{category['category']}_encoded"
            codes_df = (
                self.table.filter(F.col("category") == column)
                .select("value", "code")
                .toDF(column, encoded_col)
            )
            if category["is_small"]:
                joined_df = df.join(F.broadcast(codes_df), column, "left")
            else:
                joined_df = lookup(df, codes_df, on=[column], spread_by=[key])
            code = F.coalesce(
                encoded_col, F.lit(category["fallback_code"]), F.lit(default_code)
            )
            df = joined_df.select(*df.columns, code.alias(encoded_col))
        return df
