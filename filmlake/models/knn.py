"""K-nearest neighbours classification by majority vote."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.neighbours import NeighbourIndex
from filmlake.storage import checkpoint


@dataclass(frozen=True)
class KnnClassifier:
    """A binary k-NN classifier. ``examples`` holds ``(id, vector, value)`` training rows, where ``value`` is 0 or 1."""

    examples: DataFrame
    k: int

    def transform(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add ``vote_share`` and ``prediction`` to rows with a ``vector``; a tied vote goes to class 0."""
        df = checkpoint(df)
        neighbours_df = self._index.search(
            df.select(F.col(id_col).alias("id"), "vector")
        )
        votes_df = neighbours_df.groupBy(F.col("id").alias(id_col)).agg(
            F.avg("value").alias("vote_share")
        )
        return df.join(votes_df, id_col).withColumn(
            "prediction", (F.col("vote_share") > 0.5).cast("double")
        )

    @cached_property
    def _index(self) -> NeighbourIndex:
        return NeighbourIndex(self.examples, self.k)
