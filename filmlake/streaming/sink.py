"""Idempotent sink that produces exactly-once output from an at-least-once log.

Duplicates can arrive arbitrarily late, so no watermark can bound the deduplication state. Instead,
each micro-batch is anti-joined against the existing output, which also makes replay after a failure
safe. Duplicates share a timestamp, so only the day partitions present in the batch are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filmlake.operators.bounded import collect_bounded
from filmlake.storage import checkpoint, list_child_names

_MAX_DAYS_PER_BATCH = 100_000
_MAX_FILES_PER_TASK = 64
_SECONDS_PER_DAY = 86_400


def append_exactly_once(
    stream_df: DataFrame,
    key_col: str,
    timestamp_col: str,
    transform: Callable[[DataFrame], DataFrame],
    output_dir: str,
    checkpoint_dir: str,
    drops_repeats: bool = False,
) -> DataStreamWriter:
    """Return an unstarted stream writer that appends ``transform(new rows)`` to ``output_dir``, partitioned by day.

    ``transform`` is any batch transformation that preserves the integer ``key_col`` and the ``timestamp_col``.
    Set ``drops_repeats`` if it deduplicates its own input, to avoid shuffling and storing the log a second time.
    """
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    ).alias("day")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        new_df = batch_df if drops_repeats else batch_df.distinct()
        days = collect_bounded(
            batch_df.select(day.cast("string").alias("day")).distinct(),
            _MAX_DAYS_PER_BATCH,
        )["day"].to_pylist()
        existing_partitions = {f"day={date}" for date in days}.intersection(
            list_child_names(spark, output_dir)
        )
        if existing_partitions:
            existing_df = spark.read.schema(f"{key_col} bigint").parquet(
                *(f"{output_dir}/{name}" for name in existing_partitions)
            )
            new_df = new_df.join(existing_df, key_col, "left_anti")
        if new_df is not batch_df:
            new_df = checkpoint(new_df)
        if not new_df.isEmpty():
            result_df = transform(new_df).select("*", day)
            # Each task writes one file per day. A shuffle to avoid small files only pays off when there are many days.
            if len(days) > _MAX_FILES_PER_TASK:
                result_df = result_df.hint("rebalance", "day")
            result_df.write.partitionBy("day").mode("append").parquet(
                output_dir, compression="zstd"
            )

    return stream_df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir
    )
