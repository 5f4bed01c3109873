"""Split a large CSV file with multi-line quoted fields into chunks of complete records, in parallel.

Whether a line break ends a record depends on everything before it, which is why Spark's
multi-line CSV reader assigns a whole file to one task. However, a line can only start outside or
inside quotes. Each block is therefore evaluated for both start states, a window over the block
summaries resolves the actual state, and lines are then grouped into chunks that end outside quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from filmlake.functions.csv_text import ends_inside_quotes
from filmlake.storage import materialize

_BYTE_ORDER_MARK_BYTES = 3


def assemble_chunks(lines_df: DataFrame) -> DataFrame:
    """Group ``(file_path, file_size, block, serial, line)`` rows into ``(file_path, chunk_no, csv_text)``.

    Lines are split at LF and ordered by ``block``, then ``serial``.
    """
    block_window = Window.partitionBy("file_path", "block").orderBy("serial")
    lines_df = lines_df.withColumns(
        {
            "open_if_outside": ends_inside_quotes(F.col("line")),
            "open_if_inside": ends_inside_quotes(F.concat(F.lit('"'), "line")),
        }
    )
    lines_df = materialize(_accumulate_quote_state(lines_df, block_window), "csv-lines")

    in_quotes = F.when(F.col("starts_inside"), F.col("open_if_inside")).otherwise(
        F.col("open_if_outside")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "serial", "line")))[
        "line"
    ]
    # The reader already stripped the file's BOM; prepend an empty line so any other BOM is preserved as data.
    csv_text = F.concat(F.lit("\n"), F.array_join(sorted_lines, "\n"), "ending")
    return (
        lines_df.join(_compute_block_start_states(lines_df), ["file_path", "block"])
        .withColumn(
            "chunk_no",
            F.col("chunks_before")
            + _exclusive_prefix_sum((~in_quotes).cast("int"), block_window),
        )
        .groupBy("file_path", "chunk_no", "ending")
        .agg(csv_text.alias("csv_text"))
        .drop("ending")
    )


def _compute_block_start_states(lines_df: DataFrame) -> DataFrame:
    """Return each block's initial quote state, the number of chunks ending before it, and its file's ``ending``.

    ``ending`` is the trailing newline, if the file size implies one. An unterminated quoted field includes it.
    """
    blocks_df = lines_df.groupBy("file_path", "file_size", "block").agg(
        F.max_by("open_if_outside", "serial").alias("open_if_outside"),
        F.max_by("open_if_inside", "serial").alias("open_if_inside"),
        F.count_if(~F.col("open_if_outside")).alias("ends_if_outside"),
        F.count_if(~F.col("open_if_inside")).alias("ends_if_inside"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
    )
    file_window = Window.partitionBy("file_path").orderBy("block")
    n_chunks = F.when(F.col("starts_inside"), F.col("ends_if_inside")).otherwise(
        F.col("ends_if_outside")
    )
    unread_bytes = F.col("file_size") - F.sum("bytes").over(
        Window.partitionBy("file_path")
    )
    return (
        _accumulate_quote_state(blocks_df, file_window)
        .withColumn(
            "starts_inside", F.lag("open_if_outside", 1, False).over(file_window)
        )
        .withColumn(
            "ending",
            F.when(unread_bytes.isin(0, _BYTE_ORDER_MARK_BYTES), "\n").otherwise(""),
        )
        .select(
            "file_path",
            "block",
            "starts_inside",
            "ending",
            _exclusive_prefix_sum(n_chunks, file_window).alias("chunks_before"),
        )
    )


def _accumulate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert the two ``open_if_*`` columns from per-row transitions to cumulative state over the window.

    Each transition preserves the state, toggles it, or forces it to a fixed value. The state after a
    row is therefore the last forced value, flipped once for every subsequent toggle.
    """
    outside = F.col("open_if_outside")
    inside = F.col("open_if_inside")
    swapped = F.col("swapped")
    forced = F.col("forced")
    return (
        transitions_df.withColumn(
            "swapped", F.bit_xor((outside & ~inside).cast("int")).over(window) == 1
        )
        .withColumn(
            "forced",
            F.last(
                F.when(outside == inside, outside != swapped), ignorenulls=True
            ).over(window),
        )
        .withColumns(
            {
                "open_if_outside": F.coalesce(forced, F.lit(False)) != swapped,
                "open_if_inside": F.coalesce(forced, F.lit(True)) != swapped,
            }
        )
        .drop("swapped", "forced")
    )


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window) - value
