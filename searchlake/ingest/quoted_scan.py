"""Parallel splitting of CSV text into records, with support for line breaks in quoted fields.

Spark's `multiLine` reader assigns a whole file to one task, because a task that starts mid-file cannot know whether
it is inside quotes. That is the only state it needs, so a first pass parses each block of lines under both
assumptions and reduces it to four numbers. A window over those summaries resolves each block's actual quote state
and first record number. A second pass then splits the blocks independently, and only the few records that cross a
block boundary are shuffled for reassembly.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.functions.csv_text import QUOTE, split_records
from searchlake.operators.joins import lookup_join
from searchlake.workspace import materialize

BLOCK_KEY = ["file_name", "block"]
# A Spark row must be under 2 GiB, and it holds each record twice: as raw text and as parsed fields.
MAX_RECORD_BYTES = 900 << 20


def scan_records(
    blocks: DataFrame,
    delimiters: DataFrame,
    with_text: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Split blocks into raw records as (file_name, record_no, delimiter, record); the header is record 0.

    `blocks` has (file_name, block, text), where `block` orders a file's blocks and `text` is one or more whole lines.
    `delimiters` has (file_name, delimiter). In the second pass, `with_text` adds `text` back to rows that have the
    other columns of `blocks`. It defaults to a join, in which case `blocks` should be materialized. Records are never
    truncated: exceeding MAX_RECORD_BYTES raises an error.
    """
    delimited = lookup_join(
        blocks,
        delimiters.select("file_name", "delimiter"),
        ["file_name"],
        spread_by=BLOCK_KEY,
    )
    states = materialize(_compute_block_states(delimited))
    with_text = with_text or partial(
        lookup_join, blocks, keys=BLOCK_KEY, spread_by=BLOCK_KEY
    )
    complete_records = _extract_record_fragments(with_text(states)).filter(
        ~F.col("is_fragment")
    )
    fragments = _extract_record_fragments(
        with_text(states.filter(F.col("starts_open") | F.col("ends_open")))
    ).filter("is_fragment")
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "record")))[
        "record"
    ]
    reassembled = fragments.groupBy("file_name", "record_no", "delimiter").agg(
        F.array_join(sorted_fragments, "").alias("record")
    )
    return complete_records.select(*reassembled.columns).union(reassembled)


def _split_block(starts_open: Column) -> Column:
    """Split a block into records, prepending an opening quote if it starts inside a quoted field."""
    text = F.when(starts_open, F.concat(F.lit(QUOTE), "text")).otherwise(F.col("text"))
    return split_records(text, F.col("delimiter"))


def _compute_block_states(blocks: DataFrame) -> DataFrame:
    """Compute whether each block starts and ends inside quotes, and the number of its first record."""

    def ends_in_quotes(records_col: str) -> Column:
        return F.coalesce(
            F.try_element_at(records_col, F.lit(-1)).endswith("\n"), F.lit(False)
        ).cast("int")

    metadata_cols = blocks.drop("text").columns
    parsed = blocks.withColumns(
        {"closed": _split_block(F.lit(False)), "open": _split_block(F.lit(True))}
    )
    summaries = parsed.select(
        *metadata_cols,
        F.octet_length("text").alias("text_bytes"),
        F.size("closed").alias("begun_if_closed"),
        (F.size("open") - 1).alias("begun_if_open"),
        ends_in_quotes("closed").alias("end_if_closed"),
        ends_in_quotes("open").alias("end_if_open"),
    )

    # A block preserves the quote state, flips it, or resets it to a fixed value. The state after a block is
    # therefore the value of the last reset, flipped once for each flipping block since.
    file_window = Window.partitionBy("file_name").orderBy("block")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    if_closed = F.col("end_if_closed")
    if_open = F.col("end_if_open")
    flips = F.col("flips")
    last_reset = F.last(
        F.when(if_closed == if_open, if_closed - flips), ignorenulls=True
    ).over(running_window)
    states = (
        summaries.withColumn(
            "flips", F.count_if(if_closed > if_open).over(running_window)
        )
        .withColumn("ends_open", (F.coalesce(last_reset, F.lit(0)) + flips) % 2 == 1)
        .withColumn("starts_open", F.lag("ends_open", default=False).over(file_window))
    )
    records_started = F.when(F.col("starts_open"), F.col("begun_if_open")).otherwise(
        F.col("begun_if_closed")
    )
    first_record_no = (
        F.sum(records_started).over(running_window)
        - records_started
        - F.col("starts_open").cast("int")
    )
    numbered = states.withColumns(
        {
            "first_record_no": first_record_no,
            "end": F.sum("text_bytes").over(running_window),
        }
    )
    open_bytes = F.col("end") - F.max(F.when(records_started > 0, F.col("end"))).over(
        running_window
    )
    error_message = F.format_string(
        f"record %d of %s is longer than {MAX_RECORD_BYTES} bytes; look for a quote that is never closed",
        "first_record_no",
        "file_name",
    )
    size_check = F.when(
        F.col("ends_open") & (F.col("open_bytes") > MAX_RECORD_BYTES),
        F.raise_error(error_message),
    )
    return numbered.withColumn("open_bytes", open_bytes).select(
        *metadata_cols,
        "starts_open",
        size_check.otherwise(F.col("ends_open")).alias("ends_open"),
        "first_record_no",
    )


def _extract_record_fragments(blocks: DataFrame) -> DataFrame:
    segments = blocks.select(
        "*", F.posexplode(_split_block(F.col("starts_open"))).alias("index", "piece")
    )
    segment = F.col("piece")
    is_continuation = F.col("starts_open") & (F.col("index") == 0)
    return segments.select(
        "file_name",
        "block",
        "delimiter",
        (F.col("first_record_no") + F.col("index")).alias("record_no"),
        F.when(is_continuation, F.substr(segment, F.lit(2)))
        .otherwise(segment)
        .alias("record"),
        (is_continuation | segment.endswith("\n")).alias("is_fragment"),
    )
