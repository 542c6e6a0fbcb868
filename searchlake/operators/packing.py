"""Exact next-fit bin packing in parallel: a record starts a new part if it does not fit in the current one.

A part boundary depends on all earlier records, but only through one value: the limit, which is the file offset at
which the current part is full. Each block of records is therefore a step function from an incoming limit within the
block to an outgoing limit, stored as one transition row per step. Composing the function with itself (pointer
doubling) finds the reachable limits in a few iterations. A task holds one block of records at a time, regardless of
part size.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.functions.values import integer_divide
from searchlake.workspace import IterationCheckpoint, materialize

BLOCK_RECORDS = 1 << 18
# Bucket width, in bytes of file offset, for the range join between limits and transitions.
BUCKET_BYTES = 1 << 20
# Limit before a file's first record, which forces that record to start a new part.
INITIAL_LIMIT = -1

BLOCK_KEY = ["file_name", "block"]
TRANSITION_SCHEMA = "file_name string, block bigint, low bigint, high bigint, limit bigint, opened bigint"
SEGMENT_SCHEMA = "file_name string, block bigint, part_no bigint, records bigint, first_record_no bigint, bytes bigint"


def pack_records(
    sizes: DataFrame, capacity: int, block_records: int = BLOCK_RECORDS
) -> DataFrame:
    """Pack each file's records in order and return (file_name, part_no, record_count, first_record_no, bytes).

    Parts are numbered from 1. `sizes` has (file_name, record_no, size), with records numbered consecutively from 0,
    and should be materialized.
    """
    records = sizes.withColumn(
        "block", integer_divide(F.col("record_no"), block_records)
    )
    blocks = materialize(_block_offsets(records, capacity))
    transitions = materialize(
        _apply_per_block(
            records, blocks, partial(_compute_transitions, capacity), TRANSITION_SCHEMA
        )
    )
    incoming_limits = _range_lookup(
        _resolve_block_limits(transitions), transitions, F.struct("block", "opened")
    )
    resolved_blocks = blocks.join(
        incoming_limits.select("file_name", "limit", "found.*"), BLOCK_KEY, "left"
    ).fillna(0, ["opened"])
    numbered_blocks = resolved_blocks.withColumn(
        "last_part",
        F.sum("opened").over(Window.partitionBy("file_name").orderBy("block")),
    )
    segments = _apply_per_block(
        records, numbered_blocks, partial(_compute_segments, capacity), SEGMENT_SCHEMA
    )
    return segments.groupBy("file_name", "part_no").agg(
        F.sum("records").alias("record_count"),
        F.min("first_record_no").alias("first_record_no"),
        F.sum("bytes").alias("bytes"),
    )


def _block_offsets(records: DataFrame, capacity: int) -> DataFrame:
    """Return each block's `start` byte offset, the previous record's end offset (`low`) and an `is_last` flag."""
    padding = (F.col("size") > capacity).cast("bigint")
    block_window = Window.partitionBy("file_name").orderBy("block")
    last_padding = F.max_by(padding, "record_no").alias("gap")
    spans = records.groupBy(*BLOCK_KEY).agg(
        F.sum(F.col("size") + padding).alias("span"), last_padding
    )
    start = F.sum("span").over(block_window) - F.col("span")
    low = F.coalesce(start - F.lag("gap").over(block_window), F.lit(INITIAL_LIMIT))
    is_last = F.lead("block").over(block_window).isNull()
    return spans.select(
        *BLOCK_KEY, start.alias("start"), low.alias("low"), is_last.alias("is_last")
    )


def _resolve_block_limits(transitions: DataFrame) -> DataFrame:
    """Return (file_name, limit) with the incoming limit of each block in which a new part starts."""
    is_transition = F.col("low").isNotNull()
    initial_limits = transitions.filter(F.col("low") == INITIAL_LIMIT).select(
        "file_name", F.col("low").alias("limit")
    )
    state = transitions.dropna(subset="limit").unionByName(
        initial_limits, allowMissingColumns=True
    )
    checkpoint = IterationCheckpoint(transitions.sparkSession)

    def compose_transitions() -> DataFrame:
        advanced = _range_lookup(
            state, state.filter(is_transition), F.col("limit")
        ).withColumn("limit", F.col("found"))
        # Merge adjacent ranges with the same outgoing limit (gaps and islands): they share the same cumulative gap.
        limit_window = (
            Window.partitionBy("file_name", "limit")
            .orderBy("low")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        runs = advanced.withColumn(
            "run",
            F.col("high") - F.sum(F.col("high") - F.col("low")).over(limit_window),
        )
        merged = runs.groupBy("file_name", "limit", "run").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
        columns = ["file_name", "limit", "low", "high"]
        return merged.select(*columns).union(
            state.filter(~is_transition).select(*columns)
        )

    while not state.filter(is_transition).isEmpty():
        state = checkpoint.store(compose_transitions)
    return state.select("file_name", "limit")


def _range_lookup(
    limits: DataFrame, transitions: DataFrame, value: Column
) -> DataFrame:
    """Return rows whose `limit` is in a transition's [low, high) range, with that transition's `value` as `found`."""
    buckets = F.sequence(
        integer_divide(F.col("low"), BUCKET_BYTES),
        integer_divide(F.col("high") - 1, BUCKET_BYTES),
    )
    transition = F.struct("low", value.alias("value")).alias("step")
    range_ends = transitions.select(
        "file_name",
        F.explode(buckets).alias("bucket"),
        (F.col("high") - 1).alias("byte"),
        transition,
    )
    probes = limits.withColumns(
        {"bucket": integer_divide(F.col("limit"), BUCKET_BYTES), "byte": F.col("limit")}
    )
    descending_window = Window.partitionBy("file_name", "bucket").orderBy(
        F.desc("byte"), F.desc("step")
    )
    nearest_transition = F.last("step", ignorenulls=True).over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = probes.unionByName(range_ends, allowMissingColumns=True).withColumn(
        "step", nearest_transition
    )
    return candidates.filter(F.col("limit") >= F.col("step.low")).select(
        *limits.columns, F.col("step.value").alias("found")
    )


def _apply_per_block(
    records: DataFrame,
    blocks: DataFrame,
    func: Callable[[dict, pa.Table], dict],
    schema: str,
) -> DataFrame:
    def process_block(rows: pa.Table, block_metadata: pa.Table) -> pa.Table:
        [block] = block_metadata.to_pylist()
        result = func(block, rows.sort_by("record_no"))
        count = len(next(iter(result.values())))
        return pa.table(
            {key: pa.repeat(block[key], count) for key in BLOCK_KEY} | result
        )

    # Re-alias the columns to avoid ambiguous references between two DataFrames with shared lineage.
    return (
        records.groupBy(*BLOCK_KEY)
        .cogroup(blocks.toDF(*blocks.columns).groupBy(*BLOCK_KEY))
        .applyInArrow(process_block, schema)
    )


def _compute_block_layout(
    capacity: int, block: dict, records: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each record's end offset and, for a part starting at that record, its limit and the next part's start index.

    One byte of padding follows each record larger than `capacity`, so that not even an empty record shares its part.
    """
    sizes = records["size"].to_numpy().astype(np.int64)
    padding = sizes > capacity
    ends = block["start"] + np.cumsum(sizes + padding) - padding
    limits = np.maximum(ends - sizes + capacity, ends)
    return ends, limits, np.searchsorted(ends, limits, side="right")


def _compute_transitions(capacity: int, block: dict, records: pa.Table) -> dict:
    """Compute a block's transitions, using pointer doubling to follow the chain of parts from every record at once."""
    ends, limits, next_start = _compute_block_layout(capacity, block, records)
    indices = np.arange(len(ends))
    last_start = np.where(next_start < len(ends), next_start, indices)
    later_parts = (last_start != indices).astype(np.int64)
    while later_parts[last_start].any():
        later_parts = later_parts + later_parts[last_start]
        last_start = last_start[last_start]
    lows = np.append(block["low"], ends[:-1])
    # A limit from an earlier block extends at most `capacity` bytes into this one.
    reachable = np.flatnonzero((lows < ends) & (lows <= block["start"] + capacity))
    outcomes = np.stack([limits[last_start], later_parts + 1])[:, reachable]
    is_boundary = np.diff(outcomes, prepend=-1, append=-1).any(axis=0)
    is_run_start = is_boundary[:-1]
    is_run_end = is_boundary[1:]
    limit, parts_opened = outcomes[:, is_run_start]
    limit = pa.nulls(len(limit), pa.int64()) if block["is_last"] else limit
    return {
        "low": lows[reachable[is_run_start]],
        "high": ends[reachable[is_run_end]],
        "limit": limit,
        "opened": parts_opened,
    }


def _compute_segments(capacity: int, block: dict, records: pa.Table) -> dict:
    """Compute the segment of each part that falls within this block."""
    ends, _, next_start = _compute_block_layout(capacity, block, records)
    boundaries = [
        0,
        (
            len(ends)
            if block["limit"] is None
            else np.searchsorted(ends, block["limit"], side="right")
        ),
    ]
    while boundaries[-1] < len(ends):
        boundaries.append(next_start[boundaries[-1]])
    non_empty = np.flatnonzero(np.diff(boundaries))
    start_indices = np.array(boundaries)[non_empty]
    return {
        "part_no": block["last_part"] - block["opened"] + non_empty,
        "records": np.diff(boundaries)[non_empty],
        "first_record_no": records["record_no"].to_numpy()[start_indices],
        "bytes": np.add.reduceat(
            records["size"].to_numpy().astype(np.int64), start_indices
        ),
    }
