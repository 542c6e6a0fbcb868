"""Ranks and running totals over groups that are too large for one task.

A regular window sends a whole group to one task. These operators split each group into blocks of consecutive rows,
process the blocks in parallel, and pass only one summary row per block through a group-wide window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.functions.values import integer_divide
from searchlake.workspace import materialize

BLOCK_ROWS = 1 << 16
PREFILTER_SALTS = 1024
MAX_BIGINT = (1 << 63) - 1
# Number of low bits monotonically_increasing_id uses for the row index within a partition.
ROW_INDEX_BITS = 33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `position`.

    For a `limit` up to 1,000, Spark applies the limit within each task before the shuffle, so large groups are cheap.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def first_rows_per_group(
    df: DataFrame,
    keys: Sequence[str],
    index: str,
    limit: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the `limit` rows with the lowest integer `index` per group, for any `limit`. Keys must not be null."""
    blocks = df.withColumn("_block", integer_divide(F.col(index), block_rows))
    # A sparse index yields one block per row, so prefilter the blocks in parallel before the group-wide window.
    salted = (
        blocks.groupBy(*keys, "_block")
        .count()
        .withColumn("_salt", F.pmod(F.xxhash64("_block"), PREFILTER_SALTS))
    )
    candidate_blocks = top_per_group(salted, [*keys, "_salt"], ["_block"], limit)
    leading_blocks = materialize(
        _preceding_block_totals(
            candidate_blocks, keys, {"rows": F.col("count")}
        ).filter(F.col("_before_rows") < limit)
    )
    # A literal bound is pushed down to the scan, which can then skip most of a large group.
    last_block = leading_blocks.agg(F.max("_block")).first()[0] or 0
    pruned = blocks.filter(
        F.col(index) <= min((last_block + 1) * block_rows, MAX_BIGINT)
    )
    candidates = pruned.join(leading_blocks, [*keys, "_block"], "left_semi")
    return top_per_group(candidates, keys, [index], limit).select(*df.columns)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    index: str,
    totals: dict[str, Column],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each name and expression in `totals`.

    `index` is an integer ordering column that is unique within each group. Keys and values must not be null.
    `df` is read twice, so materialize it first if it is expensive to compute.
    """
    blocks = df.withColumn("_block", integer_divide(F.col(index), block_rows))
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(index)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = [
        (F.col(f"_before_{name}") + F.sum(value).over(running_window)).alias(name)
        for name, value in totals.items()
    ]
    return blocks.join(
        _preceding_block_totals(blocks, keys, totals), [*keys, "_block"]
    ).select(*df.columns, *sums)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number in the given order as bigint `output_column`. The result is cheap to reread."""
    ordered = materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    blocks = ordered.withColumn("_block", F.shiftright("_id", ROW_INDEX_BITS))
    # Safe to broadcast: one row per sort partition, regardless of data size.
    offsets = F.broadcast(_preceding_block_totals(blocks, [], {"rows": F.lit(1)}))
    row_number = F.col("_before_rows") + F.col("_id") % (1 << ROW_INDEX_BITS) + 1
    return blocks.join(offsets, "_block").select(
        *df.columns, row_number.alias(output_column)
    )


def _preceding_block_totals(
    blocks: DataFrame, keys: Sequence[str], totals: dict[str, Column]
) -> DataFrame:
    """Return one row per block, with the totals of its group's preceding blocks in `_before_<name>`."""
    sums = blocks.groupBy(*keys, "_block").agg(
        *[F.sum(value).alias(name) for name, value in totals.items()]
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = [
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
            f"_before_{name}"
        )
        for name in totals
    ]
    return sums.select(*keys, "_block", *offsets)
