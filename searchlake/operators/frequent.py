"""Find heavy hitters in one pass and bounded memory with mergeable Misra-Gries summaries (Agarwal et al., 2012)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.workspace import materialize


def frequent_values(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return (value, estimated_rows, total_rows) for the frequent non-null values of a string column.

    Given N non-null rows, the result includes every value with at least N / one_in rows and none with fewer than
    N / (2 * one_in). Regardless of row order, estimates never overcount, and undercount by at most
    N / (2 * one_in). Each task shuffles at most 2 * one_in counters.
    """
    counters = 2 * one_in
    values = df.select(F.col(column).alias("value")).dropna()
    summaries = values.mapInArrow(
        partial(_summarize, counters), "value string, count bigint"
    )
    merged = materialize(
        summaries.groupBy("value").agg(F.sum("count").alias("estimated_rows"))
    )
    total_rows = (
        merged.filter(F.col("value").isNull()).agg(F.sum("estimated_rows")).first()[0]
        or 0
    )
    heavy_hitters = merged.dropna().filter(
        F.col("estimated_rows") * counters >= total_rows
    )
    return heavy_hitters.withColumn("total_rows", F.lit(total_rows).cast("bigint"))


def _summarize(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Misra-Gries counters, followed by its exact row count keyed by null."""
    schema = pa.schema({"value": pa.string(), "count": pa.int64()})
    summary, row_count = schema.empty_table(), 0
    for batch in batches:
        row_count += len(batch)
        batch_counts = pa.table(
            pc.value_counts(batch["value"]).flatten(), schema=schema
        )
        merged = (
            pa.concat_tables([summary, batch_counts])
            .group_by("value", use_threads=False)
            .aggregate([("count", "sum")])
        )
        counts = merged["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([merged["value"], counts], schema=schema).filter(counts > 0)
    yield from summary.to_batches()
    yield pa.record_batch([[None], [row_count]], schema=schema)
