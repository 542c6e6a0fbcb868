"""Estimates over the full search log, computed from compact summaries built map-side before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.functions.values import month_start, integer_divide
from searchlake.operators.joins import lookup_join
from searchlake.operators.ordered import with_running_totals
from searchlake.report.slices import filter_valid_dates
from searchlake.workspace import materialize

# A HyperLogLog sketch has 2 ** SKETCH_BITS registers: at most 16 KiB, for a standard error of 0.8%.
SKETCH_BITS = 14
PER_MILLES = (500, 900, 990, 999)


def sketch_queries(records: DataFrame) -> DataFrame:
    """Return (country, month_start, row_count, sketch), with a HyperLogLog sketch of the distinct queries."""
    valid_records = filter_valid_dates(records).dropna(
        subset=["country", "search_query"]
    )
    # Hash the query first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("search_query"), SKETCH_BITS)
    return valid_records.groupBy(
        "country", month_start(F.col("search_day")).alias("month_start")
    ).agg(F.count("*").alias("row_count"), sketch.alias("sketch"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Cube the sketches by country and month into row counts and distinct query estimates, without a log scan."""
    return sketches.cube("country", "month_start").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_queries"),
    )


def search_quantiles(
    records: DataFrame, per_milles: Sequence[int] = PER_MILLES
) -> DataFrame:
    """Return nearest-rank quantiles of searches per log row, as (country, per_mille, row_count, searchs).

    Search counts have low cardinality, so their histogram is compact. Unlike a sketch of doubles, it is exact over
    the full bigint range.
    """
    # Wrap the country in a struct to make the join key null-safe.
    country_key = F.struct("country").alias("market")
    histogram = materialize(
        records.dropna(subset="searchs").groupBy(country_key, "searchs").count()
    )
    ranked = with_running_totals(
        histogram, ["market"], "searchs", {"last_rank": F.col("count")}
    )
    row_counts = histogram.groupBy("market").agg(F.sum("count").alias("row_count"))
    ranked_with_counts = lookup_join(
        ranked, row_counts, ["market"], key_source=histogram
    )
    target_rank = integer_divide(F.col("row_count") * F.col("per_mille") + 999, 1000)
    return (
        ranked_with_counts.withColumn("per_mille", F.explode(F.lit(list(per_milles))))
        .filter(
            F.greatest(target_rank, F.lit(1)).between(
                F.col("last_rank") - F.col("count") + 1, F.col("last_rank")
            )
        )
        .select("market.country", "per_mille", "row_count", "searchs")
    )
