"""Search demand analytics. Every public function takes the report DataFrame, whether stored or computed on the fly."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlake.functions.aggregates import max_by_weight, total, sum_columns
from searchlake.functions.search import ITEM_CODE
from searchlake.functions.values import month_start, parse_strict_date
from searchlake.operators.joins import lookup_join
from searchlake.operators.ordered import top_per_group
from searchlake.report.slices import (
    TRANSLATED_COLUMN,
    filter_valid_dates,
    filter_text_searches,
)
from searchlake.workspace import materialize

OVERLAP_SCHEMA = (
    "country_a string, country_b string, shared_texts bigint, overlap double"
)


def top_queries_per_market(report: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` most searched queries, translated to Spanish, per month, country and section."""
    group_cols = ["month_start", "country_iso", "universo"]
    monthly = filter_valid_dates(filter_text_searches(report)).withColumn(
        "month_start", month_start(F.col("search_day"))
    )
    totals = monthly.groupBy(*group_cols, TRANSLATED_COLUMN).agg(
        *sum_columns("searchs", "sessions")
    )
    ranked = top_per_group(
        totals, group_cols, [F.desc("searchs"), TRANSLATED_COLUMN], top_n
    )
    return ranked.select(
        *group_cols, "position", TRANSLATED_COLUMN, "searchs", "sessions"
    )


def aggregate_by_translation(report: DataFrame) -> DataFrame:
    """Aggregate by Spanish translation: totals, distinct languages, countries and source queries, and the top query."""
    # Grouping sets aggregate by all three dimensions in one shuffle. Each set leaves the other two columns null.
    dimensions = ["language", "country_iso", "search_query"]
    breakdowns = filter_text_searches(report).groupingSets(
        [[TRANSLATED_COLUMN, dim] for dim in dimensions], TRANSLATED_COLUMN, *dimensions
    )
    breakdowns = breakdowns.agg(*sum_columns("searchs", "sessions"))
    source_query = F.col("search_query")
    return breakdowns.groupBy(TRANSLATED_COLUMN).agg(
        total(F.when(source_query.isNotNull(), F.col("searchs"))).alias("searchs"),
        total(F.when(source_query.isNotNull(), F.col("sessions"))).alias("sessions"),
        F.count("language").alias("language_count"),
        F.count("country_iso").alias("country_count"),
        F.count(source_query).alias("wording_count"),
        max_by_weight(source_query, F.col("searchs")).alias("top_wording"),
    )


def summarize_item_codes(report: DataFrame) -> DataFrame:
    """Summarize each item code (kept as a string): searches, country count, top country, date range and active days."""
    item_searches = report.filter(F.col("query_type") == ITEM_CODE).withColumns(
        {
            "item_code": F.trim("search_query"),
            "day": parse_strict_date(F.col("local_date")),
        }
    )
    dimensions = ["country_iso", "day"]
    breakdowns = item_searches.groupingSets(
        [["item_code", dim] for dim in dimensions], "item_code", *dimensions
    ).agg(*sum_columns("searchs"), (F.grouping("day") == 1).alias("by_country"))
    return breakdowns.groupBy("item_code").agg(
        total(F.when(F.col("by_country"), F.col("searchs"))).alias("searchs"),
        F.count("country_iso").alias("country_count"),
        max_by_weight(F.col("country_iso"), F.col("searchs")).alias("top_country_iso"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("day").alias("active_days"),
    )


def volume_cube(report: DataFrame) -> DataFrame:
    """Cube the report by country, device, section and query type. `rolled_up` is the grouping ID bitmask.

    Distinct counts are exact without expanding the rows for each of the 16 grouping sets: within each query, the
    first row of every group is flagged and the flags are summed. A sort order covers all of its prefixes, so three
    orders cover the eight subsets of three columns. A query has only one type, so counts are additive across types.
    """
    dimensions = ["country_iso", "device", "universo"]
    measures = ["report_rows", "searchs", "sessions"]
    query_keys = ["search_query", "query_type"]
    query_totals = (
        report.withColumn("report_rows", F.lit(1))
        .groupBy(*dimensions, *query_keys)
        .agg(*sum_columns(*measures))
    )
    first_row_flags = {}
    for sort_cols in (dimensions, ["device", "universo"], ["universo", "country_iso"]):
        lag_col = f"before_{sort_cols[0]}"
        query_totals = query_totals.withColumn(
            lag_col,
            F.lag(F.struct(*sort_cols)).over(
                Window.partitionBy(*query_keys).orderBy(*sort_cols)
            ),
        )
        grouping_id = (1 << len(dimensions)) - 1
        is_first = F.col(lag_col).isNull()
        first_row_flags[grouping_id] = is_first
        for column in sort_cols:
            grouping_id -= 1 << dimensions[::-1].index(column)
            first_row_flags[grouping_id] = is_first = is_first | ~F.col(lag_col)[
                column
            ].eqNullSafe(F.col(column))
    distinct_counts = {
        f"firsts_{gid}": F.count(F.when(first_row_flags[gid], F.col("search_query")))
        for gid in sorted(first_row_flags)
    }
    base_totals = query_totals.groupBy(*dimensions, "query_type").agg(
        *sum_columns(*measures),
        *[expr.alias(name) for name, expr in distinct_counts.items()],
    )
    cube = base_totals.cube(*dimensions, "query_type").agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *sum_columns(*measures, *distinct_counts),
    )
    query_count = F.get(F.array(*distinct_counts), F.shiftright("rolled_up", 1)).alias(
        "query_count"
    )
    return cube.select("rolled_up", *dimensions, "query_type", *measures, query_count)


def device_shares(report: DataFrame) -> DataFrame:
    """Compute share of country searches, item-code share and searches per session by country, device and OS."""
    searches = F.col("searchs")
    sessions = F.col("sessions")
    has_both_metrics = searches.isNotNull() & sessions.isNotNull()
    searches_per_session = F.try_divide(
        F.sum(F.when(has_both_metrics, searches)),
        F.sum(F.when(has_both_metrics, sessions)),
    )
    device_stats = report.groupBy("country_iso", "device", "so").agg(
        total(searches).alias("searchs"),
        F.try_divide(
            total(F.when(F.col("query_type") == ITEM_CODE, searches)), total(searches)
        ).alias("reference_share"),
        searches_per_session.alias("searchs_per_session"),
    )
    # Wrap the country code in an array to make the join key null-safe.
    device_stats = materialize(device_stats).withColumn("code", F.array("country_iso"))
    country_totals = device_stats.groupBy("code").agg(
        F.sum(searches).alias("country_searchs")
    )
    country_share = F.try_divide(searches, F.col("country_searchs")).alias(
        "country_share"
    )
    return lookup_join(device_stats, country_totals, ["code"]).select(
        "country_iso",
        "device",
        "so",
        searches,
        country_share,
        "reference_share",
        "searchs_per_session",
    )


def overlap_between_markets(report: DataFrame) -> DataFrame:
    """For each country pair, count the shared translated queries and sum the smaller search share of each query.

    Tasks pre-aggregate by country pair, which avoids generating a row per query and pair.
    """
    valid_rows = report.dropna(subset=["country_iso", "search_query"])
    demand = materialize(
        valid_rows.groupBy("country_iso", TRANSLATED_COLUMN)
        .agg(*sum_columns("searchs"))
        .filter("searchs > 0")
    )
    country_totals = demand.groupBy("country_iso").agg(
        F.sum("searchs").alias("market_searchs")
    )
    share = F.struct(
        "country_iso", (F.col("searchs") / F.col("market_searchs")).alias("share")
    )
    # The collected list is bounded: one entry per country code, regardless of the query's search volume.
    query_shares = (
        lookup_join(demand, country_totals, ["country_iso"])
        .groupBy(TRANSLATED_COLUMN)
        .agg(F.collect_list(share).alias("shares"))
    )
    shared_queries = query_shares.filter(F.size("shares") > 1).select("shares")
    partial_overlaps = shared_queries.mapInArrow(
        _compute_partial_overlaps, OVERLAP_SCHEMA
    )
    return partial_overlaps.groupBy("country_a", "country_b").agg(
        F.sum("shared_texts").alias("shared_texts"),
        F.least(F.sum("overlap"), F.lit(1.0)).alias("overlap"),
    )


def _compute_partial_overlaps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pivot each batch into a query-by-country matrix of shares and yield the partial overlap per country pair."""
    for batch in batches:
        entries = batch["shares"].flatten()
        encoded = entries.field("country_iso").dictionary_encode()
        country_codes, col_indices = np.unique(
            encoded.dictionary.to_numpy(zero_copy_only=False), return_inverse=True
        )
        shares = np.zeros((len(batch), len(country_codes)))
        shares[batch["shares"].value_parent_indices(), col_indices[encoded.indices]] = (
            entries.field("share")
        )
        for i, country_code in enumerate(country_codes):
            country_rows = shares[shares[:, i] > 0, i:]
            min_shares = np.minimum(country_rows[:, :1], country_rows[:, 1:])
            shared_counts = np.count_nonzero(min_shares, axis=0)
            overlap_indices = np.flatnonzero(shared_counts)
            yield pa.record_batch(
                {
                    "country_a": pa.repeat(country_code, len(overlap_indices)),
                    "country_b": pa.array(
                        country_codes[i + 1 + overlap_indices], pa.string()
                    ),
                    "shared_texts": shared_counts[overlap_indices],
                    "overlap": min_shares.sum(axis=0)[overlap_indices],
                }
            )
