"""Translation planning: budget prioritization, coverage metrics and sampling for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.functions.aggregates import total, sum_columns
from searchlake.functions.search import is_supported
from searchlake.operators.ordered import number_rows, with_running_totals, top_per_group
from searchlake.report.slices import filter_text_searches
from searchlake.translation.lookup import (
    QUERY_KEY,
    get_best_translations,
    successful_calls,
    filter_untranslated,
)


def rank_untranslated(report: DataFrame, translations: DataFrame) -> DataFrame:
    """Rank untranslated texts by descending search volume, with running totals of characters (cost) and searches."""
    untranslated = filter_untranslated(
        _aggregate_demand(report).filter(is_supported(F.col("language"))),
        get_best_translations(translations),
    )
    ranked = number_rows(
        untranslated.select(*QUERY_KEY, "searchs"),
        [F.desc("searchs"), *QUERY_KEY],
        "priority",
    )
    metrics = {
        "running_chars": F.length("search_query"),
        "running_searchs": F.col("searchs"),
    }
    return with_running_totals(ranked, [], "priority", metrics)


def measure_coverage(report: DataFrame, translations: DataFrame) -> DataFrame:
    """Return each language's support status and its total and translated counts of texts and searches."""
    is_covered = F.col("translated").isNotNull()
    texts = _aggregate_demand(report).join(
        get_best_translations(translations), QUERY_KEY, "left"
    )
    return texts.groupBy("language").agg(
        is_supported(F.col("language")).alias("supported"),
        F.sum("report_rows").alias("report_rows"),
        F.count("*").alias("texts"),
        F.sum(F.length("search_query")).alias("text_chars"),
        F.count_if(is_covered).alias("covered_texts"),
        F.sum("searchs").alias("searchs"),
        total(F.when(is_covered, F.col("searchs"))).alias("covered_searchs"),
    )


def sample_per_language(translations: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to `size` distinct Spanish translations per source language, with that language's `population` size.

    Rows with the lowest seeded hash are selected, so the sample is unaffected by row order or duplicates.
    """
    pairs = (
        successful_calls(translations)
        .select("source_lang", "text", "translated")
        .distinct()
    )
    row_hash = F.xxhash64(F.lit(seed).cast("bigint"), *pairs.columns)
    sample = top_per_group(
        pairs, ["source_lang"], [row_hash, "text", "translated"], size
    ).drop("position")
    return sample.join(
        pairs.groupBy("source_lang").agg(F.count("*").alias("population")),
        "source_lang",
    )


def _aggregate_demand(report: DataFrame) -> DataFrame:
    return (
        filter_text_searches(report)
        .groupBy(*QUERY_KEY)
        .agg(F.count("*").alias("report_rows"), *sum_columns("searchs"))
    )
