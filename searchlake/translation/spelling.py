"""Spelling correction and clustering, so misspelled queries can reuse the intended query's translation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.functions.search import has_no_digits, language_of
from searchlake.operators.components import connected_components
from searchlake.operators.joins import lookup_join
from searchlake.operators.typos import find_typo_links
from searchlake.translation.lookup import get_best_translations, filter_untranslated
from searchlake.workspace import materialize

# Shorter words are within edit distance 1 of too many other words.
MIN_LENGTH = 5


def correct_spellings(records: DataFrame) -> DataFrame:
    """Map each query to the most frequent same-language `correction` one edit away, if that is more frequent."""
    query_counts = (
        _get_spelling_candidates(records, F.col("search_query"))
        .groupBy("language", "text")
        .agg(F.count("*").alias("uses"))
    )
    # IDs are assigned in descending frequency order, so a query's best neighbour has the lowest ID.
    queries = materialize(
        query_counts.orderBy(F.desc("uses"), "text").withColumn(
            "text_id", F.monotonically_increasing_id()
        )
    )
    links = find_typo_links(queries, "language", "text", "text_id")
    return (
        queries.join(
            links.groupBy("text_id").agg(F.min("neighbour_id").alias("best_id")),
            "text_id",
        )
        .join(
            queries.select("text_id", "text", "uses").toDF(
                "best_id", "correction", "correction_uses"
            ),
            "best_id",
        )
        .filter(F.col("correction_uses") > F.col("uses"))
        .select(
            "language",
            F.col("text").alias("search_query"),
            "uses",
            "correction",
            "correction_uses",
        )
    )


def propagate_translations(records: DataFrame, translations: DataFrame) -> DataFrame:
    """Return each untranslated misspelled query with the Spanish translation of its correction."""
    best = get_best_translations(translations)
    untranslated = filter_untranslated(correct_spellings(records), best)
    propagated = untranslated.join(
        best.withColumnRenamed("search_query", "correction"), ["language", "correction"]
    )
    return propagated.select(
        "language", "search_query", "uses", "correction", "translated"
    )


def cluster_spelling_variants(records: DataFrame) -> DataFrame:
    """Return each trimmed, lowercased query with the minimum text and size of its component in the typo graph."""
    spellings = _get_spelling_candidates(
        records, F.lower(F.trim("search_query"))
    ).distinct()
    variants = materialize(
        spellings.withColumn("node", F.monotonically_increasing_id())
    )
    components = connected_components(
        find_typo_links(variants, "language", "text", "node")
    )
    groups = variants.join(components, "node").groupBy("component")
    groups = groups.agg(
        F.min("text").alias("group_text"), F.count("*").alias("group_size")
    )
    return variants.join(
        lookup_join(components, groups, ["component"]), "node", "left"
    ).select(
        "language",
        F.col("text").alias("variant"),
        F.coalesce("group_text", "text").alias("group_text"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _get_spelling_candidates(records: DataFrame, text: Column) -> DataFrame:
    spellings = records.select(
        language_of(F.col("language")).alias("language"), text.alias("text")
    )
    return spellings.dropna().filter(
        (F.length("text") >= MIN_LENGTH) & has_no_digits(F.col("text"))
    )
