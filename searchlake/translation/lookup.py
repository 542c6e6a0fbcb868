"""Lookups against the translation log: (source_lang, target_lang, text, translated, translated_at).

The log includes failed calls and may hold several translations per text. The lexicographically greatest non-null
translation is selected, so the result does not depend on arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.functions.aggregates import total
from searchlake.functions.search import (
    REPORT_LANGUAGE,
    SUPPORTED_LANGUAGES,
    is_item_code,
    is_supported,
    is_translatable,
    language_of,
)
from searchlake.operators.joins import prefilter_lookup

QUERY_KEY = ["language", "search_query"]
LOG_KEY = ["source_lang", "target_lang", "text"]


def successful_calls(
    translations: DataFrame, target: str = REPORT_LANGUAGE
) -> DataFrame:
    """Return log rows for the `target` language that have a non-null source language, text and translation."""
    return translations.filter(F.col("target_lang") == target).dropna(
        subset=["source_lang", "text", "translated"]
    )


def get_best_translations(translations: DataFrame) -> DataFrame:
    """Return one (language, search_query, translated) row per translatable query with a logged translation."""
    eligible = successful_calls(translations).filter(
        is_translatable(F.col("source_lang"), F.col("text"))
    )
    return (
        eligible.groupBy("source_lang", "text")
        .agg(F.max("translated"))
        .toDF(*QUERY_KEY, "translated")
    )


def filter_untranslated(texts: DataFrame, translations: DataFrame) -> DataFrame:
    """Return `texts` missing from `translations`. Both are unique on `QUERY_KEY`, so the anti join is not skewed."""
    return texts.join(
        prefilter_lookup(translations, texts, QUERY_KEY), QUERY_KEY, "left_anti"
    )


def translate_queries(
    records: DataFrame,
    translations: DataFrame,
    targets: Sequence[str] = (REPORT_LANGUAGE,),
    languages: Sequence[str] = SUPPORTED_LANGUAGES,
) -> DataFrame:
    """Look up each distinct (language, search_query) in `records` for each target language and add its `outcome`.

    The outcome is `no_text`, `reference` (an item code), `unsupported`, `hit` or `miss`. Only a hit changes the text.
    """
    language = F.col("language")
    query = F.col("search_query")
    requests = records.select(language_of(language).alias("language"), query).distinct()
    requests = requests.withColumn(
        "target_lang", F.explode(F.lit(list(dict.fromkeys(targets))))
    )
    eligible = translations.filter(
        F.col("target_lang").isin(*targets) & F.col("source_lang").isin(*languages)
    )
    best = eligible.groupBy("source_lang", "text", "target_lang").agg(
        F.max("translated")
    )
    lookup_table = best.toDF(*QUERY_KEY, "target_lang", "answer")
    outcome = (
        F.when(query.isNull(), "no_text")
        .when(is_item_code(query), "reference")
        .when(~is_supported(language, languages), "unsupported")
        .when(F.col("answer").isNotNull(), "hit")
        .otherwise("miss")
    )
    joined = requests.join(
        lookup_table, [*QUERY_KEY, "target_lang"], "left"
    ).withColumn("outcome", outcome)
    translated = F.when(F.col("outcome") == "hit", F.col("answer")).otherwise(query)
    return joined.withColumn("translated", translated).drop("answer")


def compact_log(translations: DataFrame) -> DataFrame:
    """Return one row per language pair and text, with the selected translation and call, failure and version counts."""
    versions = translations.dropna(subset=LOG_KEY).groupBy(*LOG_KEY, "translated")
    versions = versions.agg(
        F.count("*").alias("calls"), F.max("translated_at").alias("translated_at")
    )
    return versions.groupBy(*LOG_KEY).agg(
        F.max("translated").alias("translated"),
        F.sum("calls").alias("calls"),
        total(F.when(F.col("translated").isNull(), F.col("calls"))).alias(
            "failed_calls"
        ),
        F.count("translated").alias("versions"),
        F.max("translated_at").alias("last_translated_at"),
    )
