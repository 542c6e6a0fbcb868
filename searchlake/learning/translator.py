"""Lightweight statistical translator, trained on the translation log as a fallback for texts missing from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.functions.search import words
from searchlake.functions.values import is_at_or_after
from searchlake.report.build import REPORT_COLUMNS, aggregate_with_translations
from searchlake.report.slices import TRANSLATED_COLUMN
from searchlake.translation.glossary import (
    apply_glossary,
    learn_glossary,
    most_probable_words,
    translate_by_word,
    estimate_word_probabilities,
)
from searchlake.translation.lookup import (
    QUERY_KEY,
    get_best_translations,
    successful_calls,
)
from searchlake.workspace import materialize

TEXT_KEY = ["source_lang", "text"]
UNTRANSLATED = "untranslated"


def score_translator(translations: DataFrame, test_from: str) -> DataFrame:
    """Train on the texts first translated before `test_from` and evaluate on the rest.

    Returns (source_lang, text, expected, predicted, overlap), where `overlap` is the Jaccard similarity of the
    expected and predicted word sets.
    """
    pairs = _get_translation_pairs(translations)
    is_test = is_at_or_after(F.col("first_translated_at"), test_from)
    test_pairs = pairs.filter(is_test).select(
        *TEXT_KEY, F.col("translated").alias("expected")
    )
    predictions = translate_by_word(test_pairs, learn_glossary(pairs.filter(~is_test)))
    expected = words(F.col("expected"))
    predicted = words(F.col("predicted"))
    jaccard = F.try_divide(
        F.size(F.array_intersect(expected, predicted)),
        F.size(F.array_union(expected, predicted)),
    )
    return predictions.withColumn("overlap", F.coalesce(jaccard, F.lit(1.0)))


def fill_missing_translations(texts: DataFrame, translations: DataFrame) -> DataFrame:
    """Return (language, search_query, origin, translated, unknown_words) for each of the distinct `texts`.

    `origin` is `known` if the log has a translation. Otherwise the text is translated word by word (`guessed`) if a
    glossary trained on the full log contains any of its words, and is left `untranslated` if not.
    """
    pairs = successful_calls(translations).select(*TEXT_KEY, "translated").distinct()
    lookup_results = (
        texts.toDF(*QUERY_KEY)
        .join(get_best_translations(translations), QUERY_KEY, "left")
        .toDF(*TEXT_KEY, "translated")
    )
    predictions = apply_glossary(
        lookup_results,
        most_probable_words(estimate_word_probabilities(pairs)),
        F.col("word"),
    )
    query_predictions = predictions.withColumnsRenamed(dict(zip(TEXT_KEY, QUERY_KEY)))
    has_known_words = F.col("known_words") > 0
    origin = (
        F.when(F.col("translated").isNotNull(), "known")
        .when(has_known_words, "guessed")
        .otherwise(UNTRANSLATED)
    )
    translated = F.coalesce(
        "translated", F.when(has_known_words, F.col("predicted")), "search_query"
    )
    return query_predictions.select(
        *QUERY_KEY,
        origin.alias("origin"),
        translated.alias("translated"),
        "unknown_words"
    )


def build_report_with_filled_translations(
    records: DataFrame, countries: DataFrame, filled_translations: DataFrame
) -> DataFrame:
    """Build the report from `fill_missing_translations` output, adding `origin`. Unmatched rows stay untranslated."""
    aggregated = aggregate_with_translations(
        records, countries, filled_translations.drop("unknown_words")
    )
    filled_columns = {
        TRANSLATED_COLUMN: F.coalesce("translated", "search_query"),
        "origin": F.coalesce("origin", F.lit(UNTRANSLATED)),
    }
    return aggregated.withColumns(filled_columns).select(*REPORT_COLUMNS, "origin")


def _get_translation_pairs(translations: DataFrame) -> DataFrame:
    aggregations = [
        F.max("translated").alias("translated"),
        F.min("translated_at").alias("first_translated_at"),
    ]
    return materialize(
        successful_calls(translations).groupBy(*TEXT_KEY).agg(*aggregations)
    )
