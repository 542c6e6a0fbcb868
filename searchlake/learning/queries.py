"""Models trained on the tables in the `sf_dir` directory. Predictions are evaluated on a time-based holdout."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.search import has_language_code, language_of
from searchlake.learning.classifier import (
    classify_queries,
    label_queries,
    letter_features,
    word_features,
)
from searchlake.learning.forecast import forecast_searches
from searchlake.learning.seasons import cluster_seasons
from searchlake.learning.translator import (
    fill_missing_translations,
    score_translator,
    build_report_with_filled_translations,
)
from searchlake.report.build import REPORT_TABLE, build_report_input, texts_to_translate
from searchlake.report.queries import translated_report, untranslated_report
from searchlake.sources.catalog import replace_table, scratch_table
from searchlake.sources.tables import read_table, read_tables
from searchlake.workspace import materialize

DEFAULT_TEST_FROM = "2024-06-01 00:00:00"
DEFAULT_FORECAST_FROM = date(2024, 6, 17)


def learn_query_language(
    spark: SparkSession, sf_dir: str, test_from: str = DEFAULT_TEST_FROM
) -> DataFrame:
    """Predict each query's language from its text, so searches with an invalid locale can still be translated."""
    locale = F.col("language")
    language_code = F.when(has_language_code(locale), language_of(locale))
    queries = label_queries(
        read_table(spark, sf_dir, "search_records"), language_code, test_from
    )
    return classify_queries(queries, letter_features)


def learn_query_section(
    spark: SparkSession, sf_dir: str, test_from: str = DEFAULT_TEST_FROM
) -> DataFrame:
    """Predict each query's site section, to categorise searches that were logged without one."""
    queries = label_queries(
        read_table(spark, sf_dir, "search_records"), F.col("section"), test_from
    )
    return classify_queries(queries, word_features)


def learn_query_translation(
    spark: SparkSession, sf_dir: str, test_from: str = DEFAULT_TEST_FROM
) -> DataFrame:
    """Train a lightweight fallback translator on the translation log and evaluate it on held-out texts."""
    return score_translator(read_table(spark, sf_dir, "translations"), test_from)


def translate_by_glossary(
    spark: SparkSession, sf_dir: str, table: str | None = None
) -> DataFrame:
    """Publish the report with word-by-word fallback translations; return each Spanish translation and its origin."""
    records, countries, translations = read_tables(
        spark, sf_dir, "search_records", "countries", "translations"
    )
    report_input = build_report_input(records, countries)
    filled_translations = materialize(
        fill_missing_translations(texts_to_translate(report_input), translations)
    )
    report = build_report_with_filled_translations(
        records, countries, filled_translations
    )
    replace_table(report, table or scratch_table(spark, REPORT_TABLE))
    return filled_translations


def forecast_daily_searches(
    spark: SparkSession,
    sf_dir: str,
    first_day: date = DEFAULT_FORECAST_FROM,
    days: int = 14,
) -> DataFrame:
    """Forecast daily searches per country and return them alongside the actuals."""
    return forecast_searches(untranslated_report(spark, sf_dir), first_day, days)


def cluster_query_seasons(
    spark: SparkSession, sf_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster search queries into seasonal patterns by their monthly distribution."""
    return cluster_seasons(translated_report(spark, sf_dir), clusters)
