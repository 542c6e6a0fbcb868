"""Translation jobs that read their input tables from `sf_dir`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from searchlake.functions.search import SUPPORTED_LANGUAGES
from searchlake.report.build import build_report_input, texts_to_translate
from searchlake.report.queries import untranslated_report
from searchlake.sources.catalog import replace_table, scratch_table
from searchlake.sources.tables import read_table, read_tables
from searchlake.translation import glossary, lookup, pivots, planning, spelling
from searchlake.translation.cache import TranslationCache
from searchlake.translation.model import Model, tagging_model
from searchlake.workspace import make_scratch_path


def translate_lookup(
    spark: SparkSession,
    sf_dir: str,
    targets: Sequence[str] = ("es", "en"),
    languages: Sequence[str] = SUPPORTED_LANGUAGES,
) -> DataFrame:
    """Translate the search log's distinct queries into the target languages and report each lookup outcome."""
    return lookup.translate_queries(
        *read_tables(spark, sf_dir, "search_records", "translations"),
        targets,
        languages
    )


def translation_log_compact(
    spark: SparkSession, sf_dir: str, table: str | None = None
) -> DataFrame:
    """Overwrite a lookup table with one row per text and language pair, including failure and version counts."""
    compacted = lookup.compact_log(read_table(spark, sf_dir, "translations"))
    return replace_table(compacted, table or scratch_table(spark, "translation_lookup"))


def translation_cache_fill(
    spark: SparkSession,
    sf_dir: str,
    model: Model = tagging_model,
    output: str | None = None,
) -> DataFrame:
    """Translate the report's uncached texts with `model`, append them to a persistent cache and return its contents."""
    records, countries, translations = read_tables(
        spark, sf_dir, "search_records", "countries", "translations"
    )
    cache = TranslationCache(spark, output or make_scratch_path(spark, "cache"))
    cache.seed(translations)
    cache.fill(texts_to_translate(build_report_input(records, countries)), model)
    return cache.read().toDF("source_lang", "text", "translated", "origin")


def translation_worklist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank untranslated texts by search volume, with cumulative cost and searches covered."""
    return planning.rank_untranslated(
        untranslated_report(spark, sf_dir), read_table(spark, sf_dir, "translations")
    )


def translation_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report support status, translation coverage and remaining workload per language."""
    return planning.measure_coverage(
        untranslated_report(spark, sf_dir), read_table(spark, sf_dir, "translations")
    )


def translation_review_sample(
    spark: SparkSession, sf_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of translations, stratified by language, for manual review."""
    return planning.sample_per_language(
        read_table(spark, sf_dir, "translations"), size, seed
    )


def spelling_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map misspelled queries to a more frequent spelling so they can reuse its translation."""
    return spelling.correct_spellings(read_table(spark, sf_dir, "search_records"))


def borrowed_translations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propagate known translations from corrections to untranslated misspellings, without calling a model."""
    return spelling.propagate_translations(
        *read_tables(spark, sf_dir, "search_records", "translations")
    )


def query_variant_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster spellings connected by single-character edits so each cluster needs only one translation."""
    return spelling.cluster_spelling_variants(
        read_table(spark, sf_dir, "search_records")
    )


def translation_pivot_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find shortest paths to Spanish through known translations, including for texts with no direct translation."""
    return pivots.find_shortest_paths(read_table(spark, sf_dir, "translations"))


def word_translation_table(
    spark: SparkSession, sf_dir: str, iterations: int = glossary.ITERATIONS
) -> DataFrame:
    """Estimate word-level Spanish translation probabilities from the translated queries."""
    calls = lookup.successful_calls(read_table(spark, sf_dir, "translations"))
    return glossary.estimate_word_probabilities(
        calls.select("source_lang", "text", "translated").distinct(), iterations
    )
