"""Entry points for streaming jobs that process all available data from the tables in `sf_dir`, then stop.

When rerun with the same `output`, a job reads only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from searchlake.sources.tables import read_table, read_tables
from searchlake.streaming.intake import FeedMonitor
from searchlake.streaming.job import stream_table
from searchlake.streaming.reports import TopQueries
from searchlake.streaming.translating import (
    NewQueryTranslator,
    TranslationLatencyMonitor,
)
from searchlake.translation.model import Model, tagging_model
from searchlake.workspace import make_scratch_path


def stream_feed_monitor(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compute hourly metrics for the incoming log: volume, unknown countries, invalid dates and late rows."""
    records = stream_table(spark, sf_dir, "search_records")
    return FeedMonitor(
        records,
        read_table(spark, sf_dir, "countries"),
        output or make_scratch_path(spark, "feed"),
    ).catch_up()


def stream_top_queries(
    spark: SparkSession, sf_dir: str, output: str | None = None, count: int = 5
) -> DataFrame:
    """Maintain each section's most searched queries over a seven-day sliding window on arrival time."""
    records = stream_table(spark, sf_dir, "search_records")
    return TopQueries(
        records, output or make_scratch_path(spark, "top"), count
    ).catch_up()


def stream_translate_new_queries(
    spark: SparkSession,
    sf_dir: str,
    model: Model = tagging_model,
    output: str | None = None,
) -> DataFrame:
    """Translate each untranslated query once, when it first appears in the log."""
    records = stream_table(spark, sf_dir, "search_records")
    lookups = read_tables(spark, sf_dir, "countries", "translations")
    return NewQueryTranslator(
        records, *lookups, model, output or make_scratch_path(spark, "answers")
    ).catch_up()


def stream_translation_wait(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Track the latency between each query's first search and its first Spanish translation."""
    streams = [
        stream_table(spark, sf_dir, name) for name in ("search_records", "translations")
    ]
    return TranslationLatencyMonitor(
        *streams, output or make_scratch_path(spark, "waits")
    ).catch_up()
