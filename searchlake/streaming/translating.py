"""Streaming jobs that translate search queries and monitor translation latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.functions.search import is_translatable, language_of
from searchlake.report.build import build_report_input, texts_to_translate
from searchlake.sources.partitioned import PartitionedTable
from searchlake.streaming.job import StreamJob, batch_partition
from searchlake.translation.cache import TranslationCache
from searchlake.translation.lookup import (
    QUERY_KEY,
    get_best_translations,
    successful_calls,
    filter_untranslated,
)
from searchlake.translation.model import Model

LATENCY_SCHEMA = (
    "language string, search_query string, first_searched_at timestamp_ntz, first_translated_at timestamp_ntz, "
    "wait_days int, batch bigint"
)


class NewQueryTranslator(StreamJob):
    """Calls `model` for each text missing from `translations`, in the first batch where it appears.

    Results are stored in a TranslationCache, which also tracks previous requests. A failed call is retried the next
    time the text is searched.
    """

    def __init__(
        self,
        records: DataFrame,
        countries: DataFrame,
        translations: DataFrame,
        model: Model,
        folder: str,
    ):
        super().__init__(records, folder)
        self.countries = countries
        self.known = get_best_translations(translations)
        self.model = model
        self.cache = TranslationCache(self.spark, f"{self.folder}/answers")
        self.table = self.cache.table

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.cache.fill(
            filter_untranslated(
                texts_to_translate(build_report_input(batch_df, self.countries)),
                self.known,
            ),
            self.model,
        )

    def read(self) -> DataFrame:
        return self.cache.read().drop("origin")


class TranslationLatencyMonitor(StreamJob):
    """Tracks the number of days between each query's first search and its first Spanish translation.

    A stream-stream join would keep every row from both sides in state. Only the earliest from each side matters, so
    the streams are unioned and aggregated: the state is two timestamps per query, regardless of arrival order. Each
    batch appends a new version of only the queries it updates, and `read` returns the latest version.
    """

    output_mode = "update"

    def __init__(self, records: DataFrame, translations: DataFrame, folder: str):
        searches = records.select(
            language_of(F.col("language")).alias("language"),
            "search_query",
            "received_at",
        )
        translated_df = successful_calls(translations).withColumnsRenamed(
            {"source_lang": "language", "text": "search_query"}
        )
        first_seen_df = (
            searches.dropna()
            .unionByName(
                translated_df.select(*QUERY_KEY, "translated_at").dropna(),
                allowMissingColumns=True,
            )
            .filter(is_translatable(F.col("language"), F.col("search_query")))
            .groupBy(*QUERY_KEY)
            .agg(
                F.min("received_at").alias("first_searched_at"),
                F.min("translated_at").alias("first_translated_at"),
            )
        )
        days = F.datediff(
            F.col("first_translated_at").cast("date"),
            F.col("first_searched_at").cast("date"),
        )
        latency_df = first_seen_df.dropna(subset="first_searched_at").withColumn(
            "wait_days", F.when(days < 0, 0).otherwise(days)
        )
        super().__init__(latency_df, folder)
        self.table = PartitionedTable(
            self.spark,
            f"{self.folder}/waits",
            LATENCY_SCHEMA,
            "batches",
            batch_partition(),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            batch_df.withColumn("batch", F.lit(batch_id).cast("bigint")), gather=False
        )

    def read(self) -> DataFrame:
        latest_cols = [
            F.max_by(name, "batch").alias(name)
            for name in self.stream.columns
            if name not in QUERY_KEY
        ]
        return self.table.read().groupBy(*QUERY_KEY).agg(*latest_cols)
