"""Persistent cache of Spanish translations that avoids repeated model calls for the same text."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.sources.partitioned import PartitionedTable
from searchlake.translation.lookup import (
    QUERY_KEY,
    successful_calls,
    filter_untranslated,
)
from searchlake.translation.model import CALL_SCHEMA, Model, call_model, log_failures
from searchlake.workspace import materialize, scratch_scope

TEXTS_PER_COMMIT = 1_000_000
ANSWERED, FAILED = "answered", "failed"


class TranslationCache:
    """Single-writer table in `folder` holding one translation per language and text, plus failed calls.

    The table is append-only, and only uncached texts are added. An interrupted job can therefore be rerun safely:
    it resumes with the texts that are still missing, including those whose calls failed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        outcome = F.when(F.col("translated").isNull(), FAILED).otherwise(ANSWERED)
        self.table = PartitionedTable(
            spark, folder, f"{CALL_SCHEMA}, origin string", "outcome", outcome
        )
        self.folder = self.table.folder

    def read(self) -> DataFrame:
        """Return cached (language, search_query, translated, origin) rows, where origin is `table` or `model`."""
        return self.table.read([ANSWERED]).drop("failure")

    def failures(self) -> DataFrame:
        """Return (language, search_query, failure, calls) for texts whose calls have all failed."""
        failure_counts = (
            self.table.read([FAILED])
            .groupBy(*QUERY_KEY, "failure")
            .agg(F.count("*").alias("calls"))
        )
        return filter_untranslated(failure_counts, self.read())

    def seed(self, translations: DataFrame) -> None:
        """Seed the cache with the best Spanish translation of each uncached text in a translation log."""
        best = (
            successful_calls(translations)
            .groupBy("source_lang", "text")
            .agg(F.max("translated"))
        )
        self._add(
            filter_untranslated(best.toDF(*QUERY_KEY, "translated"), self.read()),
            "table",
        )

    def fill(
        self, texts: DataFrame, model: Model, texts_per_commit: int = TEXTS_PER_COMMIT
    ) -> int:
        """Translate the uncached rows of the distinct `texts` with `model` and return the number of cache misses.

        Results are committed in batches, so an interruption loses at most one batch of calls.
        """
        with scratch_scope():
            misses = materialize(filter_untranslated(texts, self.read()))
            miss_count = misses.count()
            num_batches = math.ceil(miss_count / texts_per_commit)
            misses = misses.withColumn(
                "portion", F.pmod(F.xxhash64(*QUERY_KEY), F.lit(max(num_batches, 1)))
            )
            if num_batches > 1:
                # Sort before writing so each batch can be read without scanning the others.
                misses = materialize(misses.orderBy("portion"))
            for batch_id in range(num_batches):
                self._add(
                    call_model(misses.filter(F.col("portion") == batch_id), model),
                    "model",
                )
            if miss_count and FAILED in self.table.partitions():
                log_failures(
                    self.failures()
                    .join(misses, QUERY_KEY, "left_semi")
                    .dropDuplicates(QUERY_KEY)
                )
        return miss_count

    def _add(self, results: DataFrame, origin: str) -> None:
        self.table.append(results.withColumn("origin", F.lit(origin)), gather=False)
