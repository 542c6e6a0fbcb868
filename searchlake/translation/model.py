"""Run a user-supplied translation model on the executors."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.functions.search import REPORT_LANGUAGE
from searchlake.translation.lookup import QUERY_KEY
from searchlake.workspace import materialize, get_shuffle_partitions

log = logging.getLogger(__name__)

CALL_SCHEMA = "language string, search_query string, translated string, failure string"

# (text, source language, target language) -> translation, or None if the call failed.
TextTranslator = Callable[[str, str, str], str | None]
# Batch equivalent for texts in one source language. An exception in the results gives that text's failure reason.
TranslationResult = str | Exception | None
BatchTranslator = Callable[[list[str], str, str], list[TranslationResult]]


@dataclass(frozen=True)
class BatchModel:
    """A model that is expensive to load or benefits from batch inference. Each task calls `load` once."""

    load: Callable[[], BatchTranslator]
    batch_size: int = 64


Model = TextTranslator | BatchModel


def tagging_model(text: str, source: str, target: str) -> str:
    """Prefix the text with its language pair without translating it. Serves as a stub model for dry runs."""
    return f"[{source}>{target}] {text}"


def make_concurrent_model(translate: TextTranslator, calls_per_task: int) -> BatchModel:
    """Wrap a slow remote translator so each task makes up to `calls_per_task` concurrent calls."""

    def translate_batch(
        texts: list[str], source: str, target: str
    ) -> list[TranslationResult]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            return list(
                pool.map(lambda text: _try_call(translate, text, source, target), texts)
            )

    return BatchModel(lambda: translate_batch, batch_size=16 * calls_per_task)


def translate_with_model(
    texts: DataFrame, model: Model, target: str = REPORT_LANGUAGE
) -> DataFrame:
    """Translate the distinct `texts` and return (language, search_query, translated) for the successful calls.

    Results are materialized eagerly so Spark recomputation does not repeat the calls. Failures are logged.
    """
    calls = materialize(call_model(texts, model, target))
    log_failures(calls)
    return calls.dropna(subset="translated").drop("failure")


def call_model(
    texts: DataFrame, model: Model, target: str = REPORT_LANGUAGE
) -> DataFrame:
    """Apply `model` to the distinct `texts` and return (language, search_query, translated, failure).

    Exactly one of `translated` and `failure` is null. An exception fails only the texts in that call, which avoids
    a task retry that would repeat the other calls. A model load error fails the job. The result is lazy and every
    action calls the model again, so materialize it.
    """

    def translate_sequentially(
        queries: list[str], source: str, target: str
    ) -> list[TranslationResult]:
        return [_try_call(model, query, source, target) for query in queries]

    batch_model = (
        model
        if isinstance(model, BatchModel)
        else BatchModel(lambda: translate_sequentially)
    )
    load = batch_model.load
    batch_size = batch_model.batch_size

    def translate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        translate = None
        for batch in batches:
            translate = translate or load()
            for source, rows in batch.groupby("language"):
                results = []
                for queries in batched(rows["search_query"], batch_size):
                    outcome = _try_call(translate, list(queries), source, target)
                    results += (
                        [outcome] * len(queries)
                        if isinstance(outcome, Exception)
                        else outcome
                    )
                translated = [
                    result if isinstance(result, str) else None for result in results
                ]
                yield rows.assign(
                    translated=translated, failure=list(map(_failure_reason, results))
                )

    # Cost depends on model calls, not data size. An explicit count stops AQE from coalescing small partitions.
    spark = texts.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    repartitioned = texts.select(*QUERY_KEY).repartition(num_partitions, *QUERY_KEY)
    return repartitioned.mapInPandas(translate_partition, CALL_SCHEMA)


def log_failures(calls: DataFrame) -> None:
    """Log a warning if any of the materialized `calls` failed."""
    count, example = calls.agg(F.count("failure"), F.min("failure")).first()
    if count:
        log.warning(
            "%d texts stay untranslated because the model failed, for example with: %s",
            count,
            example,
        )


def _try_call[T](func: Callable[..., T], *args: object) -> T | Exception:
    try:
        return func(*args)
    except Exception as error:
        return error


def _failure_reason(answer: TranslationResult) -> str | None:
    if isinstance(answer, Exception):
        return f"{type(answer).__name__}: {answer}"
    return None if isinstance(answer, str) else "no answer"
