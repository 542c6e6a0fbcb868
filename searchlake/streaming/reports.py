"""Reports updated incrementally from the search log stream."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from searchlake.functions.aggregates import sum_columns
from searchlake.functions.values import week_start
from searchlake.operators.ordered import top_per_group
from searchlake.report.stored import StoredReport
from searchlake.sources.partitioned import DEFAULT_FILE_BYTES, PartitionedTable
from searchlake.streaming.job import StreamJob
from searchlake.translation.lookup import get_best_translations
from searchlake.workspace import SharedResult, materialize

WINDOW_DAYS = 7
DAILY_SCHEMA = (
    "day date, section string, search_query string, searchs bigint, batch_id bigint"
)
TOP_SCHEMA = "window_start date, section string, position int, search_query string, searchs bigint"


class ReportUpdater(StreamJob):
    """Keeps the search report up to date by merging each batch into it.

    Max aggregation is order-independent and idempotent, so the stored report is the only state and replays are safe.
    The translation log is read once per run, and its best translations are reused across all batches.
    """

    def __init__(
        self,
        records: DataFrame,
        countries: DataFrame,
        translations: DataFrame,
        folder: str,
    ):
        super().__init__(records, folder)
        self.countries = countries
        self.answers = SharedResult(get_best_translations(translations))
        self.report = StoredReport(self.spark, f"{self.folder}/report")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.report.merge_records(batch_df, self.countries, known=self.answers.read())

    def read(self) -> DataFrame:
        return self.report.read()

    def catch_up(self) -> DataFrame:
        try:
            return super().catch_up()
        finally:
            self.answers.release()

    def compact(self, file_bytes: int = DEFAULT_FILE_BYTES) -> None:
        self.report.compact(file_bytes)

    def _writer(self) -> DataStreamWriter:
        self.answers.release()
        return super()._writer()


class TopQueries(StreamJob):
    """Maintains each section's top `count` queries over seven-day arrival windows that slide daily at midnight.

    Totals are stored per day, which takes a seventh of the space of storing them per window. They are partitioned by
    calendar week, and a batch re-ranks only the affected weeks. Each partition records the ID of the last batch
    merged into it, so a replayed batch is not double-counted.
    """

    def __init__(self, records: DataFrame, folder: str, count: int = 5):
        super().__init__(records.dropna(subset=["received_at", "search_query"]), folder)
        self.count = count
        self.daily = self._weekly_table("daily", DAILY_SCHEMA, "day")
        self.top = self._weekly_table("top", TOP_SCHEMA, "window_start")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["day", "section", "search_query"]
        batch_totals = batch_df.withColumn(
            "day", F.col("received_at").cast("date")
        ).groupBy(*keys)
        batch_totals = materialize(batch_totals.agg(*sum_columns("searchs")))
        weeks = self.daily.partitions_of(batch_totals)
        existing_df = self.daily.read(weeks)
        if existing_df.filter(F.col("batch_id") == batch_id).isEmpty():
            totals = (
                existing_df.drop("batch_id")
                .unionByName(batch_totals)
                .groupBy(*keys)
                .agg(F.sum("searchs").alias("searchs"))
            )
            self.daily.rewrite_partitions(
                totals.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            )
        self._rank(_with_adjacent_weeks(weeks, -1))

    def read(self) -> DataFrame:
        return self.top.read()

    def _rank(self, weeks: set[str]) -> None:
        """Recompute rankings for the windows that start in `weeks`, which can extend into the following week."""
        window_starts = F.explode(F.sequence(F.date_sub("day", WINDOW_DAYS - 1), "day"))
        windows = self.daily.read(_with_adjacent_weeks(weeks, 1)).withColumn(
            "window_start", window_starts
        )
        totals = windows.filter(self.top.partition.isin(*weeks)).groupBy(
            "window_start", "section", "search_query"
        )
        totals = totals.agg(F.sum("searchs").alias("searchs"))
        order_by = [F.desc("searchs"), "search_query"]
        self.top.replace_partitions(
            top_per_group(totals, ["window_start", "section"], order_by, self.count)
        )

    def _weekly_table(self, name: str, schema: str, date_col: str) -> PartitionedTable:
        week = week_start(F.col(date_col)).cast("string")
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, "week", week
        )


def _with_adjacent_weeks(weeks: list[str] | set[str], offset: int) -> set[str]:
    return {
        *weeks,
        *(str(date.fromisoformat(week) + timedelta(weeks=offset)) for week in weeks),
    }
