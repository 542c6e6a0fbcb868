"""Streaming ingestion of the search log: file loading, deduplication and feed monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.aggregates import sum_columns
from searchlake.functions.values import parse_strict_date
from searchlake.ingest.typed_rows import validate_lines
from searchlake.operators.bundles import bundle_columns, text_columns, unbundle_columns
from searchlake.operators.joins import max_per_group, lookup_join, split_by_keys
from searchlake.quality.log_checks import delay_days
from searchlake.sources.landing import as_data_lines
from searchlake.sources.line_files import stream_csv_lines
from searchlake.sources.partitioned import PartitionedTable
from searchlake.sources.storage import qualify_path, read_json_file, write_note
from searchlake.sources.tables import RECORD_COLUMNS, RECORD_SCHEMA, SCHEMAS
from searchlake.streaming.job import (
    BATCHES_PER_PARTITION,
    FILES_PER_BATCH,
    StreamJob,
    batch_partition,
)

LINE_SCHEMA = (
    f"file_name string, byte_offset bigint, reason string, column_name string, line_text string, {RECORD_SCHEMA}, "
    "batch bigint"
)
# Number of hash partitions for rows with neither an arrival time nor a valid date.
UNDATED_PARTITIONS = 16
FEED_SCHEMA = (
    "hour_start timestamp_ntz, row_count bigint, searchs bigint, unknown_country_rows bigint, bad_date_rows bigint, "
    "late_rows bigint"
)


class FileLoader(StreamJob):
    """Loads each search-log CSV file that lands in `input_folder` exactly once, using the same rules as `load_csv`.

    Each batch writes its valid and rejected lines in one pass. A replayed batch replaces the rows it wrote earlier.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        folder: str,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        lines = stream_csv_lines(
            spark,
            input_folder,
            f"{qualify_path(spark, folder)}/checkpoint/files",
            files_per_batch,
        )
        super().__init__(validate_lines(as_data_lines(lines), RECORD_SCHEMA), folder)
        outcome = F.concat_ws(
            "-",
            F.when(F.col("reason").isNull(), "loaded").otherwise("rejected"),
            batch_partition(),
        )
        self.table = PartitionedTable(
            spark, f"{self.folder}/lines", LINE_SCHEMA, "outcome", outcome
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_rejected = F.col("reason").isNotNull()
        reject_cols = [
            F.when(is_rejected, F.col(name)).alias(name)
            for name in ("byte_offset", "line_text")
        ]
        batch_id_col = F.lit(batch_id).cast("bigint").alias("batch")
        output_df = batch_df.select(
            "file_name", "row.*", "reason", "column_name", *reject_cols, batch_id_col
        )
        start_marker_path = f"{self.folder}/begun.json"
        if read_json_file(start_marker_path) == batch_id:
            partitions = [
                f"{outcome}-{batch_id // BATCHES_PER_PARTITION}"
                for outcome in ("loaded", "rejected")
            ]
            self.table.rewrite_partitions(
                output_df.unionByName(
                    self.table.read(partitions).filter(F.col("batch") != batch_id)
                )
            )
        else:
            write_note(start_marker_path, batch_id)
            self.table.append(output_df, gather=False)

    def read(self) -> DataFrame:
        """Return the loaded rows with their source file names."""
        return self._lines("loaded").select("file_name", *RECORD_COLUMNS)

    def rejects(self) -> DataFrame:
        """Return the rejected lines with their source location and rejection reason."""
        return self._lines("rejected").drop(*RECORD_COLUMNS, "batch")

    def catch_up(self) -> DataFrame:
        # With a Python data source, the availableNow trigger would stop after a single batch.
        query = self._writer().start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return self.read()

    def _lines(self, outcome: str) -> DataFrame:
        return self.table.read(
            name for name in self.table.partitions() if name.startswith(outcome)
        )


class StreamDeduplicator(StreamJob):
    """Appends each distinct log row once, regardless of how far apart its duplicates arrive.

    Batches are deduplicated against the target table, since a state store would need a second copy of the whole log.
    Duplicates have the same `received_at`, so only the partitions for the batch's arrival dates are read. Rows without
    `received_at` are partitioned by `local_date`. Existing rows that cannot match are filtered out before the shuffle.
    """

    def __init__(self, records: DataFrame, folder: str):
        super().__init__(records, folder)
        day = F.coalesce(
            F.col("received_at").cast("date"), parse_strict_date(F.col("local_date"))
        ).cast("string")
        day = F.coalesce(
            day,
            F.concat_ws(
                "-",
                F.lit("undated"),
                F.pmod(F.xxhash64("local_date"), UNDATED_PARTITIONS),
            ),
        )
        self.table = PartitionedTable(
            self.spark,
            f"{self.folder}/rows",
            SCHEMAS["search_records"],
            "received_day",
            day,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = batch_df.withColumn("seen", F.lit(False))
        text_cols = text_columns(batch_df)
        existing_days = self.table.partitions()
        if overlapping_days := existing_days and existing_days & set(
            self.table.partitions_of(batch_df)
        ):
            existing_df, _ = split_by_keys(
                self.table.read(overlapping_days).select(*batch_df.columns),
                batch_df,
                batch_df.columns,
            )
            flagged_df = flagged_df.unionByName(
                existing_df.withColumn("seen", F.lit(True))
            )
        new_df = max_per_group(bundle_columns(flagged_df, text_cols), ["seen"]).filter(
            ~F.col("seen")
        )
        self.table.append(unbundle_columns(new_df, text_cols).select(*batch_df.columns))

    def read(self) -> DataFrame:
        return self.table.read()


class FeedMonitor(StreamJob):
    """Counts rows, searches, unknown countries, invalid dates and late rows per arrival hour.

    The state has only one row per hour, so every batch can write the complete result.
    """

    output_mode = "complete"

    def __init__(self, records: DataFrame, countries: DataFrame, folder: str):
        known_countries = countries.select(
            "country", F.lit(True).alias("known")
        ).distinct()
        joined_df = lookup_join(
            records.dropna(subset="received_at"), known_countries, ["country"], "left"
        )
        hourly_df = joined_df.groupBy(F.window("received_at", "1 hour")).agg(
            F.count("*").alias("row_count"),
            *sum_columns("searchs"),
            F.count_if(F.col("known").isNull()).alias("unknown_country_rows"),
            F.count_if(parse_strict_date(F.col("local_date")).isNull()).alias(
                "bad_date_rows"
            ),
            F.count_if(delay_days() > 1).alias("late_rows"),
        )
        super().__init__(
            hourly_df.select(
                F.col("window.start").alias("hour_start"), *hourly_df.columns[1:]
            ),
            folder,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(f"{self.folder}/hours", mode="overwrite")

    def read(self) -> DataFrame:
        return self._read_folder("hours", FEED_SCHEMA)
