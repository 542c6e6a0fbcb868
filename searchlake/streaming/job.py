"""Base class and shared helpers for streaming jobs."""

import re
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from searchlake.functions.values import integer_divide
from searchlake.sources.partitioned import DEFAULT_FILE_BYTES, PartitionedTable
from searchlake.sources.storage import make_folder, qualify_path
from searchlake.sources.tables import SCHEMAS, table_path
from searchlake.workspace import scratch_scope

FILES_PER_BATCH = 1000
# Tables without a natural partition key are partitioned by batch range, so compaction can skip older batches.
BATCHES_PER_PARTITION = 1000


class StreamJob(ABC):
    """Base class for jobs that write a stream's micro-batches to tables under `folder`."""

    output_mode = "append"
    # The table that batches append to, if the job has one.
    table: PartitionedTable | None = None

    def __init__(self, stream: DataFrame, folder: str):
        self.stream = stream
        self.spark = stream.sparkSession
        self.folder = qualify_path(self.spark, folder)

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since a restart can replay a partially written batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the streaming query with a processing-time trigger at the given interval."""
        return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def compact(self, file_bytes: int = DEFAULT_FILE_BYTES) -> None:
        """Compact the small files written by batches into files of about `file_bytes`. Stop the stream first."""
        if self.table is not None:
            self.table.compact(file_bytes)

    def _writer(self) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.store(batch_df, batch_id)

        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint")

    def _read_folder(self, name: str, schema: str) -> DataFrame:
        make_folder(f"{self.folder}/{name}")
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")


def batch_partition() -> Column:
    """Derive a row's partition value from its `batch` column."""
    return integer_divide(F.col("batch"), BATCHES_PER_PARTITION).cast("string")


def stream_files(
    spark: SparkSession, path: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the Parquet files at `path` as a stream, using the declared schema of the input table `name`."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read an input table as a stream. Uses a glob pattern because the file source rejects single-file paths."""
    return stream_files(
        spark,
        re.sub(r"(.)\Z", r"[\1]", table_path(folder, name)),
        name,
        files_per_batch,
    )
