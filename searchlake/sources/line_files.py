"""A batch and streaming data source for raw file lines: (file_name, byte_offset, raw_bytes).

Spark's text source skips files whose names start with `_`, strips the byte-order mark and doesn't expose line
offsets. This source preserves every file and every byte. Large files are split into byte ranges that tasks read in
parallel; a line belongs to the range containing its first byte. Tasks only fetch bytes, and the JVM does the rest.
"""

import io
import threading
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.streaming import DataStreamReader

from searchlake.sources.storage import (
    StoredFile,
    require_existing_path,
    is_folder,
    list_files,
    resolve_filesystem,
    read_json_file,
    write_note,
)

FORMAT = "searchlake_lines"
BLOCK_BYTES = 4 << 20
MIN_TASK_BYTES = 1 << 20
MAX_TASK_BYTES = 128 << 20
# Estimated cost of opening a file, in bytes read, used when packing small files into tasks.
OPEN_COST_BYTES = 64 << 10

_registration_lock = threading.Lock()


def read_lines(
    spark: SparkSession, path: str, csv_only: bool = False, recursive: bool = False
) -> DataFrame:
    """Read a file or a folder's files as one row per line, without the trailing LF. Headers have `byte_offset` 0.

    With `csv_only`, only a folder's *.csv files (case-insensitive) are read.
    """
    return _load(spark, spark.read, path, csv_only=csv_only, recursive=recursive)


def read_first_lines(
    spark: SparkSession, path: str, num_lines: int, csv_only: bool = False
) -> DataFrame:
    """Like `read_lines`, but read only the first `num_lines` lines of each file."""
    return _load(spark, spark.read, path, first_lines=num_lines, csv_only=csv_only)


def read_blocks(
    spark: SparkSession,
    path: str,
    block_bytes: int = BLOCK_BYTES,
    csv_only: bool = False,
) -> DataFrame:
    """Like `read_lines`, but each row holds about `block_bytes` of complete, LF-terminated lines."""
    return _load(spark, spark.read, path, block_bytes=block_bytes, csv_only=csv_only)


def fetch_blocks(block_refs: DataFrame, path: str) -> DataFrame:
    """Add `raw_bytes` to rows that identify a `read_blocks` block by file_name, byte_offset and byte_count.

    Tasks seek directly to each block, so unlike a join this doesn't shuffle text or read any other blocks.
    """
    spark = block_refs.sparkSession
    uri = require_existing_path(spark, path)
    folder = uri if is_folder(uri) else uri.rsplit("/", 1)[0]

    def fetch_raw_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, block in enumerate(batch.to_pylist()):
                with _open(f"{folder}/{block['file_name']}") as stream:
                    stream.seek(block["byte_offset"])
                    content = pa.array(
                        [_read_whole_lines(stream, block["byte_count"])], pa.binary()
                    )
                yield batch.slice(index, 1).append_column("raw_bytes", content)

    num_tasks = len(
        _plan_partitions(list_files(uri), spark.sparkContext.defaultParallelism)
    )
    schema = StructType([*block_refs.schema, StructField("raw_bytes", BinaryType())])
    return block_refs.repartition(num_tasks).mapInArrow(fetch_raw_bytes, schema)


def stream_csv_lines(
    spark: SparkSession, folder: str, journal_uri: str, files_per_batch: int
) -> DataFrame:
    """Stream the lines of *.csv files arriving in `folder`, reading each file once. Files must appear atomically.

    `journal_uri` is the fully qualified URI of a folder that records the files in each micro-batch. Keep it with the
    stream's checkpoint.
    """
    return _load(
        spark,
        spark.readStream,
        folder,
        csv_only=True,
        journal=journal_uri,
        files_per_batch=files_per_batch,
    )


def list_csv_files(uri: str) -> list[StoredFile]:
    """List the single file at `uri`, or the *.csv files (case-insensitive) directly in that folder."""
    files = list_files(uri)
    return (
        [file for file in files if file.name.lower().endswith(".csv")]
        if is_folder(uri)
        else files
    )


def _load(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    **options: object,
) -> DataFrame:
    uri = require_existing_path(spark, path)
    # Spark resolves Python data sources from the thread's active session, which may not be the reader's session.
    jvm_session_class = getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession")
    previous_session = jvm_session_class.getActiveSession()
    jvm_session_class.setActiveSession(spark._jsparkSession)
    try:
        with _registration_lock:
            if (
                not spark._jsparkSession.sessionState()
                .dataSourceManager()
                .dataSourceExists(FORMAT)
            ):
                spark.dataSource.register(LineFilesDataSource)
        return (
            reader.format(FORMAT)
            .options(tasks=spark.sparkContext.defaultParallelism, **options)
            .load(uri)
        )
    finally:
        if previous_session.isDefined():
            jvm_session_class.setActiveSession(previous_session.get())


class LineFilesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "file_name string, byte_offset bigint, raw_bytes binary"

    def reader(self, schema) -> DataSourceReader:
        return _LineBatchReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _LineStreamReader(self.options)


class _LineBatchReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.uri = options["path"]
        self.tasks = int(options["tasks"])
        self.csv_only = options.get("csv_only") == "true"
        self.recursive = options.get("recursive") == "true"
        self.first_lines = int(options.get("first_lines", 0))
        self.block_bytes = int(options.get("block_bytes", 0))

    def partitions(self) -> list[InputPartition]:
        files = (
            list_csv_files(self.uri)
            if self.csv_only
            else list_files(self.uri, self.recursive)
        )
        if self.first_lines:
            # Plan one byte range per file, regardless of its size.
            files = [file._replace(size=min(file.size, 1)) for file in files]
        return _plan_partitions(files, self.tasks)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for file, start, stop in partition.value:
            if self.first_lines:
                with _open(file.uri) as stream:
                    yield _block_to_line_batch(
                        file, 0, b"".join(islice(stream, self.first_lines))
                    )
            elif self.block_bytes:
                for offset, block in _iter_blocks(file, start, stop, self.block_bytes):
                    yield _to_record_batch(
                        file, [offset], pa.array([block], pa.binary())
                    )
            else:
                yield from _lines(file, start, stop)


class _LineStreamReader(DataSourceStreamReader):
    """Stream reader whose offset is the number of journal entries. Entries are immutable and written before their
    offset is reported to Spark, so a replayed micro-batch reads the same files."""

    def __init__(self, options: dict[str, str]):
        self.uri = options["path"]
        self.tasks = int(options["tasks"])
        self.journal = options["journal"]
        self.files_per_batch = int(options["files_per_batch"])
        self.entries = 0
        self.taken: set[str] = set()

    def initialOffset(self) -> dict:
        return {"entries": 0}

    def latestOffset(self) -> dict:
        self._read_new_entries()
        if new_files := [
            file for file in list_csv_files(self.uri) if file.name not in self.taken
        ]:
            write_note(
                f"{self.journal}/{self.entries}.json", new_files[: self.files_per_batch]
            )
            self._read_new_entries()
        return {"entries": self.entries}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return _plan_partitions(
            list(chain(*map(self._entry, range(start["entries"], end["entries"])))),
            self.tasks,
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for file, start, stop in partition.value:
            yield from _lines(file, start, stop)

    def _entry(self, index: int) -> list[StoredFile]:
        return [
            StoredFile(*file)
            for file in read_json_file(f"{self.journal}/{index}.json") or []
        ]

    def _read_new_entries(self) -> None:
        while files := self._entry(self.entries):
            self.taken.update(file.name for file in files)
            self.entries += 1


def _plan_partitions(files: list[StoredFile], num_tasks: int) -> list[InputPartition]:
    """Split large files and pack small ones into partitions of (file, start, stop) ranges of roughly equal cost."""
    total_cost = sum(file.size + OPEN_COST_BYTES for file in files)
    task_bytes = min(max(total_cost // num_tasks + 1, MIN_TASK_BYTES), MAX_TASK_BYTES)
    ranges_by_partition: dict[int, list] = {0: []}
    assigned_bytes = 0
    for file in files:
        start = 0
        while start < file.size:
            partition_id, used_bytes = divmod(assigned_bytes, task_bytes)
            stop = min(start + task_bytes - used_bytes, file.size)
            ranges_by_partition.setdefault(partition_id, []).append((file, start, stop))
            assigned_bytes = assigned_bytes + stop - start
            start = stop
        assigned_bytes += OPEN_COST_BYTES
    return [InputPartition(ranges) for ranges in ranges_by_partition.values()]


def _open(uri: str) -> io.BufferedReader:
    filesystem, path = resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), OPEN_COST_BYTES)


def _iter_blocks(
    file: StoredFile, start: int, stop: int, block_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield (offset, block) pairs covering the lines that start within a byte range."""
    with _open(file.uri) as stream:
        if start > 0:
            stream.seek(start - 1)
            stream.readline(stop - start + 1)
        while (offset := stream.tell()) < stop:
            yield offset, _read_whole_lines(stream, min(block_bytes, stop - offset))


def _read_whole_lines(stream: io.BufferedReader, num_bytes: int) -> bytes:
    """Read `num_bytes` bytes, then continue to the end of the line. Appends the file's final LF if it is missing."""
    block = stream.read(num_bytes)
    if not block:
        raise EOFError("a file has become shorter since it was listed")
    return (
        block
        if block.endswith(b"\n")
        else block + stream.readline().removesuffix(b"\n") + b"\n"
    )


def _lines(file: StoredFile, start: int, stop: int) -> Iterator[pa.RecordBatch]:
    return (
        _block_to_line_batch(file, offset, block)
        for offset, block in _iter_blocks(file, start, stop, BLOCK_BYTES)
    )


def _block_to_line_batch(file: StoredFile, offset: int, block: bytes) -> pa.RecordBatch:
    lines = pc.split_pattern(
        pa.array([block.removesuffix(b"\n")], pa.binary()), b"\n"
    ).flatten()
    line_sizes = pc.binary_length(lines).to_numpy().astype(np.int64) + 1
    return _to_record_batch(file, offset + line_sizes.cumsum() - line_sizes, lines)


def _to_record_batch(file: StoredFile, offsets, contents: pa.Array) -> pa.RecordBatch:
    file_names = pa.repeat(file.name, len(contents))
    return pa.record_batch(
        {
            "file_name": file_names,
            "byte_offset": pa.array(offsets, pa.int64()),
            "raw_bytes": contents,
        }
    )
