"""A partitioned Parquet table in which jobs read, replace and compact only the partitions they touch."""

import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from searchlake.operators.bundles import bundle_columns, text_columns, unbundle_columns
from searchlake.sources.catalog import input_files
from searchlake.sources.storage import (
    list_files,
    list_folders,
    qualify_path,
    read_json_file,
    check_no_overlap,
    remove_own_folder,
    write_note,
)
from searchlake.workspace import create_local_df

DEFAULT_FILE_BYTES = 128 << 20
FILE_NO = "_file_no"


class PartitionedTable:
    """A single-writer table with the given `schema`, stored under `<folder>/data/<partition_name>=<value>`.

    The `partition` expression derives each row's partition value. Values must be short, non-null, path-safe strings
    with a cardinality low enough to list on the driver.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_name: str,
        partition: Column,
    ):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.schema = schema
        self.partition_name = partition_name
        self.partition = partition
        self._data = f"{self.folder}/data"
        self._staged = f"{self.folder}/staged"
        self._swap_note = f"{self.folder}/swapping.json"

    def partitions(self) -> set[str]:
        """Return the table's partition values."""
        self._finish_swap()
        prefix = f"{self.partition_name}="
        return {
            name.removeprefix(prefix)
            for name in list_folders(self._data)
            if name.startswith(prefix)
        }

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of `df`, one per partition folder."""
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the files of the others."""
        selected = (
            self.partitions()
            if partitions is None
            else self.partitions() & set(partitions)
        )
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder_of, sorted(selected))
        )

    def replace_all(self, df: DataFrame) -> None:
        check_no_overlap(self._data, *input_files(df))
        write_note(self._swap_note, None)
        writer = self._writer(self._gathered(df))
        writer.option("partitionOverwriteMode", "static").parquet(
            self._data, mode="overwrite"
        )

    def append(self, df: DataFrame, gather: bool = True) -> None:
        """Append `df`. If `gather` is set, rebalance it first; otherwise each task writes a file per partition."""
        self._finish_swap()
        self._writer(self._gathered(df) if gather else self._placed(df)).parquet(
            self._data, mode="append"
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which must not be derived from this table."""
        self._finish_swap()
        self._overwrite_partitions(self._gathered(df))

    def rewrite_partitions(self, df: DataFrame, file_bytes: int | None = None) -> None:
        """Like `replace_partitions`, but `df` may be derived from this table. `file_bytes` is the target file size.

        Spark overwrites partitions by deleting and renaming, so a failure between the two steps would lose data.
        The new rows are therefore staged first, and an interrupted swap is completed on the next table access.
        """
        staged_df = self._stage(df)
        file_counts = file_bytes and self._files_needed(file_bytes)
        self._swap(self._arranged(staged_df, file_counts), file_counts)

    def patch_partitions(self, unchanged_df: DataFrame, changed_df: DataFrame) -> None:
        """Like `rewrite_partitions`, but `unchanged_df` retains its stored file layout and needs no shuffle."""
        staged_df = self._stage(
            unchanged_df.unionByName(
                self._gathered(changed_df).drop(self.partition_name)
            )
        )
        self._swap(self._placed(staged_df))

    def fold_partitions(
        self,
        partitions: Collection[str],
        df: DataFrame,
        keys: Sequence[str],
        aggregate: Callable[[DataFrame, list[str]], DataFrame],
        file_bytes: int,
    ) -> None:
        """Like `rewrite_partitions`, but reuse the write shuffle to aggregate rows by `keys`.

        `df` is read from `partitions`. `aggregate` receives its rows and the extra columns to group by and retain.
        Staging happens before aggregation, so recovery after a failure restores the unaggregated rows.
        """
        staged_df = self._stage(df)
        file_counts = self._files_needed(file_bytes, keys, read_from=partitions)
        repartitioned_df = self._dealt(staged_df, file_counts, keys)
        self._swap(
            aggregate(repartitioned_df, [self.partition_name, FILE_NO]), file_counts
        )

    def fragmented(self, file_bytes: int) -> set[str]:
        """Return the partitions with at least twice as many files as they need at `file_bytes` per file."""
        if file_bytes <= 0:
            raise ValueError(
                f"the file size must be a positive number of bytes, not {file_bytes!r}"
            )
        sizes = {
            value: _file_sizes(self._folder_of(value)) for value in self.partitions()
        }
        return {
            value
            for value, files in sizes.items()
            if len(files) >= 2 * max(1, math.ceil(sum(files) / file_bytes))
        }

    def larger_than(self, file_bytes: int, partitions: Iterable[str]) -> set[str]:
        """Return the subset of `partitions` whose total file size exceeds `file_bytes`."""
        return {
            value
            for value in partitions
            if sum(_file_sizes(self._folder_of(value))) > file_bytes
        }

    def compact(self, file_bytes: int = DEFAULT_FILE_BYTES) -> None:
        """Compact the small files of `fragmented` partitions, preserving all rows, including duplicates."""
        if fragmented := self.fragmented(file_bytes):
            self.rewrite_partitions(self.read(fragmented), file_bytes)

    def _folder_of(self, value: str) -> str:
        return f"{self._data}/{self.partition_name}={value}"

    def _read_staged(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._staged)

    def _files_needed(
        self, file_bytes: int, keys: Sequence[str] = (), read_from: Collection[str] = ()
    ) -> dict[str, int]:
        """Estimate the file count per partition for the staged rows, or for one row per key if `keys` is given.

        Row counting is skipped when each source partition in `read_from` fits in a single file.
        """
        if read_from and not self.larger_than(file_bytes, read_from):
            return dict.fromkeys(sorted(read_from), 1)
        output_count = (
            F.approx_count_distinct(F.xxhash64(*keys)) if keys else F.count("*")
        )
        counts = (
            self._read_staged()
            .groupBy(self.partition)
            .agg(F.count("*"), output_count)
            .collect()
        )
        files_per_row = (
            sum(_file_sizes(self._staged))
            / file_bytes
            / max(sum(rows for _, rows, _ in counts), 1)
        )
        return {value: math.ceil(count * files_per_row) for value, _, count in counts}

    def _stage(self, df: DataFrame) -> DataFrame:
        self._finish_swap()
        df.write.parquet(self._staged, mode="overwrite")
        return self._read_staged()

    def _swap(
        self, df: DataFrame, file_counts: Mapping[str, int] | None = None
    ) -> None:
        write_note(self._swap_note, {"files": file_counts})
        self._overwrite_partitions(df)
        write_note(self._swap_note, None)
        remove_own_folder(self._staged)

    def _finish_swap(self) -> None:
        if pending_swap := read_json_file(self._swap_note):
            self._overwrite_partitions(
                self._arranged(self._read_staged(), pending_swap["files"])
            )
            write_note(self._swap_note, None)

    def _overwrite_partitions(self, df: DataFrame) -> None:
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self._data, mode="overwrite"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.drop(FILE_NO).write.partitionBy(self.partition_name)
        return (
            writer.option("maxRecordsPerFile", 0) if FILE_NO in df.columns else writer
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition_name, self.partition)

    def _arranged(
        self, df: DataFrame, file_counts: Mapping[str, int] | None
    ) -> DataFrame:
        return (
            self._dealt(df, file_counts, df.columns)
            if file_counts
            else self._gathered(df)
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition, coalescing each small partition into one file and splitting large ones."""
        keyed_df = self._placed(df)
        text_cols = text_columns(df)
        return unbundle_columns(
            bundle_columns(keyed_df, text_cols).hint("rebalance", self.partition_name),
            text_cols,
        ).select(*keyed_df.columns)

    def _dealt(
        self, df: DataFrame, file_counts: Mapping[str, int], keys: Sequence[str]
    ) -> DataFrame:
        """Add FILE_NO and repartition to one task per file. Rows with the same partition and `keys` share a file."""
        keyed_df = self._placed(df)
        text_cols = text_columns(df)
        # One row per partition, so small enough to broadcast.
        ranges = zip(
            file_counts,
            file_counts.values(),
            accumulate(file_counts.values(), initial=0),
        )
        ranges = F.broadcast(
            create_local_df(
                self.spark,
                ranges,
                f"{self.partition_name} string, _files int, _first int",
            )
        )
        file_no = (F.col("_first") + F.pmod(F.hash(*keys), "_files")).alias(FILE_NO)
        numbered_df = keyed_df.join(ranges, self.partition_name).select(
            *keyed_df.columns, file_no
        )
        repartitioned_df = bundle_columns(numbered_df, text_cols).repartitionById(
            max(sum(file_counts.values()), 1), F.col(FILE_NO)
        )
        return unbundle_columns(repartitioned_df, text_cols).select(
            *numbered_df.columns
        )


def _file_sizes(folder: str) -> list[int]:
    return [file.size for file in list_files(folder) if file.name.startswith("part-")]
