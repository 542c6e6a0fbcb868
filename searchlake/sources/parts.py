"""Size-bounded CSV parts, each starting with its source file's header.

    <folder>/parts/<file_name>/part-00001.csv, part-00002.csv, ...
    <folder>/manifest    Parquet, one row per part

Spark's writers can limit rows per file but not bytes, so split points are planned first, from line sizes alone. A
prefix sum gives each line's byte offset, and lines are binned by midpoint into cells: fixed-width byte ranges slightly
smaller than a part. Each cell becomes a part. Only its first and last lines can overflow it, in which case they are
split into separate parts. A single shuffle sends each part's lines to one task, which may write many parts. The output
is deterministic.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlake.functions.aggregates import total
from searchlake.functions.values import integer_divide
from searchlake.operators.joins import lookup_join
from searchlake.operators.ordered import with_running_totals
from searchlake.sources.line_files import read_lines
from searchlake.sources.storage import (
    list_files,
    resolve_filesystem,
    qualify_path,
    read_json_file,
    remove_own_folder,
    write_note,
)
from searchlake.workspace import materialize

DEFAULT_PART_BYTES = 250 << 20
HEADER_NO = 0
COMPLETION_MARKER = "parts/_complete.json"
# Reserve 1/SLACK of each part for lines that cross a cell boundary.
SLACK = 32
TASK_BYTES = 256 << 20
PART_KEY = ["file_name", "part_no"]
# `header` is populated only for the first part of each file.
MANIFEST_SCHEMA = (
    "file_name string, part_no bigint, delimiter string, header string, header_bytes bigint, first_record_no bigint, "
    "record_count bigint, part_bytes bigint"
)


def validate_part_size(part_bytes: int) -> int:
    if (
        isinstance(part_bytes, bool)
        or not isinstance(part_bytes, int)
        or part_bytes <= 0
    ):
        raise ValueError(
            f"the part size must be a positive number of bytes, not {part_bytes!r}"
        )
    return part_bytes


def line_size(line: Column) -> Column:
    """Return a line's size in bytes, including the trailing LF."""
    return F.octet_length(line).cast("bigint") + 1


def write_parts(
    lines: DataFrame, folder: str, part_bytes: int = DEFAULT_PART_BYTES
) -> DataFrame:
    """Overwrite the parts in `folder` and return their manifest. Only a single-line part may exceed `part_bytes`.

    `lines` has the columns (file_name, record_no, delimiter, line_text, size), where size is the `line_size`. Each
    file's header is record 0, and its records are numbered consecutively. Pass a materialized table: planning reads
    only the sizes, and the final write reads only the text.
    """
    spark = lines.sparkSession
    folder = qualify_path(spark, folder)
    is_header = F.col("record_no") == HEADER_NO
    headers = lines.filter(is_header).select(
        "file_name", "delimiter", "line_text", F.col("size").alias("header_bytes")
    )
    headers = materialize(headers)
    records = lines.filter(~is_header)
    plan = materialize(_plan_parts(lines, headers, validate_part_size(part_bytes)))
    part_count, record_count, byte_count = plan.agg(
        F.count("*"), total("record_count"), total("bytes")
    ).first()
    task_count = max(
        spark.sparkContext.defaultParallelism,
        min(part_count, math.ceil(byte_count / TASK_BYTES)),
    )

    parts = lookup_join(plan, headers, ["file_name"])
    part_lines = _with_part_no(
        records, plan, bucket_records=record_count // max(part_count, 1) + 1
    )
    part_lines = part_lines.unionByName(
        parts.select(*PART_KEY, F.lit(HEADER_NO).alias("record_no"), "line_text")
    )
    staging_key = F.concat_ws("-", F.sha1("file_name"), "part_no").alias("draft")
    repartitioned_df = part_lines.repartitionById(
        task_count,
        F.pmod(F.hash("file_name") + F.col("part_no"), task_count).cast("int"),
    )
    sorted_df = repartitioned_df.select(
        staging_key, "record_no", "line_text"
    ).sortWithinPartitions("draft", "record_no")
    writer = sorted_df.drop("record_no").write.partitionBy("draft").mode("overwrite")
    writer = writer.options(maxRecordsPerFile=0, partitionOverwriteMode="static")
    writer.text(f"{folder}/parts", compression="none", lineSep="\n")

    header = F.when(F.col("part_no") == 1, F.col("line_text"))
    manifest = parts.withColumns(
        {"header": header, "part_bytes": F.col("header_bytes") + F.col("bytes")}
    )
    manifest = manifest.select(
        staging_key, *[column.split()[0] for column in MANIFEST_SCHEMA.split(",")]
    )
    renamed_parts = manifest.repartition(task_count, "draft").mapInArrow(
        partial(_rename_part_files, f"{folder}/parts"), MANIFEST_SCHEMA
    )
    renamed_parts.write.mode("overwrite").parquet(f"{folder}/manifest")
    write_note(f"{folder}/{COMPLETION_MARKER}", True)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, one row per part. Raise if the write was incomplete, to avoid silently missing records."""
    if not read_json_file(f"{qualify_path(spark, folder)}/{COMPLETION_MARKER}"):
        raise FileNotFoundError(f"{folder} holds no complete set of parts")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_part_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return (file_name, part_no, byte_offset, delimiter, line_text) for every data line of the parts in `folder`."""
    part_no = F.substring_index(F.substring_index("file_name", "/part-", -1), ".csv", 1)
    lines = read_lines(spark, f"{folder}/parts", recursive=True).select(
        F.substring_index("file_name", "/", 1).alias("file_name"),
        part_no.try_cast("bigint").alias("part_no"),
        "byte_offset",
        F.col("raw_bytes").cast("string").alias("line_text"),
    )
    files = (
        read_manifest(spark, folder)
        .filter(F.col("part_no") == 1)
        .select("file_name", "delimiter", "header_bytes")
    )
    # Skip the header by byte offset, since it may contain quoted line breaks.
    data_lines = lookup_join(lines, files, ["file_name"]).filter(
        F.col("byte_offset") >= F.col("header_bytes")
    )
    return data_lines.select(
        "file_name", "part_no", "byte_offset", "delimiter", "line_text"
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_part_lines`, but return each line's `record_no` in its source file instead of the byte offset."""
    lines = read_part_lines(spark, folder).join(
        read_manifest(spark, folder).select(*PART_KEY, "first_record_no"), PART_KEY
    )
    record_no = (
        F.col("first_record_no")
        + F.row_number().over(Window.partitionBy(*PART_KEY).orderBy("byte_offset"))
        - 1
    )
    return lines.select(
        *PART_KEY, record_no.alias("record_no"), "delimiter", "line_text"
    )


def _plan_parts(lines: DataFrame, headers: DataFrame, part_bytes: int) -> DataFrame:
    """Return (file_name, first_record_no, record_count, bytes, part_no) for each part, excluding its header."""
    record_no = F.col("record_no")
    capacity = F.col("room")
    capacities = headers.select(
        "file_name",
        F.greatest(part_bytes - F.col("header_bytes"), F.lit(1)).alias("room"),
    )
    # Count the header as zero bytes, so that a file with no records still gets a first cell.
    size = F.when(record_no == HEADER_NO, 0).otherwise(F.col("size")).alias("size")
    offsets = with_running_totals(
        lines.select("file_name", record_no, size),
        ["file_name"],
        "record_no",
        {"end": F.col("size")},
    )
    joined_df = lookup_join(
        offsets, capacities, ["file_name"], key_source=lines, spread_by=["record_no"]
    )
    midpoint = F.when(
        record_no > HEADER_NO + 1, F.col("end") - integer_divide(F.col("size") + 1, 2)
    ).otherwise(0)
    cell = integer_divide(midpoint, capacity - integer_divide(capacity, SLACK)).alias(
        "cell"
    )
    cells = joined_df.groupBy("file_name", capacity, cell).agg(
        F.max(record_no).alias("last"),
        F.count_if(record_no != HEADER_NO).alias("count"),
        F.sum("size").alias("bytes"),
        F.min_by("size", F.nullif(record_no, F.lit(HEADER_NO))).alias("first_bytes"),
        F.max_by("size", record_no).alias("last_bytes"),
    )
    cells = materialize(_split_oversized_cells(cells))
    split_first = F.col("first_apart")
    split_last = F.col("last_apart")
    count = F.col("count")
    numbered_cells = with_running_totals(
        cells, ["file_name"], "cell", {"parts": 1 + split_first + split_last}
    )

    def build_part_struct(*values: Column) -> Column:
        names = ["first_record_no", "record_count", "bytes", "part_no"]
        return F.struct(
            *[value.cast("bigint").alias(name) for value, name in zip(values, names)]
        )

    first_record_no = F.col("last") - split_last - count + 1
    part_no = F.col("parts") - split_last
    parts = F.array(
        F.when(
            split_first == 1,
            build_part_struct(
                first_record_no - 1, F.lit(1), F.col("first_bytes"), part_no - 1
            ),
        ),
        build_part_struct(first_record_no, count, F.col("bytes"), part_no),
        F.when(
            split_last == 1,
            build_part_struct(
                F.col("last"), F.lit(1), F.col("last_bytes"), part_no + 1
            ),
        ),
    )
    return numbered_cells.select("file_name", F.inline(F.array_compact(parts)))


def _split_oversized_cells(cells: DataFrame) -> DataFrame:
    """Split off the last line of each oversized cell or, if that is not enough, the first line or both."""
    for boundary, removable_bytes in (
        ("first", F.col("last_bytes")),
        ("last", F.lit(0)),
    ):
        should_split = (F.col("bytes") - removable_bytes > F.col("room")) & (
            F.col("count") > 1
        )
        cells = cells.withColumns(
            {
                f"{boundary}_apart": should_split.cast("int"),
                "count": F.col("count") - should_split.cast("int"),
                "bytes": F.col("bytes")
                - F.when(should_split, F.col(f"{boundary}_bytes")).otherwise(0),
            }
        )
    return cells


def _with_part_no(
    records: DataFrame, plan: DataFrame, bucket_records: int
) -> DataFrame:
    """Add `part_no` with a bucketed equi-join. Buckets are roughly part-sized, so each part spans about two."""
    first = F.col("first_record_no")
    last = F.col("first_record_no") + F.col("record_count") - 1
    buckets = F.sequence(
        integer_divide(first, bucket_records), integer_divide(last, bucket_records)
    )
    ranges = plan.drop("bytes").withColumn("bucket", F.explode(buckets))
    bucketed_df = records.withColumn(
        "bucket", integer_divide(F.col("record_no"), bucket_records)
    )
    matched_df = bucketed_df.join(ranges, ["file_name", "bucket"]).filter(
        F.col("record_no").between(first, last)
    )
    return matched_df.select(*PART_KEY, "record_no", "line_text")


def _rename_part_files(
    parts_folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move staged part files to their final paths. Runs on executors because object stores rename by copying."""
    filesystem, root = resolve_filesystem(parts_folder)
    for batch in batches:
        for part in batch.to_pylist():
            staging_folder, target_folder = (
                f"draft={part['draft']}",
                f"{root}/{part['file_name']}",
            )
            target_path = f"{target_folder}/part-{part['part_no']:05d}.csv"
            filesystem.create_dir(target_folder)
            try:
                [staged_file] = [
                    file
                    for file in list_files(f"{parts_folder}/{staging_folder}")
                    if file.name.startswith("part-")
                ]
                filesystem.move(
                    f"{root}/{staging_folder}/{staged_file.name}", target_path
                )
            except (OSError, ValueError):
                # Another task attempt may have moved the file already.
                if not filesystem.get_file_info(target_path).is_file:
                    raise
            remove_own_folder(f"{parts_folder}/{staging_folder}")
        yield batch.drop_columns("draft")
