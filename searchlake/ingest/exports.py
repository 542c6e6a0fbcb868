"""Cleaning, parsing and profiling of raw CSV exports, from files or a table of (file_name, line_no, raw_bytes)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchlake.functions.aggregates import total
from searchlake.functions.cleaning import (
    DEFAULT_ENCODING,
    decode,
    flatten,
    has_invalid_bytes,
    nul_count,
    strip_nul,
)
from searchlake.functions.csv_text import QUOTE, csv_line, is_clean_line, record_fields
from searchlake.ingest.delimiters import SAMPLE_LINES, detect_delimiters
from searchlake.ingest.quoted_scan import scan_records
from searchlake.ingest.typed_rows import validate_lines, get_rejected_lines
from searchlake.operators.ordered import first_rows_per_group
from searchlake.operators.packing import pack_records
from searchlake.sources.catalog import input_files
from searchlake.sources.line_files import (
    BLOCK_BYTES,
    fetch_blocks,
    read_blocks,
    read_first_lines,
)
from searchlake.sources.parts import HEADER_NO, validate_part_size
from searchlake.sources.storage import qualify_path, check_no_overlap
from searchlake.workspace import materialize, run_concurrently

BLOCK_LINES = 4096


def write_without_nul(lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite `folder` with a NUL-free copy of each file, and return (file_name, line_no, clean_bytes, nul_count).

    Each copy is written to the partition directory `file_name=<name>`. A large file is split across many tasks;
    reading its part files in numeric order gives the original line order.
    """
    folder = qualify_path(lines.sparkSession, folder)
    check_no_overlap(folder, *input_files(lines))
    raw = F.col("raw_bytes")
    cleaned = lines.select(
        "file_name",
        "line_no",
        strip_nul(raw).alias("clean_bytes"),
        nul_count(raw).alias("nul_count"),
    )
    sorted_lines = cleaned.repartitionByRange(
        "file_name", "line_no"
    ).sortWithinPartitions("file_name", "line_no")
    writer = sorted_lines.select(
        "file_name", F.col("clean_bytes").cast("string")
    ).write.partitionBy("file_name")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").text(
        folder, lineSep="\n"
    )
    return cleaned


def repair_lines(lines: DataFrame, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Decode lines into (file_name, line_no, line_text, repaired), flagging those whose invalid bytes were replaced."""
    repaired = has_invalid_bytes(strip_nul(F.col("raw_bytes")), encoding)
    return lines.select(
        "file_name",
        "line_no",
        _decode_raw_bytes(encoding).alias("line_text"),
        repaired.alias("repaired"),
    )


def detect_delimiters_from_lines(
    lines: DataFrame, encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Return (file_name, delimiter, field_count) for each file in a table of lines."""
    first_lines = first_rows_per_group(
        lines, ["file_name"], "line_no", SAMPLE_LINES, BLOCK_LINES
    )
    return detect_delimiters(repair_lines(first_lines, encoding))


def detect_delimiters_from_files(
    spark: SparkSession, path: str, encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Return (file_name, delimiter, field_count) for a file or a folder's files, reading only the start of each."""
    first_lines = read_first_lines(spark, path, SAMPLE_LINES).withColumnRenamed(
        "byte_offset", "line_no"
    )
    return detect_delimiters(repair_lines(first_lines, encoding))


def group_lines_into_blocks(
    lines: DataFrame, encoding: str = DEFAULT_ENCODING, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Concatenate adjacent lines into (file_name, block, text) rows of about `block_bytes`; `line_no` may have gaps."""
    sorted_lines = lines.repartitionByRange(
        "file_name", "line_no"
    ).sortWithinPartitions("file_name", "line_no")
    texts = sorted_lines.select(
        "file_name",
        "line_no",
        F.concat(_decode_raw_bytes(encoding), F.lit("\n")).alias("text"),
    )
    return texts.mapInArrow(
        partial(_join_lines, block_bytes), "file_name string, block bigint, text string"
    )


def parse_records_from_lines(
    lines: DataFrame, encoding: str = DEFAULT_ENCODING, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Parse a table of lines into (file_name, record_no, delimiter, record, fields); each header is record 0."""
    jobs = [
        lambda: materialize(group_lines_into_blocks(lines, encoding, block_bytes)),
        lambda: materialize(detect_delimiters_from_lines(lines, encoding)),
    ]
    return _with_fields(scan_records(*run_concurrently(lines.sparkSession, jobs)))


def read_records_from_files(
    spark: SparkSession,
    path: str,
    encoding: str = DEFAULT_ENCODING,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read records like `parse_records_from_lines`, but from a file or all files directly in a folder."""
    text = _decode_raw_bytes(encoding)
    blocks = read_blocks(spark, path, block_bytes).withColumns(
        {
            "block": F.col("byte_offset"),
            "byte_count": F.octet_length("raw_bytes"),
            "text": text,
        }
    )

    def with_text(requested_blocks: DataFrame) -> DataFrame:
        return fetch_blocks(requested_blocks, path).withColumn("text", text)

    return _with_fields(
        scan_records(
            blocks.drop("raw_bytes"),
            detect_delimiters_from_files(spark, path, encoding),
            with_text,
        )
    )


def data_records(records: DataFrame) -> DataFrame:
    """Return (file_name, record_no, fields) for all non-header records."""
    return records.filter(F.col("record_no") != HEADER_NO).select(
        "file_name", "record_no", "fields"
    )


def format_part_lines(records: DataFrame) -> DataFrame:
    """Format records for clean part files as (file_name, record_no, delimiter, line_text), one line per data record."""
    record = F.col("record")
    delimiter = F.col("delimiter")
    fields = record_fields(record, delimiter)
    values = F.when(F.col("record_no") == HEADER_NO, fields).otherwise(
        F.transform(fields, flatten)
    )
    # Fast path: most records are already correctly formatted and are never split into fields.
    line = F.when(is_clean_line(record, delimiter), record).otherwise(
        csv_line(values, delimiter)
    )
    return records.select(
        "file_name", "record_no", "delimiter", line.alias("line_text")
    )


def find_rejected_records(records: DataFrame, schema: StructType | str) -> DataFrame:
    """Return the data records that a load of the prepared parts would reject, with their record number and reason."""
    lines = format_part_lines(records.filter(F.col("record_no") != HEADER_NO))
    return get_rejected_lines(
        validate_lines(lines, schema, F.col("delimiter")), "file_name", "record_no"
    )


def plan_parts_by_size(records: DataFrame, part_bytes: int) -> DataFrame:
    """Greedily pack records into parts and return (file_name, part_no, record_count, first_record_no, data_bytes).

    A record's size is the size of its values plus one byte per delimiter. The header counts toward part 1 only.
    """
    validate_part_size(part_bytes)
    record = F.col("record")
    size = F.octet_length(
        F.when(record.contains(QUOTE), F.array_join("fields", ",")).otherwise(record)
    )
    sizes = materialize(records.select("file_name", "record_no", size.alias("size")))
    headers = sizes.filter(F.col("record_no") == HEADER_NO).toDF(
        "file_name", "first_record_no", "header_size"
    )
    parts = pack_records(sizes, part_bytes).join(
        headers, ["file_name", "first_record_no"], "left"
    )
    header_count = F.col("header_size").isNotNull().cast("int")
    record_count = F.col("record_count") - header_count
    return parts.select(
        "file_name",
        "part_no",
        record_count.alias("record_count"),
        F.when(record_count > 0, F.col("first_record_no") + header_count).alias(
            "first_record_no"
        ),
        (F.col("bytes") - F.coalesce("header_size", F.lit(0))).alias("data_bytes"),
    )


def profile_corruption(lines: DataFrame) -> DataFrame:
    """Return each file's size and its counts of NUL bytes, invalid lines, multiline records and ragged records."""
    raw = F.col("raw_bytes")
    line_stats = lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length(raw) + 1).alias("byte_count"),
        F.sum(nul_count(raw)).alias("nul_bytes"),
        F.count_if(has_invalid_bytes(strip_nul(raw))).alias("invalid_lines"),
    )
    # Aggregate by field count first to avoid joining every record to its header.
    is_data = F.col("record_no") != HEADER_NO
    stats_by_width = (
        parse_records_from_lines(lines)
        .groupBy("file_name", F.size("fields"))
        .agg(
            F.bool_and(is_data).alias("ragged"),
            F.count_if(is_data).alias("records"),
            F.count_if(is_data & F.col("record").contains("\n")).alias("multiline"),
            F.max(F.when(is_data, F.array_max(F.transform("fields", F.length)))).alias(
                "longest"
            ),
        )
    )
    record_stats = stats_by_width.groupBy("file_name").agg(
        F.sum("records").alias("record_count"),
        F.sum("multiline").alias("multiline_records"),
        total(F.when(F.col("ragged"), F.col("records"))).alias("ragged_records"),
        F.max("longest").cast("bigint").alias("longest_field"),
    )
    return line_stats.join(record_stats, "file_name", "left").fillna(0)


def guess_encodings(lines: DataFrame) -> DataFrame:
    """Return each file's likely `encoding` and the line counts used to infer it.

    A file is `utf-16` if most lines are at least a quarter NUL bytes. Otherwise only non-ASCII lines are considered:
    legacy text is rarely valid UTF-8, so the file is `latin-1` if most of them are invalid, and `utf-8` if not.
    """
    raw = F.col("raw_bytes")
    clean = strip_nul(F.col("raw_bytes"))
    has_non_ascii = F.length(clean.cast("string")) < F.octet_length(clean)
    counts = lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(
            4 * nul_count(raw) >= F.greatest(F.octet_length(raw), F.lit(1))
        ).alias("wide_lines"),
        F.count_if(~has_invalid_bytes(clean) & has_non_ascii).alias("utf8_lines"),
        F.count_if(has_invalid_bytes(clean)).alias("invalid_lines"),
    )
    encoding = (
        F.when(2 * F.col("wide_lines") > F.col("line_count"), "utf-16")
        .when(F.col("invalid_lines") > F.col("utf8_lines"), "latin-1")
        .otherwise("utf-8")
    )
    return counts.withColumn("encoding", encoding)


def _decode_raw_bytes(encoding: str) -> Column:
    return decode(strip_nul(F.col("raw_bytes")), encoding)


def _join_lines(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into blocks keyed by their first line number, splitting at file, batch and size boundaries."""
    for file_names, line_numbers, texts in (batch.columns for batch in batches):
        sizes = pc.binary_length(texts).to_numpy()
        is_new_file = pc.not_equal(file_names[1:], file_names[:-1]).to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(
            np.append(
                True,
                is_new_file | (np.diff((sizes.cumsum() - sizes) // block_bytes) > 0),
            )
        )
        blocks = pa.ListArray.from_arrays(
            np.append(starts, len(texts)).astype(np.int32), texts.cast(pa.string())
        )
        columns = [
            file_names.take(starts),
            line_numbers.take(starts),
            pc.binary_join(blocks, ""),
        ]
        yield pa.record_batch(columns, ["file_name", "block", "text"])


def _with_fields(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "fields", record_fields(F.col("record"), F.col("delimiter"))
    )
