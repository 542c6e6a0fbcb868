"""Clean malformed raw exports and split them into size-bounded CSV parts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.cleaning import DEFAULT_ENCODING
from searchlake.functions.csv_text import record_fields
from searchlake.ingest.encodings import (
    guess_file_encodings,
    read_records_with_detected_encoding,
)
from searchlake.ingest.exports import format_part_lines, read_records_from_files
from searchlake.sources.parts import (
    DEFAULT_PART_BYTES,
    validate_part_size,
    line_size,
    read_numbered_lines,
    write_parts,
)
from searchlake.sources.storage import (
    require_existing_path,
    qualify_path,
    check_no_overlap,
)
from searchlake.workspace import materialize, scratch_scope


def prepare_exports(
    spark: SparkSession,
    path: str,
    output: str,
    part_bytes: int = DEFAULT_PART_BYTES,
    encoding: str | None = DEFAULT_ENCODING,
) -> DataFrame:
    """Write parts to `<output>/parts/<name>` for each export at `path` (a file or folder) and return the manifest.

    NUL bytes are removed, invalid bytes become U+FFFD and line breaks inside data fields become spaces, so that every
    record is one line of UTF-8. Parts keep their source's delimiter and header. Existing output is overwritten.
    If `encoding` is None, it is detected per file; use `read_guessed_encodings` to inspect the results.
    """
    validate_part_size(part_bytes)
    source = require_existing_path(spark, path)
    output = qualify_path(spark, output)
    check_no_overlap(output, source)
    with scratch_scope():
        if encoding is None:
            guess_file_encodings(spark, source).write.parquet(
                f"{output}/encodings", mode="overwrite"
            )
            lines = format_part_lines(
                read_records_with_detected_encoding(
                    read_guessed_encodings(spark, output), source
                )
            )
        else:
            lines = format_part_lines(read_records_from_files(spark, source, encoding))
        return write_parts(
            materialize(lines.withColumn("size", line_size(F.col("line_text")))),
            output,
            part_bytes,
        )


def read_guessed_encodings(spark: SparkSession, output: str) -> DataFrame:
    """Return (file_name, size, encoding) from the last run that wrote to `output` with encoding detection."""
    return spark.read.parquet(f"{output}/encodings")


def read_prepared_records(spark: SparkSession, output: str) -> DataFrame:
    """Return (file_name, record_no, part_no, fields, record_bytes) for each data record in the parts under `output`."""
    return read_numbered_lines(spark, output).select(
        "file_name",
        "record_no",
        "part_no",
        record_fields(F.col("line_text"), F.col("delimiter")).alias("fields"),
        line_size(F.col("line_text")).alias("record_bytes"),
    )
