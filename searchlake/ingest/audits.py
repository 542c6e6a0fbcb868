"""Audits that find data a load of uploaded files would skip, misalign or duplicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchlake.ingest.typed_rows import validate_lines
from searchlake.ingest.uploads import (
    FILE_KEY,
    data_lines,
    dataset_lines,
    header_lines,
    is_csv_name,
    with_fields,
)
from searchlake.operators.joins import lookup_join
from searchlake.operators.ordered import with_running_totals
from searchlake.workspace import materialize


def audit_file_loads(
    uploads: DataFrame, dataset: str, schema: StructType | str
) -> DataFrame:
    """Return the load status, rows read, rows loaded and first error for each file in a dataset's folder."""
    reason = F.col("reason")
    error_line = F.when(reason.isNotNull(), F.col("first_line"))
    load_stats = (
        validate_lines(data_lines(dataset_lines(uploads, dataset)), schema)
        .groupBy("file_name", reason)
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line"))
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("rows_read"),
            F.sum(F.when(reason.isNull(), F.col("lines"))).alias("rows_loaded"),
            F.min(error_line).alias("first_error_line"),
            F.min_by(reason, error_line).alias("first_error"),
        )
    )
    status = (
        F.when(~is_csv_name(F.col("file_name")), "IGNORED")
        .when(F.col("rows_loaded") == F.col("rows_read"), "LOADED")
        .when(F.col("rows_loaded") == 0, "FAILED")
        .otherwise("PARTIAL")
    )
    files = uploads.filter(F.col("folder") == dataset).select("file_name").distinct()
    audited = files.join(load_stats, "file_name", "left").fillna(
        0, ["rows_read", "rows_loaded"]
    )
    return audited.select("file_name", status.alias("status"), *load_stats.columns[1:])


def compare_headers(lines: DataFrame) -> DataFrame:
    """Return each file's column count and how its header differs from that of the dataset's first file."""
    names = F.transform("fields", lambda name: F.coalesce(name, F.lit("")))
    headers = materialize(
        with_fields(header_lines(lines)).select(*FILE_KEY, names.alias("names"))
    )
    expected = headers.groupBy("dataset").agg(
        F.min_by("names", "file_name").alias("expected")
    )
    actual_lower = F.transform("names", F.lower)
    expected_lower = F.transform("expected", F.lower)
    match_status = (
        F.when(F.col("names").isNull() | F.col("expected").isNull(), "broken")
        .when(F.col("names") == F.col("expected"), "same")
        .when(actual_lower == expected_lower, "case")
        .when(F.sort_array(actual_lower) == F.sort_array(expected_lower), "reordered")
        .otherwise("different")
    )
    return lookup_join(headers, expected, ["dataset"]).select(
        *FILE_KEY,
        F.array_size("names").alias("column_count"),
        match_status.alias("verdict")
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with identical data lines within each dataset.

    For each file with data lines, return the smallest name among matching files, both with and without regard to
    line order. Files are fingerprinted by summing two independent 64-bit hashes of their lines, with and without each
    line's rank. Sums allow partial aggregation, so no file has to go through a single task and no pairwise comparison
    is needed.
    """

    def fingerprint(*columns: str) -> Column:
        hash_sums = [
            F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(28,0)"))
            for seed in (1, 2)
        ]
        return F.concat_ws(" ", F.count("*"), *hash_sums)

    ranked = with_running_totals(lines, FILE_KEY, "line_no", {"rank": F.lit(1)}).filter(
        F.col("rank") > 1
    )
    fingerprints = materialize(
        ranked.groupBy(*FILE_KEY).agg(
            F.count("*").alias("data_lines"),
            fingerprint("rank", "line_text").alias("in_order"),
            fingerprint("line_text").alias("any_order"),
        )
    )
    result = fingerprints
    for fingerprint_col, output_col in (
        ("in_order", "same_order_as"),
        ("any_order", "same_lines_as"),
    ):
        canonical_files = fingerprints.groupBy("dataset", fingerprint_col).agg(
            F.min("file_name").alias(output_col)
        )
        result = lookup_join(result, canonical_files, ["dataset", fingerprint_col])
    return result.select(*FILE_KEY, "data_lines", "same_order_as", "same_lines_as")
