"""Helpers for uploaded CSV files, stored as a table of (folder, file_name, line_no, line_text).

A dataset is a top-level folder. Its files are those matching *.csv (case-insensitive), and the line with the
lowest `line_no` in each file is its header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.functions.csv_text import line_fields
from searchlake.operators.joins import lookup_join

FILE_KEY = ["dataset", "file_name"]


def is_csv_name(file_name: Column) -> Column:
    return file_name.rlike(r"(?i)\.csv\z")


def dataset_lines(uploads: DataFrame, dataset: str | None = None) -> DataFrame:
    """Return (dataset, file_name, line_no, line_text) for the CSV files of `dataset`, or of all datasets by default."""
    folder_filter = (
        ~F.col("folder").contains("/")
        if dataset is None
        else F.col("folder") == dataset
    )
    return uploads.filter(
        folder_filter & is_csv_name(F.col("file_name"))
    ).withColumnRenamed("folder", "dataset")


def header_lines(lines: DataFrame) -> DataFrame:
    """Return the header line of each file."""
    return lookup_join(
        lines, _header_line_numbers(lines), [*FILE_KEY, "line_no"], "left_semi"
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Return all lines except each file's header."""
    return lookup_join(
        lines, _header_line_numbers(lines), [*FILE_KEY, "line_no"], "left_anti"
    )


def first_file_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of each dataset's first file by name, which defines the dataset's columns."""
    return lookup_join(
        lines,
        lines.groupBy("dataset").agg(F.min("file_name").alias("file_name")),
        FILE_KEY,
        "left_semi",
    )


def with_fields(lines: DataFrame, delimiter: Column | str = ",") -> DataFrame:
    """Replace `line_text` with `fields`: an array of its trimmed values, or null if its quoting is malformed."""
    return lines.withColumn("fields", line_fields(F.col("line_text"), delimiter)).drop(
        "line_text"
    )


def _header_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*FILE_KEY).agg(F.min("line_no").alias("line_no"))
