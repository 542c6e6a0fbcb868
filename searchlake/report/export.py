"""Export the report as CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlake.functions.cleaning import flatten
from searchlake.functions.csv_text import QUOTE, csv_field
from searchlake.operators.ordered import number_rows
from searchlake.report.build import REPORT_COLUMNS
from searchlake.sources.catalog import input_files
from searchlake.sources.parts import (
    DEFAULT_PART_BYTES,
    HEADER_NO,
    validate_part_size,
    line_size,
    read_part_lines,
    write_parts,
)
from searchlake.sources.storage import qualify_path, check_no_overlap

EXPORT_NAME = "search_report"


def export_report(
    report: DataFrame, folder: str, part_bytes: int = DEFAULT_PART_BYTES
) -> DataFrame:
    """Overwrite `<folder>/parts/search_report` with the report as CSV part files in date order, one line per row.

    Returns (local_date, line_text, part_no), with the lines read back from the part files. `local_date` keeps its
    original value from the report, since the files cannot distinguish null from an empty string.
    """
    spark = report.sparkSession
    folder = qualify_path(spark, folder)
    part_bytes = validate_part_size(part_bytes)
    check_no_overlap(folder, *input_files(report))
    string_df = report.select(
        F.col("local_date").alias("label"),
        *[
            flatten(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(name)
            for name in REPORT_COLUMNS
        ],
    )
    line = F.concat_ws(",", *[csv_field(F.col(name)) for name in REPORT_COLUMNS])
    # Using the line as a tiebreaker spreads a skewed date across tasks and makes the export deterministic.
    numbered_df = number_rows(
        _with_line(string_df, line).drop(*REPORT_COLUMNS),
        ["label", "line_text"],
        "record_no",
    )

    lines = numbered_df.drop("label").unionByName(_build_header(spark))
    write_parts(
        lines.withColumns({"file_name": F.lit(EXPORT_NAME), "delimiter": F.lit(",")}),
        folder,
        part_bytes,
    )
    return _with_dates(read_part_lines(spark, folder), numbered_df).select(
        "local_date", "line_text", "part_no"
    )


def _with_dates(exported_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Add `local_date` to exported lines, joining back to the source only where the first field is ambiguous."""
    date_field = F.substring_index("line_text", ",", 1)
    # An empty field may have been null, a space may have been a line break, and quotes may enclose a comma.
    is_ambiguous = (
        (date_field == "") | date_field.contains(" ") | date_field.startswith(QUOTE)
    )

    def number_ambiguous_lines(lines: DataFrame, *order_by: str) -> DataFrame:
        copy_no = F.row_number().over(
            Window.partitionBy("line_text").orderBy(*order_by)
        )
        return lines.filter(is_ambiguous).withColumn("copy_no", copy_no)

    labels = number_ambiguous_lines(source_df, "record_no").select(
        "line_text", "copy_no", F.col("label").alias("local_date")
    )
    matched_df = (
        number_ambiguous_lines(exported_df, "part_no", "byte_offset")
        .join(labels, ["line_text", "copy_no"])
        .drop("copy_no")
    )
    return (
        exported_df.filter(~is_ambiguous)
        .withColumn("local_date", date_field)
        .unionByName(matched_df)
    )


def _build_header(spark: SparkSession) -> DataFrame:
    header_df = spark.range(HEADER_NO, HEADER_NO + 1, numPartitions=1).toDF("record_no")
    return _with_line(header_df, F.lit(",".join(REPORT_COLUMNS)))


def _with_line(df: DataFrame, line: Column) -> DataFrame:
    return df.withColumn("line_text", line).withColumn(
        "size", line_size(F.col("line_text"))
    )
