"""Resolution of a table's columns by name against each file's header."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.cleaning import BYTE_ORDER_MARK, decode
from searchlake.functions.csv_text import line_fields
from searchlake.ingest.delimiters import SAMPLE_LINES, detect_delimiters
from searchlake.ingest.exports import repair_lines
from searchlake.sources.line_files import read_first_lines
from searchlake.workspace import materialize


def read_file_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return (file_name, delimiter, header) for a CSV file or a folder's CSV files, reading only the start of each."""
    sample = read_first_lines(
        spark, path, SAMPLE_LINES, csv_only=True
    ).withColumnRenamed("byte_offset", "line_no")
    headers = sample.filter(F.col("line_no") == 0).select(
        "file_name", decode(F.col("raw_bytes")).alias("header")
    )
    return materialize(
        detect_delimiters(repair_lines(sample))
        .join(headers, "file_name")
        .drop("field_count")
    )


def header_names() -> Column:
    """Return the normalized column names in `header`: lowercase, without byte-order marks, and empty if null."""

    def normalize(name: Column) -> Column:
        return F.coalesce(F.lower(F.replace(name, F.lit(BYTE_ORDER_MARK))), F.lit(""))

    return F.transform(line_fields(F.col("header"), F.col("delimiter")), normalize)


def with_layout(headers: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace `header` with a `layout` struct that maps the lowercase `names` to field positions.

    `width` is the header's field count, and `places` holds the index of each name, or null if it is missing.
    A duplicate name maps to its next occurrence in the header. The layout is null if the header has malformed quoting
    or contains none of the names.
    """
    header_fields = F.col("names")
    seen = Counter()
    positions = []

    def find_positions(name: str) -> Column:
        return F.array_compact(
            F.transform(
                header_fields, lambda field, index: F.when(field == name, index)
            )
        )

    for name in names:
        positions.append(F.get(find_positions(name), seen[name]))
        seen[name] += 1
    resolved = headers.withColumn("names", header_names()).withColumn(
        "places", F.array(*positions).cast("array<int>")
    )
    layout = F.when(
        F.array_max("places").isNotNull(),
        F.struct(F.size(header_fields).alias("width"), "places"),
    )
    return resolved.withColumn("layout", layout).drop("header", "names", "places")
