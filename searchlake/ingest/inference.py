"""Schema inference for CSV datasets, from a sample or a full scan.

Spark's built-in inference produces `int` and `date` columns and keeps integer columns with nulls as integers. Here a
column is bigint, double, boolean or string, and a null widens bigint to double and boolean to string.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from searchlake.functions.cleaning import BYTE_ORDER_MARK
from searchlake.functions.csv_text import field_value, split_line
from searchlake.functions.values import is_boolean, is_integer, is_number
from searchlake.ingest.uploads import data_lines, first_file_lines
from searchlake.operators.ordered import top_per_group
from searchlake.workspace import materialize

SAMPLE_ROWS = 100
COUNT_COLUMNS = [
    "null_count",
    "value_count",
    "integer_count",
    "number_count",
    "boolean_count",
]


def profile_sampled_types(
    lines: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the `type_profile` of the first `sample_rows` data lines of each dataset's first file."""
    sample = materialize(
        top_per_group(
            first_file_lines(lines), ["dataset"], ["line_no"], sample_rows + 1
        )
    )
    return type_profile(
        sample.filter(F.col("position") == 1), sample.filter(F.col("position") > 1)
    )


def profile_full_types(lines: DataFrame) -> DataFrame:
    """Return the `type_profile` of all data lines in each dataset, using the header of its first file."""
    headers = top_per_group(first_file_lines(lines), ["dataset"], ["line_no"], 1)
    return type_profile(headers, data_lines(lines))


def type_profile(
    headers: DataFrame, rows: DataFrame, delimiter: str = ","
) -> DataFrame:
    """Infer each header column's type and return (dataset, position, column_name, column_type) plus COUNT_COLUMNS.

    Both inputs have (dataset, line_text). Rows with malformed quoting or a field count that differs from the header's
    are ignored.
    """
    value = F.col("value")
    # Include the width in the grouping key to avoid joining every row to its header.
    column_key = ["dataset", "width", "index"]
    cells = _explode_fields(rows, delimiter)
    counts = cells.groupBy(*column_key).agg(
        F.count_if(value.isNull()).alias("null_count"),
        F.count(value).alias("value_count"),
        F.count_if(is_integer(value)).alias("integer_count"),
        F.count_if(is_number(value)).alias("number_count"),
        F.count_if(is_boolean(value)).alias("boolean_count"),
        F.count_if(is_integer(value) & value.try_cast("bigint").isNull()).alias(
            "too_wide_count"
        ),
    )
    profile = (
        _explode_fields(headers, delimiter).join(counts, column_key, "left").fillna(0)
    )
    position = (F.col("index") + 1).alias("position")
    return profile.select(
        "dataset",
        position,
        value.alias("column_name"),
        _infer_column_type().alias("column_type"),
        *COUNT_COLUMNS,
    )


def table_schema(
    profile: DataFrame, overrides: Mapping[str, str] | None = None
) -> StructType:
    """Build a schema from one dataset's `type_profile`. `overrides` maps column names to replacement types.

    A null or duplicate (case-insensitive) column name is replaced with one that includes the column's position.
    """
    name_without_bom = F.nullif(
        F.ltrim("column_name", F.lit(BYTE_ORDER_MARK)), F.lit("")
    )
    columns = sorted(
        profile.select("position", name_without_bom, "column_type").collect()
    )
    overrides = {
        name.lower(): type_name for name, type_name in (overrides or {}).items()
    }
    header_names = {name.lower() for _, name, _ in columns if name is not None}
    if unknown := overrides.keys() - header_names:
        raise ValueError(f"the header has no column {', '.join(sorted(unknown))}")
    fields: dict[str, StructField] = {}
    for position, name, type_name in columns:
        if name is None or name.lower() in fields:
            name = f"{name or 'column'}_{position}"
            while name.lower() in header_names:
                name += "_"
        fields[name.lower()] = StructField(
            name, DataType.fromDDL(overrides.get(name.lower(), type_name))
        )
    return StructType(list(fields.values()))


def _explode_fields(lines: DataFrame, delimiter: str) -> DataFrame:
    rows = lines.withColumn(
        "fields", split_line(F.col("line_text"), delimiter)
    ).withColumn("width", F.size("fields"))
    # With a non-outer explode, Spark would infer a filter that splits every line two more times.
    cells = rows.select(
        "dataset", "width", F.posexplode_outer("fields").alias("index", "field")
    ).dropna(subset="index")
    return cells.withColumn("value", field_value(F.col("field")))


def _infer_column_type() -> Column:
    value_count = F.col("value_count")
    all_integers = F.col("integer_count") == value_count
    no_nulls = F.col("null_count") == 0
    return (
        F.when(
            (value_count == 0) | (all_integers & (F.col("too_wide_count") > 0)),
            "string",
        )
        .when(all_integers & no_nulls, "bigint")
        .when(F.col("number_count") == value_count, "double")
        .when((F.col("boolean_count") == value_count) & no_nulls, "boolean")
        .otherwise("string")
    )
