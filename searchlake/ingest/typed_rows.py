"""Parsing and validation of CSV lines against a schema, matching fields by position or by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from searchlake.functions.csv_text import field_value, split_line
from searchlake.functions.values import convert


def as_schema(schema: StructType | str) -> StructType:
    """Convert a StructType or DDL string to a schema with every column nullable."""
    return (
        DataType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def validate_lines(
    lines: DataFrame,
    schema: StructType | str,
    delimiter: Column | str = ",",
    by_name: bool = False,
) -> DataFrame:
    """Parse each `line_text` into a typed `row` and add a rejection `reason`, which is null for valid lines.

    Fields are matched by position, or `by_name` using the line's `layout`; see `with_layout`. The reason is the first
    failed check: `header` (no layout), `encoding` (not UTF-8), `quote` (malformed quoting), `field_count` or `cast`.
    For `cast`, `column_name` is the first column whose value fails to convert.
    """
    schema = as_schema(schema)
    line = F.col("line_text")
    fields = F.col("_fields")
    expected_width = F.col("layout.width") if by_name else F.lit(len(schema))
    text_exprs = {}
    value_exprs = {}
    cast_failures = [F.lit(None).cast("string")]
    for index, column in enumerate(schema):
        position = F.get("layout.places", index) if by_name else index
        text_exprs[f"_text_{index}"] = field_value(F.get(fields, position))
        text, value_col = F.col(f"_text_{index}"), f"_value_{index}"
        value_exprs[value_col] = convert(text, column.dataType)
        if not isinstance(column.dataType, StringType):
            cast_failures.append(
                F.when(F.col(value_col).isNull() & text.isNotNull(), column.name)
            )
    parse_error = (
        F.when(expected_width.isNull(), "header")
        .when(~F.is_valid_utf8(line), "encoding")
        .when(fields.isNull(), "quote")
        .when(F.size(fields) != expected_width, "field_count")
    )
    failed_column = F.when(F.col("reason").isNull(), F.coalesce(*cast_failures))
    row = F.struct(
        *[
            F.col(value_col).alias(column.name)
            for value_col, column in zip(value_exprs, schema)
        ]
    )
    reason = F.when(F.col("column_name").isNotNull(), "cast").otherwise(F.col("reason"))
    return (
        lines.withColumn("_fields", split_line(line, delimiter))
        # Each conversion references its text many times; inlining it makes the generated code too large to compile.
        .withColumns(text_exprs)
        .withColumns({**value_exprs, "reason": parse_error})
        .withColumn("column_name", failed_column)
        # A one-element explode stops predicate pushdown from copying the expressions above into a filter on `reason`.
        .withColumn("reason", F.explode(F.array(reason)))
        .select(*lines.columns, "reason", "column_name", row.alias("row"))
    )


def get_valid_rows(validated: DataFrame, *lineage_cols: str) -> DataFrame:
    """Return the typed rows of the valid lines, preceded by any `lineage_cols`."""
    return validated.filter(F.col("reason").isNull()).select(*lineage_cols, "row.*")


def get_rejected_lines(validated: DataFrame, *lineage_cols: str) -> DataFrame:
    """Return the `lineage_cols`, rejection reason, failed column and original text of the invalid lines."""
    return validated.filter(F.col("reason").isNotNull()).select(
        *lineage_cols, "reason", "column_name", "line_text"
    )
