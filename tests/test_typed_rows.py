"""Tests for splitting lines into fields and casting their types. The padded lines are synthetic test data."""

from itertools import product

from pyspark.sql import functions as F

from searchlake.functions.csv_text import PADDING, split_line
from searchlake.ingest.typed_rows import validate_lines
from searchlake.sources.tables import RECORD_COLUMNS, RECORD_SCHEMA
from searchlake.workspace import materialize, create_local_df
from tests.support import assert_same_rows, get_physical_plan


def test_each_field_is_extracted_once_for_casting(spark):
    layout_expr = "named_struct('width', 8, 'places', sequence(0, 7)) AS layout"
    lines = materialize(
        spark.range(1).selectExpr("'a,b,c,d,NULL,f, 1e1 ,2' AS line_text", layout_expr)
    )
    validated_df = validate_lines(lines, RECORD_SCHEMA, by_name=True)
    assert get_physical_plan(validated_df).count(" IN (NULL,)") == len(RECORD_COLUMNS)
    assert_same_rows(
        validated_df.select("reason", "row.*"),
        [(None, "a", "b", "c", "d", None, "f", 10, 2)],
    )


def test_split_line_trims_padding_from_every_field(spark):
    rows = [
        ("".join(chars), delimiter)
        for chars in product("a," + PADDING, repeat=4)
        for delimiter in ",\t "
    ]
    lines = create_local_df(spark, rows, "line string, delimiter string")
    expected = [
        (line, delimiter, [field.strip(PADDING) for field in line.split(delimiter)])
        for line, delimiter in rows
    ]
    assert_same_rows(
        lines.select("*", split_line(F.col("line"), F.col("delimiter"))), expected
    )
