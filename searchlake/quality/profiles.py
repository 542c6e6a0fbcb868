"""Profile the columns of any table in a single scan.

Columns are unpivoted into (column, value) rows and partially aggregated before the shuffle, so a frequent value
shuffles only one row per task, and all columns share one exact distinct-count aggregation.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from searchlake.functions.aggregates import max_by_weight, total

TABLE_STATS_SCHEMA = (
    "dataset string, position int, column_type string, loaded_rows bigint, null_count bigint, distinct_count bigint, "
    "min_value double, max_value double"
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the null count, distinct count, min, max, max length and mode of each string or integer column.

    Integers are compared numerically and returned as strings. Ties for the mode resolve to the smallest value.
    """
    column_structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            _column_if_type(field, IntegralType).cast("bigint").alias("number"),
            _column_if_type(field, StringType).cast("string").alias("text"),
        )
        for field in df.schema
    ]
    row_count = F.col("rows")
    display_value = F.coalesce("text", F.col("number").cast("string"))
    sortable_value = F.when(
        display_value.isNotNull(), F.struct("number", display_value.alias("shown"))
    )
    grouped = _value_counts(df, column_structs).groupBy("column_name")
    return grouped.agg(
        total(F.when(display_value.isNull(), row_count)).alias("null_count"),
        F.count(display_value).alias("distinct_count"),
        F.min(sortable_value)["shown"].alias("min_value"),
        F.max(sortable_value)["shown"].alias("max_value"),
        F.max(F.length(display_value)).alias("max_length"),
        max_by_weight(sortable_value, row_count)["shown"].alias("top_value"),
        F.max(F.when(display_value.isNotNull(), row_count).otherwise(0)).alias(
            "top_count"
        ),
    )


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the type, row count, null count, distinct count and numeric range of each column in `tables`.

    `tables` maps dataset names to DataFrames.
    """
    profiles = [_profile_table(dataset, df) for dataset, df in tables.items()]
    return (
        reduce(DataFrame.union, profiles)
        if profiles
        else spark.createDataFrame([], TABLE_STATS_SCHEMA)
    )


def _profile_table(dataset: str, df: DataFrame) -> DataFrame:
    # Doubles lose precision on large integers and strings treat 0.0 and -0.0 as distinct, so use both representations.
    exact_types = (
        StringType,
        IntegralType,
        DecimalType,
        BooleanType,
        DateType,
        TimestampNTZType,
    )
    column_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
            _column_if_type(field, NumericType).cast("double").alias("number"),
            _column_if_type(field, exact_types).cast("string").alias("text"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    is_null = F.col("number").isNull() & F.col("text").isNull()
    grouped = _value_counts(df, column_structs).groupBy(
        F.lit(dataset).alias("dataset"), "position", "column_type"
    )
    return grouped.agg(
        total("rows").alias("loaded_rows"),
        total(F.when(is_null, F.col("rows"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def _column_if_type(field: StructField, types: type | tuple[type, ...]) -> Column:
    return (
        F.col("`{}`".format(field.name.replace("`", "``")))
        if isinstance(field.dataType, types)
        else F.lit(None)
    )


def _value_counts(df: DataFrame, column_structs: list[Column]) -> DataFrame:
    """Count rows per (column, value). Null placeholders with a count of 0 preserve the columns of an empty table."""
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    ]
    placeholders = (
        df.sparkSession.range(1, numPartitions=1)
        .select(*null_cols)
        .select(F.inline(F.array(*column_structs)))
    )
    counts = (
        df.select(F.inline(F.array(*column_structs)))
        .groupBy(*placeholders.columns)
        .agg(F.count("*").alias("rows"))
    )
    return counts.union(placeholders.withColumn("rows", F.lit(0)))
