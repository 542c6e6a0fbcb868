"""Aggregate expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum the column, returning 0 instead of null."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return the `total` of each column, aliased to the column's name."""
    return [total(name).alias(name) for name in names]


def max_by_weight(value: Column, weight: Column) -> Column:
    """Return the non-null `value` with the highest integer `weight`, breaking ties by the smallest value."""
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    sort_key = F.struct(F.bitwise_not(weight).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
