"""Report audits: reconciliation, key collisions and the impact of lookup changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.functions.aggregates import total, sum_columns
from searchlake.operators.joins import null_safe_join, lookup_join
from searchlake.report.build import (
    REPORT_KEY,
    REPORT_MAXIMA,
    build_report,
    enrich_records,
    aggregate_by_report_key,
    build_report_input,
)
from searchlake.workspace import materialize


def reconcile(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Return row and search counts per `local_date` in the search log, after the country join, and in the report."""
    record_counts = records.groupBy("local_date", "country").agg(
        F.count("*").alias("rows"), *sum_columns("searchs")
    )
    name_counts = countries.groupBy("country").agg(F.count("*").alias("matches"))
    row_count = F.col("rows")
    searches = F.col("searchs")
    match_count = F.col("matches")
    report = build_report(records, countries).select(
        "local_date", F.lit(1).alias("reported"), searches.alias("maximum")
    )
    combined = lookup_join(record_counts, name_counts, ["country"], "left").unionByName(
        report, allowMissingColumns=True
    )
    return combined.groupBy("local_date").agg(
        total(row_count).alias("input_rows"),
        total(F.when(match_count.isNull(), row_count)).alias("dropped_rows"),
        total(row_count * match_count).alias("joined_rows"),
        total("reported").alias("report_rows"),
        total(searches).alias("input_searchs"),
        total(searches * match_count).alias("joined_searchs"),
        total("maximum").alias("report_searchs"),
    )


def find_collisions(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the report keys with conflicting (searchs, sessions) values, with the min and max of each metric.

    `mixed` is true when the two maxima come from different rows, so the reported pair matches no source row.
    """
    versions = (
        build_report_input(records, countries)
        .drop("country", "query_type", "language_ok")
        .distinct()
    )
    collisions = aggregate_by_report_key(
        versions,
        F.count("*").alias("versions"),
        F.min("searchs").alias("min_searchs"),
        F.max("searchs").alias("max_searchs"),
        F.min("sessions").alias("min_sessions"),
        F.max("sessions").alias("max_sessions"),
        # If any row holds both maxima, it is also the maximum in struct ordering.
        (
            ~F.max(F.struct("searchs", "sessions"))["sessions"].eqNullSafe(
                F.max("sessions")
            )
        ).alias("mixed"),
    )
    return collisions.filter(F.col("versions") > 1)


def compare_lookups(
    records: DataFrame, old_countries: DataFrame, new_countries: DataFrame
) -> DataFrame:
    """Return the report rows that a new country lookup would add, remove or change, with their old and new values.

    Both reports are computed in one pass over the search log, and only for codes whose names differ between lookups.
    """
    tagged_lookups = old_countries.select(
        "country", "country_iso", F.lit(True).alias("is_old")
    ).unionByName(
        new_countries.select("country", "country_iso", F.lit(False).alias("is_old"))
    )
    entries = tagged_lookups.groupBy("country", "country_iso").agg(
        F.bool_or("is_old").alias("old"), F.bool_or(~F.col("is_old")).alias("new")
    )
    entries = materialize(entries)
    changed_codes = entries.filter(F.col("old") != F.col("new")).select("country_iso")
    affected_entries = null_safe_join(
        entries, changed_codes, ["country_iso"], "left_semi"
    )
    rows = enrich_records(
        lookup_join(records, affected_entries, ["country"])
    ).withColumnRenamed("country", "country_name")

    sides = ("old", "new")
    max_exprs = {
        f"{side}_{name}": F.max(F.when(F.col(side), F.col(name)))
        for name in REPORT_MAXIMA
        for side in sides
    }
    presence_flags = [F.bool_or(side).alias(side) for side in sides]
    comparison = aggregate_by_report_key(
        rows, *presence_flags, *[expr.alias(name) for name, expr in max_exprs.items()]
    )
    old, new = (
        F.struct(*[F.col(f"{side}_{name}").alias(name) for name in REPORT_MAXIMA])
        for side in sides
    )
    change_type = (
        F.when(~F.col("old"), "added")
        .when(~F.col("new"), "removed")
        .when(old != new, "changed")
    )
    return comparison.select(
        *REPORT_KEY, change_type.alias("change_type"), *max_exprs
    ).dropna(subset="change_type")
