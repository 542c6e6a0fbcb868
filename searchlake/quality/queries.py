"""Data quality checks on the `search_records` and `countries` tables in `sf_dir`."""

from pyspark.sql import DataFrame, SparkSession

from searchlake.quality import log_checks
from searchlake.quality.profiles import profile_columns
from searchlake.sources.catalog import replace_table, scratch_table
from searchlake.sources.tables import RECORD_COLUMNS, read_table, read_tables


def records_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each search log column: null count, distinct count, min, max, max length and mode."""
    return profile_columns(
        read_table(spark, sf_dir, "search_records").select(*RECORD_COLUMNS)
    )


def records_validation(
    spark: SparkSession, sf_dir: str, table: str | None = None
) -> DataFrame:
    """Overwrite a findings table with the invalid search log rows and the rules each one violates."""
    findings = log_checks.find_invalid_records(
        read_table(spark, sf_dir, "search_records")
    )
    return replace_table(findings, table or scratch_table(spark, "findings"))


def unmatched_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the country names dropped by the report's join, with row and search counts and suggested corrections."""
    return log_checks.find_unmatched_countries(
        *read_tables(spark, sf_dir, "search_records", "countries")
    )


def country_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the duplicate lookup names that cause join fan-out, with the number of country codes each maps to."""
    return log_checks.find_fanout(
        *read_tables(spark, sf_dir, "search_records", "countries")
    )


def malformed_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the malformed dates excluded from time-series analyses, with their counts and suggested corrections."""
    return log_checks.suggest_dates(read_table(spark, sf_dir, "search_records"))


def late_rows_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of arrival delays per country, to help decide when a day's report is complete."""
    return log_checks.profile_delays(read_table(spark, sf_dir, "search_records"))
