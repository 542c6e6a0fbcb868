"""Detect search log issues that distort the report: invalid rows and dates, unmatched countries, fan-out, late data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.functions.aggregates import sum_columns
from searchlake.functions.search import device_kind, device_system, has_language_code
from searchlake.functions.values import parse_strict_date
from searchlake.operators.joins import lookup_join
from searchlake.sources.tables import RECORD_COLUMNS

YEAR_FIRST_PATTERN = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]|\z)"
YEAR_LAST_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def record_rules() -> dict[str, Column]:
    """Return the predicates a valid row must satisfy, keyed by rule name. A null result counts as a violation."""
    device = F.col("device")
    searches = F.col("searchs")
    sessions = F.col("sessions")
    return {
        "date": parse_strict_date(F.col("local_date")).isNotNull(),
        "device": (device_kind(device) != "") & (device_system(device) != ""),
        "language": has_language_code(F.col("language")),
        "query": F.trim("search_query") != "",
        "count": (searches >= 0) & (sessions >= 0),
        "sessions": searches.isNull() | sessions.isNull() | (sessions <= searches),
    }


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their violations listed in `problems` in rule order."""
    violations = [
        F.when(~rule.eqNullSafe(True), rule_name)
        for rule_name, rule in record_rules().items()
    ]
    invalid = records.filter(F.coalesce(*violations).isNotNull())
    return invalid.select(
        *RECORD_COLUMNS, F.array_compact(F.array(*violations)).alias("problems")
    )


def find_unmatched_countries(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the country names missing from the lookup, with their row and search counts.

    `suggestion` is a lookup name that differs only in case or surrounding spaces, if there is one.
    """
    normalized_name = F.lower(F.trim("country")).alias("loose_name")
    record_counts = records.groupBy("country").agg(
        F.count("*").alias("row_count"), *sum_columns("searchs")
    )
    unmatched = record_counts.join(
        countries.select("country").distinct(), "country", "left_anti"
    ).select("*", normalized_name)
    suggestions = countries.groupBy(normalized_name).agg(
        F.min("country").alias("suggestion")
    )
    return lookup_join(unmatched, suggestions, ["loose_name"], "left").drop(
        "loose_name"
    )


def find_fanout(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Return duplicate country names in the lookup, with their code counts and the extra rows from join fan-out."""
    code_counts = (
        countries.dropna(subset="country").groupBy("country", "country_iso").count()
    )
    name_counts = code_counts.groupBy("country").agg(
        F.sum("count").alias("lookup_rows"), F.count("*").alias("code_count")
    )
    record_counts = records.groupBy("country").agg(F.count("*").alias("record_rows"))
    duplicates = (
        name_counts.filter(F.col("lookup_rows") > 1)
        .join(record_counts, "country", "left")
        .fillna(0)
    )
    return duplicates.withColumn(
        "extra_rows", F.col("record_rows") * (F.col("lookup_rows") - 1)
    )


def suggest_dates(records: DataFrame) -> DataFrame:
    """Return each malformed `local_date` value with its row and search counts and a suggested correction.

    Recognizes year-month-day values that are unpadded or include a time, and slash-separated values with the year
    last. Ambiguous day/month order resolves to the date closest to the earliest `received_at`, or day first on ties.
    """
    malformed = records.filter(parse_strict_date(F.col("local_date")).isNull()).groupBy(
        "local_date"
    )
    date_stats = malformed.agg(
        F.count("*").alias("row_count"),
        *sum_columns("searchs"),
        F.min("received_at").alias("first_arrival")
    )
    date_text = F.trim("local_date")

    def extract_date(pattern: str, *groups: int) -> Column:
        year, month, day = (
            F.regexp_extract(date_text, pattern, group) for group in groups
        )
        return parse_strict_date(
            F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
        )

    def days_from_arrival(candidate_date: Column) -> Column:
        return F.abs(F.datediff(F.col("first_arrival").cast("date"), candidate_date))

    day_first = extract_date(YEAR_LAST_PATTERN, 3, 2, 1)
    month_first = extract_date(YEAR_LAST_PATTERN, 3, 1, 2)
    month_first_if_closer = F.when(
        days_from_arrival(month_first) < days_from_arrival(day_first), month_first
    )
    suggestion = F.coalesce(
        extract_date(YEAR_FIRST_PATTERN, 1, 2, 3),
        month_first_if_closer,
        day_first,
        month_first,
    )
    return date_stats.withColumn("suggestion", suggestion).drop("first_arrival")


def delay_days() -> Column:
    """Return the days from `local_date` to `received_at`, or null if either date is unavailable."""
    return F.datediff(
        F.col("received_at").cast("date"), parse_strict_date(F.col("local_date"))
    )


def profile_delays(records: DataFrame) -> DataFrame:
    """Return the row count per country and arrival delay in days, with the cumulative share of the country's rows."""
    delays = records.groupBy("country", delay_days().alias("delay_days")).agg(
        F.count("*").alias("row_count")
    )
    # Each country has one row per distinct delay, so the date range bounds the size of each window partition.
    country_window = Window.partitionBy("country")
    cumulative_share = F.sum("row_count").over(
        country_window.orderBy("delay_days")
    ) / F.sum("row_count").over(country_window)
    return delays.dropna(subset="delay_days").withColumn(
        "arrived_share", cumulative_share
    )
