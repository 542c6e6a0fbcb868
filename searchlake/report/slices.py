"""Report filters shared by downstream analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.functions.search import TEXT
from searchlake.functions.values import parse_strict_date

TRANSLATED_COLUMN = "search_query_translated"


def filter_text_searches(report: DataFrame) -> DataFrame:
    """Return rows with a non-null query that is not an item code. Their translation is never null."""
    return report.filter(
        (F.col("query_type") == TEXT) & F.col("search_query").isNotNull()
    )


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Return rows with a valid `local_date`, adding the parsed date as `search_day`."""
    return df.withColumn("search_day", parse_strict_date(F.col("local_date"))).dropna(
        subset="search_day"
    )
