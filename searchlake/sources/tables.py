"""Schemas and readers for the five input tables, each stored as `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

# The columns of a search-log CSV file, in order. `searchs` matches the spelling in the exports.
RECORD_SCHEMA = (
    "local_date string, country string, device string, section string, language string, search_query string, "
    "searchs bigint, sessions bigint"
)
RECORD_COLUMNS = tuple(column.split()[0] for column in RECORD_SCHEMA.split(","))
COUNTRY_SCHEMA = "country string, country_iso string"
# Schema inference would lose the leading zeros of item_code, the precision of trace_no and the timestamps.
ITEM_STATS_SCHEMA = (
    "stat_date string, item_code string, market string, hits bigint, results bigint, click_rate double, "
    "in_stock boolean, promoted boolean, shelf string, trace_no decimal(38,0), seen_at timestamp_ntz, note string"
)

SCHEMAS = {
    "search_records": f"{RECORD_SCHEMA}, received_at timestamp_ntz",
    "countries": COUNTRY_SCHEMA,
    "translations": (
        "source_lang string, target_lang string, text string, translated string, translated_at timestamp_ntz"
    ),
    "export_lines": "file_name string, line_no bigint, raw_bytes binary",
    "upload_lines": "folder string, file_name string, line_no bigint, line_text string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]
