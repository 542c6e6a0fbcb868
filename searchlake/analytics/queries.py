"""Analytics queries over the tables in the `sf_dir` directory."""

from pyspark.sql import DataFrame, SparkSession

from searchlake.analytics import demand, estimates, trends
from searchlake.operators.frequent import frequent_values
from searchlake.report.queries import translated_report, untranslated_report
from searchlake.sources.catalog import replace_table, scratch_table
from searchlake.sources.tables import read_table


def top_searches_by_market(
    spark: SparkSession, sf_dir: str, count: int = 10
) -> DataFrame:
    """Rank the most searched queries, translated to Spanish, for each month, country and section."""
    return demand.top_queries_per_market(translated_report(spark, sf_dir), count)


def cross_language_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate searches by their Spanish translation to show total demand across languages."""
    return demand.aggregate_by_translation(translated_report(spark, sf_dir))


def item_code_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize search volume, date range and top country for each item code."""
    return demand.summarize_item_codes(untranslated_report(spark, sf_dir))


def search_volume_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the report by every combination of country, device, section and query type."""
    return demand.volume_cube(untranslated_report(spark, sf_dir))


def device_system_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare devices and operating systems within each country."""
    return demand.device_shares(untranslated_report(spark, sf_dir))


def market_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the overlap in search demand for each pair of countries, using translated queries."""
    return demand.overlap_between_markets(translated_report(spark, sf_dir))


def daily_search_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a gap-filled daily series per country, with a 7-day moving average and week-over-week change."""
    return trends.daily_trend(untranslated_report(spark, sf_dir))


def rising_searches(spark: SparkSession, sf_dir: str, count: int = 20) -> DataFrame:
    """Find each week's fastest-rising searches across all countries and languages."""
    return trends.fastest_rising(translated_report(spark, sf_dir), count)


def search_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect spikes in a query's daily search volume, such as those caused by bots or campaigns."""
    return trends.find_spikes(untranslated_report(spark, sf_dir))


def new_queries_weekly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new queries per week and language, which measures the recurring translation workload."""
    return trends.weekly_novelty(untranslated_report(spark, sf_dir))


def approx_distinct_queries(
    spark: SparkSession, sf_dir: str, table: str | None = None
) -> DataFrame:
    """Store a query sketch per country and month, then merge them to estimate distinct queries at each rollup level."""
    sketches = estimates.sketch_queries(read_table(spark, sf_dir, "search_records"))
    return estimates.merge_sketches(
        replace_table(sketches, table or scratch_table(spark, "query_sketches"))
    )


def approx_frequent_queries(
    spark: SparkSession, sf_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find queries that appear in at least one in `one_in` log rows, using bounded memory."""
    frequent = frequent_values(
        read_table(spark, sf_dir, "search_records"), "search_query", one_in
    )
    return frequent.withColumnRenamed("value", "search_query")


def approx_searchs_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the median and upper quantiles of searches per log row by country, to set bot detection thresholds."""
    return estimates.search_quantiles(read_table(spark, sf_dir, "search_records"))
