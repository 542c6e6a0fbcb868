"""Search demand over time. Every function takes the report DataFrame, whether stored or computed on the fly.

Rows are aggregated by day or week before windowing, so the date range bounds the window size even for hot keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlake.functions.aggregates import sum_columns
from searchlake.functions.values import week_start
from searchlake.operators.ordered import top_per_group
from searchlake.report.slices import (
    TRANSLATED_COLUMN,
    filter_valid_dates,
    filter_text_searches,
)

WEEK_DAYS = 7


def daily_searches(report: DataFrame) -> DataFrame:
    """Return daily totals as (country_iso, search_day, searchs), omitting days on which a country has no rows."""
    valid_rows = filter_valid_dates(report).dropna(subset="country_iso")
    return valid_rows.groupBy("country_iso", "search_day").agg(*sum_columns("searchs"))


def daily_trend(report: DataFrame) -> DataFrame:
    """Zero-fill daily searches over each country's date range and add a 7-day average and week-over-week change."""
    country_window = Window.partitionBy("country_iso").orderBy("search_day")
    day = F.col("search_day")
    date_ranges = daily_searches(report).withColumn(
        "until", F.coalesce(F.date_sub(F.lead(day).over(country_window), 1), day)
    )
    gap_filled = date_ranges.select(
        "country_iso",
        "searchs",
        F.posexplode(F.sequence(day, "until")).alias("gap", "search_day"),
    )
    searches = F.when(F.col("gap") == 0, F.col("searchs")).otherwise(0)
    series = gap_filled.select("country_iso", day, searches.alias("searchs"))
    return series.withColumns(
        {
            "mean_7d": F.avg("searchs").over(
                country_window.rowsBetween(1 - WEEK_DAYS, 0)
            ),
            "week_change": F.col("searchs")
            - F.lag("searchs", WEEK_DAYS).over(country_window),
        }
    )


def fastest_rising(report: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` translated queries by week-over-week gain in searches, for each week except the first."""
    valid_rows = (
        filter_valid_dates(report)
        .dropna(subset="search_query")
        .withColumn("week_start", week_start(F.col("search_day")))
    )
    weekly = valid_rows.groupBy(TRANSLATED_COLUMN, "week_start").agg(
        *sum_columns("searchs")
    )
    prev_week_window = (
        Window.partitionBy(TRANSLATED_COLUMN)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-WEEK_DAYS, -WEEK_DAYS)
    )
    weekly_changes = weekly.withColumn(
        "previous_searchs",
        F.coalesce(F.sum("searchs").over(prev_week_window), F.lit(0)),
    )
    weekly_changes = weekly_changes.withColumn(
        "gain", F.col("searchs") - F.col("previous_searchs")
    )
    # Filter on gain after ranking, so the small ranked result still has every week and can supply the first week.
    ranked = top_per_group(
        weekly_changes, ["week_start"], [F.desc("gain"), TRANSLATED_COLUMN], top_n
    )
    ranked = ranked.withColumn(
        "first_week", F.min("week_start").over(Window.partitionBy())
    )
    rising = ranked.filter(
        (F.col("gain") > 0) & (F.col("week_start") > F.col("first_week"))
    )
    return rising.select(
        "week_start",
        "position",
        TRANSLATED_COLUMN,
        "searchs",
        "previous_searchs",
        "gain",
    )


def find_spikes(
    report: DataFrame,
    lookback_days: int = 28,
    min_history: int = 7,
    factor: float = 5.0,
) -> DataFrame:
    """Find days when a query's searches reach `factor` times its median over active days in the lookback window."""
    daily = (
        filter_valid_dates(report)
        .dropna(subset="search_query")
        .groupBy("search_query", "search_day")
        .agg(*sum_columns("searchs"))
    )
    lookback_window = (
        Window.partitionBy("search_query")
        .orderBy(F.unix_date("search_day"))
        .rangeBetween(-lookback_days, -1)
    )
    with_history = daily.withColumn(
        "history", F.sort_array(F.collect_list("searchs").over(lookback_window))
    )
    history_days = F.size("history")
    lower_median, upper_median = (
        F.get("history", F.shiftright(index, 1)).cast("double")
        for index in (history_days - 1, history_days)
    )
    with_baseline = with_history.filter(history_days >= min_history).withColumns(
        {"history_days": history_days, "baseline": (lower_median + upper_median) / 2}
    )
    return with_baseline.filter(
        (F.col("baseline") > 0) & (F.col("searchs") >= factor * F.col("baseline"))
    ).drop("history")


def weekly_novelty(report: DataFrame) -> DataFrame:
    """Count distinct queries per language and week: total, new, retained from the previous week, and cumulative."""
    week = week_start(F.col("search_day")).alias("week_start")
    weekly_queries = (
        filter_valid_dates(filter_text_searches(report))
        .select("language", "search_query", week)
        .distinct()
    )
    last_seen = F.lag("week_start").over(
        Window.partitionBy("language", "search_query").orderBy("week_start")
    )
    cumulative_window = Window.partitionBy("language").orderBy("week_start")
    return (
        weekly_queries.withColumn("days_unseen", F.datediff("week_start", last_seen))
        .groupBy("language", "week_start")
        .agg(
            F.count("*").alias("query_count"),
            F.count_if(F.col("days_unseen").isNull()).alias("new_count"),
            F.count_if(F.col("days_unseen") == WEEK_DAYS).alias("retained_count"),
        )
        .withColumn("known_count", F.sum("new_count").over(cumulative_window))
    )
