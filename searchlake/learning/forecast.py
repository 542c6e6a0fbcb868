"""Top-down forecast of daily searches per country.

Per-country daily counts are noisy, but all countries share the weekly seasonality and shop-wide fluctuations. The
total is therefore forecast first, as the weekday baseline times last week's level, damped towards the baseline. It is
then allocated by each country's historical share. Baseline, level and share are medians, for robustness to bot traffic
spikes. Baselines and shares are fitted on the full history, with recent days weighted more heavily.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.analytics.trends import WEEK_DAYS, daily_searches
from searchlake.workspace import materialize

# A day's weight decays with its squared age, reaching half at these ages. Shares drift faster than seasonality.
SEASONALITY_HALF_WEIGHT_DAYS = 24 * WEEK_DAYS
SHARE_HALF_WEIGHT_DAYS = 8 * WEEK_DAYS
WEIGHT_SCALE = 1_000_000
# Daily damping factor applied to last week's deviation from the baseline.
DAMPING = 0.95


def forecast_searches(
    report: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return (country_iso, search_day, actual, naive, forecast) for `horizon_days` days from `start_date`.

    Only earlier days are used for fitting. `naive` is the count on the same weekday of the week before `start_date`.
    """
    step = F.col("step")
    series = _build_daily_series(report, start_date, horizon_days)
    # The aggregate series has only one row per calendar day, so it is safe to broadcast.
    historical_totals = series.groupBy(step).agg(
        F.sum(F.when(step < 0, F.col("searchs"))).alias("total")
    )
    total_forecast = F.broadcast(_forecast_total(historical_totals))
    country_window = Window.partitionBy("country_iso")
    share = _weighted_median(
        F.try_divide("searchs", "total"), SHARE_HALF_WEIGHT_DAYS
    ).over(country_window)
    weekday_window = Window.partitionBy("country_iso", F.pmod(step, F.lit(WEEK_DAYS)))
    naive = F.max(F.when(step.between(-WEEK_DAYS, -1), F.col("searchs"))).over(
        weekday_window
    )
    forecasts = series.join(total_forecast, "step").withColumns(
        {
            "naive": naive,
            "forecast": F.greatest(share * F.col("expected_total"), F.lit(0.0)),
        }
    )
    search_day = F.date_add(F.lit(start_date), step).alias("search_day")
    return forecasts.filter(step >= 0).select(
        "country_iso", search_day, F.col("searchs").alias("actual"), "naive", "forecast"
    )


def _weighted_median(value: Column, half_weight_days: int) -> Column:
    return F.percentile(
        value, 0.5, F.ceil(WEIGHT_SCALE / (1 + (F.col("step") / half_weight_days) ** 2))
    )


def _build_daily_series(
    report: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return (country_iso, step, searchs) for countries with history. `step` is the day offset from `start_date`.

    Each series is zero-filled to cover the previous week, the forecast horizon and every earlier day with any data.
    """
    daily = materialize(
        daily_searches(report).withColumn(
            "step", F.datediff("search_day", F.lit(start_date))
        )
    )
    history = daily.filter(F.col("step") < 0)
    # Collects only one integer per calendar day to the driver.
    observed_steps = history.agg(F.collect_set("step")).first()[0]
    steps = F.from_json(
        F.lit(str(sorted({*observed_steps, *range(-WEEK_DAYS, horizon_days)}))),
        "array<int>",
    )
    date_spine = (
        history.select("country_iso").distinct().withColumn("step", F.explode(steps))
    )
    return date_spine.join(
        daily.drop("search_day"), ["country_iso", "step"], "left"
    ).fillna(0)


def _forecast_total(totals: DataFrame) -> DataFrame:
    """Add `expected_total` to (step, total), where `total` is null over the forecast horizon."""
    step = F.col("step")
    weekday_window = Window.partitionBy(F.pmod(step, F.lit(WEEK_DAYS)))
    baselines = totals.withColumn(
        "typical",
        _weighted_median(F.col("total"), SEASONALITY_HALF_WEIGHT_DAYS).over(
            weekday_window
        ),
    )
    level = F.median(F.when(step >= -WEEK_DAYS, F.try_divide("total", "typical"))).over(
        Window.partitionBy()
    )
    damped_level = 1 + (F.coalesce(level, F.lit(1.0)) - 1) * F.pow(
        F.lit(DAMPING), step + 1
    )
    return baselines.select(
        step, "total", (F.col("typical") * damped_level).alias("expected_total")
    )
