"""Forecast daily net revenue per category for the coming weeks.

Each day's forecast is the product of three components:

* *seasonality*: the whole shop's mean daily revenue in the same month a year earlier, which
  captures the year-end peak;
* the *weekday's* share of the shop's revenue over the past year;
* the category's *level*: its recent revenue relative to what the first two components predict,
  which captures both its size and year-over-year growth.

Categories share the first two because a single category's daily revenue is too noisy to estimate
them. A month with no data from a year earlier falls back to the average recent seasonality.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    weekday,
    when,
)

from tallyworks.functions.arithmetic import to_money, zero_if_null, ratio, sum_where
from tallyworks.functions.columns import alias_columns
from tallyworks.functions.dates import truncate_to_month
from tallyworks.workspace import checkpoint

HORIZON_DAYS = 56
LEVEL_DAYS = 112
WEEKDAY_DAYS = 364


def forecast_with_backtest(
    daily_df: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast revenue for the last ``horizon`` observed days and the next ``horizon`` days.

    Takes the output of ``compute_daily_category_revenue``. The observed days are a backtest: they
    are forecast only from earlier data, and have an ``actual_revenue``. ``flat_forecast`` is the
    baseline, the mean of the ``horizon`` days ending at the forecast origin.
    """
    daily_df = checkpoint(daily_df)
    end_date = lit(daily_df.agg(F.max("order_date")).first()[0]).cast("date")
    origins = explode(array(date_sub(end_date, horizon), end_date)).alias("origin")
    age_days = datediff("origin", "order_date")
    with_origins_df = daily_df.select("*", origins)

    levels_df = with_origins_df.groupBy("origin", "category").agg(
        sum_where(age_days.between(0, LEVEL_DAYS - 1), "revenue").alias(
            "recent_revenue"
        ),
        ratio(
            sum_where(age_days.between(0, horizon - 1), "revenue"), lit(horizon)
        ).alias("flat"),
    )
    actuals_df = daily_df.select("category", col("order_date").alias("day"), "revenue")
    forecast = col("weight") * ratio("recent_revenue", "recent_weight")
    return (
        levels_df.withColumn(
            "day", _explode_days_to_horizon(date_add("origin", 1), horizon)
        )
        .join(
            _compute_seasonal_weights(with_origins_df.filter(age_days >= 0), horizon),
            ["origin", "day"],
            "left",
        )
        .join(actuals_df, ["category", "day"], "left")
        .select(
            "category",
            *alias_columns(
                forecast_date="day",
                actual_revenue=when(
                    col("day") <= end_date, to_money(zero_if_null("revenue"))
                ),
                forecast_revenue=greatest(forecast, lit(0.0)),
                flat_forecast="flat",
            ),
        )
    )


def backtest_errors(forecast_df: DataFrame) -> DataFrame:
    """Sum absolute backtest errors for the model and baseline; a null category is the total."""
    actual = col("actual_revenue")
    model_error = F.sum(F.abs(col("forecast_revenue") - actual))
    flat_error = F.sum(F.abs(col("flat_forecast") - actual))
    return forecast_df.rollup("category").agg(
        *alias_columns(
            model_error=model_error,
            flat_error=flat_error,
            error_ratio=ratio(model_error, flat_error),
        )
    )


def _compute_seasonal_weights(history_df: DataFrame, horizon: int) -> DataFrame:
    """Compute ``weight`` (season times weekday) per origin and ``day``, and its recent total."""
    daily_totals_df = history_df.groupBy("origin", "order_date").agg(
        greatest(F.sum("revenue").cast("double"), lit(0.0)).alias("revenue")
    )
    seasons_df = daily_totals_df.groupBy(
        "origin", add_months(truncate_to_month("order_date"), 12).alias("month")
    ).agg(avg("revenue").alias("season"))
    weekdays_df = (
        daily_totals_df.filter(datediff("origin", "order_date") < WEEKDAY_DAYS)
        .groupBy("origin", weekday("order_date").alias("weekday"))
        .agg(avg("revenue").alias("weekday_revenue"))
    )
    first_day = greatest(F.min("order_date"), date_sub("origin", LEVEL_DAYS - 1))
    calendar_df = (
        daily_totals_df.groupBy("origin")
        .agg(first_day.alias("first_day"))
        .withColumn("day", _explode_days_to_horizon(col("first_day"), horizon))
        .withColumns({"month": truncate_to_month("day"), "weekday": weekday("day")})
        .join(seasons_df, ["origin", "month"], "left")
        .join(weekdays_df, ["origin", "weekday"], "left")
    )
    origin_window = Window.partitionBy("origin")
    is_past = col("day") <= col("origin")
    avg_season = avg(when(is_past, col("season"))).over(origin_window)
    seasonal_index = coalesce(ratio("season", avg_season), lit(1.0))
    recent_weight = F.sum(when(is_past, col("weight"))).over(origin_window)
    return (
        calendar_df.withColumn(
            "weight", seasonal_index * zero_if_null("weekday_revenue")
        )
        .withColumn("recent_weight", recent_weight)
        .select("origin", "day", "weight", "recent_weight")
    )


def _explode_days_to_horizon(first_day: Column, horizon: int) -> Column:
    """Generate one row per day from ``first_day`` to ``horizon`` days after the row's origin."""
    return explode(sequence(first_day, date_add("origin", horizon)))
