"""Forecast each category's daily clicks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    median,
    weekday,
    when,
)

from shoptrail.analytics.categories import count_daily_clicks
from shoptrail.runtime import materialize


def forecast_clicks(
    actions: DataFrame, start_date: date, cutoff: date, days: int = 7
) -> DataFrame:
    """Return predicted and actual clicks for `days` days from `cutoff`, trained on earlier dates.

    Per-category counts are too noisy to estimate weekly seasonality, so it is estimated shop-wide
    from the median total per weekday, which is robust to sale-day spikes. Each category then gets
    its historical share. Weekdays not seen in training fall back to the category mean.
    """
    is_training = col("event_date") < cutoff
    daily = materialize(
        count_daily_clicks(actions, start_date, cutoff + timedelta(days - 1))
    )
    daily = daily.withColumn("weekday", weekday("event_date"))
    train_df = daily.filter(is_training)
    totals = train_df.groupBy("event_date", "weekday").agg(
        F.sum("click_count").alias("n")
    )
    mean_total = totals.agg(avg("n")).scalar()
    # Seven rows at most, so it is broadcast below.
    seasonality = totals.groupBy("weekday").agg(median("n").alias("usual_total"))
    level = avg(when(is_training, col("click_count"))).over(
        Window.partitionBy("category_id")
    )
    seasonal_factor = coalesce(col("usual_total") / mean_total, lit(1.0))
    return (
        daily.withColumn("level", level)
        .filter(~is_training & (col("level") > 0))
        .join(broadcast(seasonality), "weekday", "left")
        .select(
            "category_id",
            col("event_date").alias("forecast_date"),
            (col("level") * seasonal_factor).alias("predicted_clicks"),
            col("click_count").alias("actual_clicks"),
        )
    )
