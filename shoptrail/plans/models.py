"""Plans that train a model on the logs and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.analytics.categories import get_top_categories
from shoptrail.models import (
    anomalies,
    forecast,
    fraud,
    keywords,
    products,
    purchase,
    recommendations,
    users,
)
from shoptrail.plans import defaults
from shoptrail.runtime import scratch_folder
from shoptrail.shop import Shop
from shoptrail.sources.tables import open_table
from shoptrail.tasks import Task


def session_purchase_model(
    spark: SparkSession,
    location: str,
    cutoff: date = defaults.LAST_WEEK_START,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a purchase model on sessions before `cutoff`, then score later sessions.

    Predictions are based on the first minute of each session.
    """
    shop = Shop(spark, location)
    model_path = model_path or f"{scratch_folder(spark, 'model')}/purchase"
    return purchase.predict_purchases(
        shop.actions(), shop.profiles(), cutoff, model_path
    )


def product_recommendations(
    spark: SparkSession,
    location: str,
    cutoff: date = defaults.LAST_WEEK_START,
    store: str | None = None,
) -> DataFrame:
    """Train on data before `cutoff` and write ten unseen products per user to `recommendation`."""
    training_actions = (
        Shop(spark, location).actions().filter(col("action_time") < cutoff)
    )
    store = store or scratch_folder(spark, "results")
    table = open_table(spark, store, "recommendation", recommendations.SCHEMA).create()
    table.replace(recommendations.recommend(training_actions))
    return table.read()


def user_segments(spark: SparkSession, location: str) -> DataFrame:
    """Cluster users into five activity-based segments for campaign targeting."""
    return users.segment_users(Shop(spark, location).actions())


def user_age_model(spark: SparkSession, location: str) -> DataFrame:
    """Impute missing or implausible ages from the categories that users click."""
    shop = Shop(spark, location)
    return users.predict_ages(shop.actions(), shop.profiles())


def click_fraud_model(spark: SparkSession, location: str) -> DataFrame:
    """Score each user with ad clicks for fraud, using the blacklist as labels."""
    shop = Shop(spark, location)
    return fraud.score_users(shop.ad_clicks(), shop.blacklist())


def keyword_category_model(
    spark: SparkSession, location: str, cutoff: date = defaults.LAST_WEEK_START
) -> DataFrame:
    """Predict a category from the text of each keyword searched on or after `cutoff`."""
    return keywords.predict_categories(Shop(spark, location).actions(), cutoff)


def category_click_forecast(
    spark: SparkSession,
    location: str,
    first_day: date = defaults.FIRST_DAY,
    cutoff: date = defaults.LAST_WEEK_START,
) -> DataFrame:
    """Forecast clicks per category for the week starting at `cutoff`, alongside the actuals."""
    return forecast.forecast_clicks(Shop(spark, location).actions(), first_day, cutoff)


def similar_products_model(spark: SparkSession, location: str) -> DataFrame:
    """Find five similar products for each product, based on click sequences."""
    return products.find_similar_products(Shop(spark, location).actions())


def product_communities(spark: SparkSession, location: str) -> DataFrame:
    """Detect product communities from user behaviour and compare them with the categories."""
    return products.detect_product_communities(Shop(spark, location).actions())


def session_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score sessions by their distance from a typical session to detect bots."""
    return anomalies.score_sessions(Shop(spark, location).actions())


def top_categories_without_robots(
    spark: SparkSession, location: str, task_json: str = defaults.AGE_TASK
) -> DataFrame:
    """Find a cohort's top ten categories, excluding anomalous sessions."""
    shop = Shop(spark, location)
    task = Task.from_json(task_json)
    non_bot_actions = anomalies.drop_anomalous_sessions(
        shop.actions(task.start_date, task.end_date)
    )
    return get_top_categories(non_bot_actions, shop.profiles(), task)
