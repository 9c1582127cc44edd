"""Plans for shop-wide category and product analytics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import categories, patterns, products, reach
from shoptrail.analytics.actions import explode_interactions
from shoptrail.plans import defaults
from shoptrail.shop import Shop


def explode_category_events(spark: SparkSession, location: str) -> DataFrame:
    """Explode the action log to one row per category occurrence."""
    events = explode_interactions(Shop(spark, location).actions(), "category")
    return events.select("session_id", "action_time", "kind", "category_id")


def category_universe(spark: SparkSession, location: str) -> DataFrame:
    """List every category that was clicked, ordered or paid for."""
    return explode_category_events(spark, location).select("category_id").distinct()


def category_click_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count clicks per category."""
    return categories.count_category_actions_of_type(
        Shop(spark, location).actions(), "click"
    )


def category_order_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count occurrences of each category in orders."""
    return categories.count_category_actions_of_type(
        Shop(spark, location).actions(), "order"
    )


def category_pay_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count occurrences of each category in payments."""
    return categories.count_category_actions_of_type(
        Shop(spark, location).actions(), "pay"
    )


def category_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank every category across all traffic."""
    return categories.rank_categories(
        categories.count_category_actions(Shop(spark, location).actions())
    )


def segment_top_categories(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten categories for each sex and ten-year age bucket."""
    shop = Shop(spark, location)
    return categories.get_top_categories_per_segment(shop.actions(), shop.profiles())


def category_daily_trend(
    spark: SparkSession,
    location: str,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
) -> DataFrame:
    """Compute each category's daily trend, with a seven-day rolling window and rank."""
    return categories.compute_daily_trend(
        Shop(spark, location).actions(), first_day, last_day
    )


def category_conversion_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Compute the click, order and payment conversion funnel for each category."""
    return categories.compute_conversion_funnel(Shop(spark, location).actions())


def approx_category_reach(spark: SparkSession, location: str) -> DataFrame:
    """Estimate daily distinct users and sessions per category using sketches."""
    return reach.estimate_category_reach(Shop(spark, location).actions())


def approx_category_audience_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Estimate audience overlap between categories using sketches."""
    return reach.estimate_category_audience_overlap(Shop(spark, location).actions())


def frequent_category_sets(spark: SparkSession, location: str) -> DataFrame:
    """Mine frequent itemsets of up to four categories ordered in the same session."""
    return patterns.mine_frequent_category_sets(Shop(spark, location).actions())


def product_status(spark: SparkSession, location: str) -> DataFrame:
    """List the current products with the status parsed from their JSON attributes."""
    return Shop(spark, location).products()


def city_top_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the top three products per city by clicks, with their catalog details."""
    shop = Shop(spark, location)
    return products.get_top_products_per_city(shop.actions(), shop.products())


def product_performance(spark: SparkSession, location: str) -> DataFrame:
    """Compute sales metrics for every catalog product, including those with no activity."""
    shop = Shop(spark, location)
    return products.compute_product_performance(shop.actions(), shop.products())


def approx_hot_products(
    spark: SparkSession, location: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: products that each receive at least `min_share` of product clicks."""
    hot_products = products.find_hot_products(
        Shop(spark, location).actions(), min_share
    )
    return hot_products.withColumnRenamed("clicks", "approx_clicks")


def unpaid_orders(spark: SparkSession, location: str) -> DataFrame:
    """Find order items with no payment within 24 hours of the order."""
    return products.find_unpaid_orders(Shop(spark, location).actions())


def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """Find product pairs that are frequently ordered together, with their lift."""
    return patterns.find_products_bought_together(Shop(spark, location).actions())


def product_pagerank(spark: SparkSession, location: str) -> DataFrame:
    """Compute product PageRank over the click transition graph."""
    return patterns.compute_product_pagerank(Shop(spark, location).actions())
