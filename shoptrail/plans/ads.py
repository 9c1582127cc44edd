"""Batch plans for ad clicks."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.analytics import ads, fraud, quality
from shoptrail.runtime import scratch_folder
from shoptrail.shop import Shop
from shoptrail.sources.tables import open_table
from shoptrail.sources.topics import open_topic
from shoptrail.warehouse.ads import (
    AudienceTable,
    click_count_table,
    publish_clicks,
    restate_counts,
)


def _non_blacklisted_clicks(shop: Shop) -> DataFrame:
    return ads.drop_blacklisted(shop.ad_clicks(), shop.blacklist())


def ad_user_click_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count clicks per user, ad and day, including blacklisted users."""
    return ads.count_user_clicks(Shop(spark, location).ad_clicks())


def ad_delivery_health(spark: SparkSession, location: str) -> DataFrame:
    """Report hourly lag and counts of malformed, duplicate and late messages in the ad feed."""
    return quality.compute_ad_delivery_health(
        Shop(spark, location).table("ad_click_log")
    )


def ad_click_bursts(spark: SparkSession, location: str) -> DataFrame:
    """Find blacklist candidates with at least ten distinct ad clicks within a minute."""
    shop = Shop(spark, location)
    return fraud.detect_click_bursts(shop.ad_clicks(), shop.blacklist())


def click_fraud_rings(spark: SparkSession, location: str) -> DataFrame:
    """Detect groups of accounts that repeatedly click the same ad in the same second."""
    shop = Shop(spark, location)
    return fraud.detect_click_rings(shop.ad_clicks(), shop.blacklist())


def ad_payment_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Attribute payments to ads using last-click attribution with a 24-hour lookback window."""
    shop = Shop(spark, location)
    return ads.attribute_payments(_non_blacklisted_clicks(shop), shop.actions())


def approx_rolling_ad_reach(
    spark: SparkSession, location: str, folder: str | None = None
) -> DataFrame:
    """Store a sketch per ad and date, then estimate daily, weekly and total reach from them."""
    audience_table = AudienceTable(spark, folder or scratch_folder(spark, "audiences"))
    audience_table.add(_non_blacklisted_clicks(Shop(spark, location)))
    return audience_table.rolling_reach()


def ad_count_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Store click counts, delete users named in blacklist requests, and restate the totals."""
    shop = Shop(spark, location)
    counts_table = click_count_table(spark, scratch_folder(spark, "counts"))
    all_counts = ads.count_user_clicks(shop.ad_clicks())
    counts_table.append(ads.drop_blacklisted(all_counts, shop.blacklist()))
    return restate_counts(counts_table, shop.table("ad_blacklist_requests"))


def publish_ad_clicks(
    spark: SparkSession,
    location: str,
    topic: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Publish the outbox as text messages and read them back.

    Clicks that cannot be published go to the `unpublishable_click` dead-letter table in `store`.
    """
    target_topic = open_topic(spark, topic or scratch_folder(spark, "topic"))
    store = store or scratch_folder(spark, "results")
    dead_letter_table = open_table(
        spark, store, "unpublishable_click", schemas.AD_CLICKS_SCHEMA
    )
    publish_clicks(
        Shop(spark, location).table("ad_click_outbox"), target_topic, dead_letter_table
    )
    return target_topic.payloads()
