"""Plans for user and account analytics."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import archive, patterns, users
from shoptrail.shop import Shop


def group_members(spark: SparkSession, location: str) -> DataFrame:
    """List users grouped by city, with one row per city."""
    return archive.list_members_by_city(Shop(spark, location).profiles())


def user_profile_history(spark: SparkSession, location: str) -> DataFrame:
    """Build a slowly changing dimension with the validity period of each user profile version."""
    return users.build_profile_history(Shop(spark, location).table("user_info"))


def user_activity_profile(spark: SparkSession, location: str) -> DataFrame:
    """Build user profiles for targeting: visits, favourite category and buyer segment."""
    return users.build_activity_profiles(Shop(spark, location).actions())


def weekly_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute weekly cohort retention, grouping users by their first active week."""
    return users.compute_weekly_retention(Shop(spark, location).actions())


def daily_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Count active, new, paying and trailing-week active users per day."""
    return users.count_daily_active_users(Shop(spark, location).actions())


def repeat_purchase_curve(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the time to a repeat purchase, accounting for right-censored buyers."""
    return users.compute_repeat_purchase_curve(Shop(spark, location).actions())


def linked_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Find groups of accounts that are transitively linked by shared sessions."""
    return users.find_linked_accounts(Shop(spark, location).actions())


def approx_similar_users(spark: SparkSession, location: str) -> DataFrame:
    """Find users whose sets of clicked products have a similarity of at least 0.5."""
    return patterns.find_similar_users(Shop(spark, location).actions())
