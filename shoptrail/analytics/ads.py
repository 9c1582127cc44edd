"""Ad-click message parsing and encoding, blacklist filtering and click reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    to_date,
    unix_millis,
    when,
)

from shoptrail.analytics.actions import IS_PAYMENT
from shoptrail.functions.parsing import is_ad_payload
from shoptrail.operators.joins import filter_by_key, lookup_join
from shoptrail.operators.sequences import as_of_join
from shoptrail.runtime import materialize

# A payload is the click time in epoch milliseconds and these ids, separated by single spaces.
ID_FIELDS = ("province", "city", "user_id", "ad_id")
CLICK_FIELDS = ("click_time", *ID_FIELDS)


def _with_click_fields(messages: DataFrame, fields: Column) -> DataFrame:
    return messages.withColumn("_fields", fields).selectExpr(
        *messages.columns,
        "timestamp_millis(get(_fields, 0)) AS click_time",
        *(
            f"get(_fields, {index}) AS {name}"
            for index, name in enumerate(ID_FIELDS, 1)
        ),
    )


def _split_payload() -> Column:
    return expr("try_cast(split(payload, ' ') AS ARRAY<BIGINT>)")


def parse_click_messages(messages: DataFrame) -> DataFrame:
    """Add the five parsed fields and `is_valid`. All five are null for a malformed message."""
    flagged = messages.withColumn("is_valid", is_ad_payload("payload"))
    return _with_click_fields(flagged, when(col("is_valid"), _split_payload()))


def get_valid_clicks(messages: DataFrame) -> DataFrame:
    """Return the valid messages with their five parsed fields and `click_date`."""
    clicks = _with_click_fields(
        messages.filter(is_ad_payload("payload")), _split_payload()
    )
    return clicks.withColumn("click_date", to_date("click_time"))


def encode_click_payload() -> Column:
    """Serialize a parsed click to a payload, or null if the payload would fail validation."""
    payload = concat_ws(" ", unix_millis("click_time"), *ID_FIELDS)
    range_checks = [f"unix_millis(click_time) BETWEEN {10**12} AND {10**13 - 1}"]
    range_checks += [f"{name} >= 0" for name in ID_FIELDS]
    return when(expr(" AND ".join(range_checks)), payload)


def get_blacklisted_users(blacklist: DataFrame) -> DataFrame:
    """Return the distinct non-null `user_id` values on the blacklist."""
    return (
        blacklist.filter("userid IS NOT NULL")
        .selectExpr("userid AS user_id")
        .distinct()
    )


def drop_blacklisted(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop rows that belong to blacklisted users."""
    return filter_by_key(df, blacklist.selectExpr("userid AS user_id"), keep=False)


def flag_blacklisted(users: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add an `is_blacklisted` flag to each row."""
    blacklisted = get_blacklisted_users(blacklist).withColumn(
        "is_blacklisted", lit(True)
    )
    return lookup_join(users, blacklisted, "user_id", "left").fillna(
        False, ["is_blacklisted"]
    )


def count_user_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks per event date, user and ad."""
    return clicks.groupBy("click_date", "user_id", "ad_id").agg(
        count("*").alias("click_count")
    )


def attribute_payments(
    clicks: DataFrame, actions: DataFrame, lookback_hours: int = 24
) -> DataFrame:
    """Count clicks, payments and buyers per ad, using last-click attribution.

    Each payment is attributed to the user's latest click at or before it, within `lookback_hours`.
    Ties are broken by the smallest ad id.
    """
    click_counts = materialize(clicks.groupBy("user_id", "click_time", "ad_id").count())
    deduped_clicks = click_counts.groupBy("user_id", "click_time").agg(
        F.min("ad_id").alias("ad_id")
    )
    payments = (
        actions.filter(f"user_id IS NOT NULL AND {IS_PAYMENT}")
        .groupBy("user_id", "action_time")
        .agg(count("*").alias("payments"))
    )
    attributed = (
        as_of_join(payments, deduped_clicks, "user_id", "action_time", "click_time")
        .filter(f"click_time >= action_time - INTERVAL {lookback_hours:d} HOURS")
        .groupBy("ad_id")
        .agg(
            F.sum("payments").alias("payments"),
            count_distinct("user_id").alias("buyers"),
        )
    )
    ad_totals = click_counts.groupBy("ad_id").agg(F.sum("count").alias("click_count"))
    return ad_totals.join(attributed, "ad_id", "left").fillna(0, ["payments", "buyers"])
