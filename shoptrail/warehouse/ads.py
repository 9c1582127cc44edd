"""Maintain ad-click aggregate tables and publish clicks to the ad stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from shoptrail import schemas
from shoptrail.analytics import ads, reach
from shoptrail.runtime import materialize
from shoptrail.sources.folder_table import FolderTable
from shoptrail.sources.tables import Table
from shoptrail.sources.topics import Topic


def click_count_table(spark: SparkSession, folder: str) -> FolderTable:
    """Open or create the table of click counts per date, user and ad, partitioned by date."""
    return FolderTable(
        spark, folder, schemas.CLICK_COUNTS_SCHEMA, "click_date"
    ).create()


def restate_counts(counts_table: FolderTable, removed_users: DataFrame) -> DataFrame:
    """Delete rows for each `userid` in `removed_users`; return daily ad totals before and after.

    Only the date partitions with clicks from those users are rewritten. Superseded files are then
    cleaned up where possible.
    """
    keys = ["click_date", "ad_id"]
    totals_before = materialize(
        ads.flag_blacklisted(counts_table.read(), removed_users)
        .groupBy(*keys)
        .agg(
            F.sum("click_count").alias("clicks_before"),
            count_if("is_blacklisted").alias("users_removed"),
        )
    )
    affected_dates = counts_table.days_of(totals_before.filter("users_removed > 0"))
    counts_table.replace(
        ads.drop_blacklisted(counts_table.read(affected_dates), removed_users),
        days=affected_dates,
    )
    counts_table.reclaim()
    totals_after = (
        counts_table.read()
        .groupBy(*keys)
        .agg(F.sum("click_count").alias("clicks_after"))
    )
    return totals_before.join(totals_after, keys, "left").selectExpr(
        *keys,
        "clicks_before",
        "coalesce(clicks_after, 0) AS clicks_after",
        "users_removed"
    )


def publish_clicks(clicks: DataFrame, topic: Topic, dead_letter_table: Table) -> None:
    """Publish one text message per click. Unencodable clicks go to `dead_letter_table`."""
    messages = schemas.enforce_schema(clicks, schemas.AD_CLICKS_SCHEMA).withColumn(
        "payload", ads.encode_click_payload()
    )
    dead_letter_table.create().append(messages.filter("payload IS NULL"))
    topic.publish(messages.filter("payload IS NOT NULL"))


class AudienceTable:
    """A table in `folder` with one compact sketch of distinct clicking users per ad and date."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "ad_id BIGINT, click_date DATE, audience BINARY"
        self._table = FolderTable(spark, folder, schema, "click_date").create()

    def add(self, clicks: DataFrame) -> None:
        """Merge clicks into the daily sketches. This operation is idempotent."""
        self._table.merge(
            materialize(reach.build_daily_audience_sketches(clicks)),
            reach.merge_ad_audiences,
        )

    def rolling_reach(self) -> DataFrame:
        """Estimate each ad's daily, seven-day and cumulative reach without rescanning clicks."""
        return reach.estimate_rolling_ad_reach(self._table.read())
