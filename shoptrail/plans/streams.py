"""Plans that replay the stored logs through the streaming jobs and return their final tables.

Stateless jobs stream the stored files directly. For stateful jobs, the log is split into several
batches, and the job is stopped and restarted between them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.analytics.ads import CLICK_FIELDS, get_valid_clicks
from shoptrail.operators.splits import split_at
from shoptrail.plans import defaults
from shoptrail.runtime import scratch_folder
from shoptrail.shop import Shop
from shoptrail.sources.topics import open_topic
from shoptrail.streaming import actions, ad_counts, ad_filter, conversions
from shoptrail.streaming.replay import (
    split_action_log,
    split_message_log,
    create_landing_folder,
    replay,
    running,
    wait_until_processed,
)
from shoptrail.warehouse.blacklist import add_to_blacklist, open_blacklist

# Replay input is already available, so the trigger interval can be shorter than in a live job.
_REPLAY_INTERVAL = "50 milliseconds"


def _message_batches(shop: Shop) -> list[DataFrame]:
    return split_message_log(shop.table("ad_click_log"))


def _replay_clicks(spark: SparkSession, location: str, job: type) -> DataFrame:
    shop = Shop(spark, location)
    return replay(
        job(spark, scratch_folder(spark, "stream"), shop.blacklist),
        _message_batches(shop),
    )


def _replay_actions(spark: SparkSession, location: str, job: type) -> DataFrame:
    batches = split_action_log(Shop(spark, location).raw_actions())
    return replay(job(spark, scratch_folder(spark, "stream")), batches)


def _archive_and_read(stream_df: DataFrame) -> DataFrame:
    spark = stream_df.sparkSession
    folder = scratch_folder(spark, "stream")
    ad_filter.archive_stream(stream_df, folder, interval=None).awaitTermination()
    return spark.read.schema(stream_df.schema).parquet(f"{folder}/rows")


def stream_ad_source(spark: SparkSession, location: str) -> DataFrame:
    """Subscribe to the ad-click messages and archive each one unchanged."""
    return _archive_and_read(Shop(spark, location).stream("ad_click_log"))


def stream_parse_ad_clicks(spark: SparkSession, location: str) -> DataFrame:
    """Parse each ad message into five typed fields, or flag it as invalid."""
    return _archive_and_read(
        ad_filter.parse_ad_messages(Shop(spark, location).stream("ad_click_log"))
    )


def stream_micro_batch_sink(spark: SparkSession, location: str) -> DataFrame:
    """Write valid clicks to a table from one long-running query with a processing-time trigger."""
    batches = _message_batches(Shop(spark, location))
    landing = create_landing_folder(batches[0])
    folder = scratch_folder(spark, "stream")
    clicks_df = get_valid_clicks(landing.read_stream()).select(
        "message_id", *CLICK_FIELDS
    )
    with running(
        ad_filter.archive_stream(clicks_df, folder, _REPLAY_INTERVAL)
    ) as query:
        for batch_df in batches:
            landing.publish(batch_df)
            wait_until_processed(query)
    return spark.read.schema(clicks_df.schema).parquet(f"{folder}/rows")


def stream_blacklist_filter(
    spark: SparkSession, location: str, sink: str | None = None
) -> DataFrame:
    """Forward valid ad clicks from users who are not blacklisted."""
    shop = Shop(spark, location)
    job = ad_filter.BlacklistFilter(
        spark, scratch_folder(spark, "stream"), shop.blacklist, sink
    )
    job.catch_up(shop.stream("ad_click_log"))
    return job.result().drop("received_at")


def stream_ad_relay(
    spark: SparkSession,
    location: str,
    blacklist: str | None = None,
    sink: str | None = None,
) -> DataFrame:
    """Add the requested IDs to a stored blacklist and relay the allowed messages as plain text.

    `blacklist` is a store whose table may be owned by another system. By default, a copy of the
    shop's blacklist is used.
    """
    shop = Shop(spark, location)
    if blacklist:
        blacklist_table = open_blacklist(spark, blacklist)
    else:
        blacklist_table = open_blacklist(
            spark, scratch_folder(spark, "blacklist"), shop.blacklist()
        )
    add_to_blacklist(blacklist_table, shop.table("ad_blacklist_requests"))
    topic = open_topic(spark, sink or scratch_folder(spark, "topic"))
    job = ad_filter.MessageRelay(
        spark, scratch_folder(spark, "stream"), blacklist_table.read, topic
    )
    return replay(job, _message_batches(shop))


def stream_blacklist_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Filter the ad stream in four weekly batches (waves) while the stored blacklist is updated.

    Before each batch after the first, the IDs requested so far are added to the blacklist. The job
    runs through the first two batches, is stopped while the third is published, and then restarts.
    """
    shop = Shop(spark, location)
    requests_df = shop.table("ad_blacklist_requests")
    batches = split_at(
        shop.table("ad_click_log"), col("received_at"), defaults.WEEK_START_DATES
    )
    blacklist = open_blacklist(
        spark, scratch_folder(spark, "blacklist"), shop.blacklist()
    )
    landing = create_landing_folder(batches[0])
    folder = scratch_folder(spark, "stream")

    def publish_week(week: int) -> None:
        if week > 0:
            due_df = requests_df.filter(
                col("requested_at") < defaults.WEEK_START_DATES[week - 1]
            )
            add_to_blacklist(blacklist, due_df)
        landing.publish(batches[week])

    for backlog_week, live_week in ((0, 1), (2, 3)):
        publish_week(backlog_week)
        job = ad_filter.BlacklistFilter(spark, folder, blacklist.read)
        with running(
            job.start(landing.read_stream(), interval=_REPLAY_INTERVAL)
        ) as query:
            wait_until_processed(query)
            publish_week(live_week)
            wait_until_processed(query)

    week_flags = [
        (col("received_at") >= start).cast("int") for start in defaults.WEEK_START_DATES
    ]
    return job.result().select(
        "message_id", sum(week_flags, 1).alias("wave"), "user_id", "ad_id"
    )


def stream_dedup_ad_clicks(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate the ad-click stream, since advertisers are billed for distinct clicks."""
    job = ad_filter.ClickDeduplicator(spark, scratch_folder(spark, "stream"))
    return replay(job, _message_batches(Shop(spark, location)))


def stream_dynamic_blacklist(
    spark: SparkSession, location: str, threshold: int = 30
) -> DataFrame:
    """Blacklist users as soon as they reach `threshold` daily clicks on a single ad."""
    shop = Shop(spark, location)
    blacklist = open_blacklist(
        spark, scratch_folder(spark, "blacklist"), shop.blacklist()
    )
    job = ad_filter.DynamicBlacklist(
        spark, scratch_folder(spark, "stream"), blacklist, threshold
    )
    return replay(job, _message_batches(shop))


def stream_ad_user_click_counts(spark: SparkSession, location: str) -> DataFrame:
    """Maintain daily click counts per user and ad, excluding blacklisted users."""
    return _replay_clicks(spark, location, ad_counts.UserClickCounts)


def stream_hourly_ad_close(spark: SparkSession, location: str) -> DataFrame:
    """Count hourly clicks per ad, separating late clicks that miss the ten-minute grace period."""
    return _replay_clicks(spark, location, ad_counts.HourlyClickCounts)


def stream_province_top_ads(spark: SparkSession, location: str) -> DataFrame:
    """Maintain the daily top three ads per province."""
    return _replay_clicks(spark, location, ad_counts.ProvinceTopAds)


def stream_ad_click_trend(spark: SparkSession, location: str) -> DataFrame:
    """Maintain click counts per ad over a one-hour window that slides every ten minutes."""
    return _replay_clicks(spark, location, ad_counts.ClickTrend)


def stream_ad_conversions(spark: SparkSession, location: str) -> DataFrame:
    """Join the click and order streams, keeping clicks whose user orders within 30 minutes."""
    shop = Shop(spark, location)
    job = conversions.AdConversions(spark, scratch_folder(spark, "stream"))
    return replay(job, _message_batches(shop), split_action_log(shop.raw_actions()))


def stream_action_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Ingest incoming action files exactly once and return daily totals of the stored data."""
    return _replay_actions(spark, location, actions.ActionIngest)


def stream_session_counters(spark: SparkSession, location: str) -> DataFrame:
    """Maintain the sixteen session counters from the action stream."""
    return _replay_actions(spark, location, actions.LiveSessionCounters)


def stream_top_categories(spark: SparkSession, location: str) -> DataFrame:
    """Maintain the daily top ten categories from the action stream."""
    return _replay_actions(spark, location, actions.LiveTopCategories)
