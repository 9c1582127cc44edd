"""Streaming jobs that parse, filter and deduplicate ad-click messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from shoptrail import schemas
from shoptrail.analytics import ads
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.runtime import materialize
from shoptrail.sources.files import Folder
from shoptrail.sources.folder_table import FolderTable, TransactionId
from shoptrail.sources.topics import TextTopic, Topic
from shoptrail.streaming.job import (
    DEFAULT_INTERVAL,
    StreamJob,
    make_sum_reducer,
    with_trigger,
)
from shoptrail.warehouse.blacklist import Blacklist, add_to_blacklist

BlacklistReader = Callable[[], DataFrame]


def parse_ad_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into an ID, typed fields and `is_valid`, without failing on malformed ones."""
    return ads.parse_click_messages(messages).select(
        "message_id", *ads.CLICK_FIELDS, "is_valid"
    )


def archive_stream(
    stream: DataFrame, folder: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Write each row of a stream exactly once to Parquet files in `<folder>/rows`."""
    writer = stream.writeStream.format("parquet").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return with_trigger(writer, interval).start(f"{folder}/rows")


def print_stream(
    stream: DataFrame, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Print the first rows of each micro-batch to the console for inspection."""
    writer = stream.writeStream.format("console").option("truncate", False)
    return with_trigger(writer, interval).start()


class FilteredClickJob(StreamJob):
    """Base class for jobs that process valid ad clicks from non-blacklisted users.

    `read_blacklist` is called for every micro-batch, because a stream-static join would keep using
    the initial file listing. A failed read stops the stream, since falling back to an empty
    blacklist would let fraudulent clicks through.
    """

    def __init__(
        self, spark: SparkSession, folder: str, read_blacklist: BlacklistReader
    ):
        super().__init__(spark, folder)
        self.read_blacklist = read_blacklist

    def prepare(self, messages: DataFrame) -> DataFrame:
        return ads.get_valid_clicks(messages).drop("payload")

    def passing(self, clicks: DataFrame) -> DataFrame:
        """Filter out clicks from currently blacklisted users."""
        return ads.drop_blacklisted(clicks, self.read_blacklist())


class BlacklistFilter(FilteredClickJob):
    """Write valid clicks from non-blacklisted users to the `sink` table exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_blacklist: BlacklistReader,
        sink: str | None = None,
    ):
        super().__init__(spark, folder, read_blacklist)
        schema = f"message_id BIGINT, received_at TIMESTAMP, {schemas.AD_CLICKS_SCHEMA}"
        self.passed = FolderTable(
            spark, sink or f"{self.folder}/passed_clicks", schema
        ).create()

    def process(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        self.passed.append(self.passing(batch_df), txn_id, rebalance=False)

    def result(self) -> DataFrame:
        return self.passed.read()


class MessageRelay(FilteredClickJob):
    """Forward valid, non-blacklisted messages to `sink` unchanged, or print them if it is None.

    Delivery to a `TextTopic` is exactly-once. Other sinks are at-least-once and may receive a batch
    again after a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_blacklist: BlacklistReader,
        sink: Topic | None,
    ):
        super().__init__(spark, folder, read_blacklist)
        self.sink = sink
        self._receipts = Folder(spark, f"{self.folder}/receipts")
        self._own_receipt: str | None = None

    def prepare(self, messages: DataFrame) -> DataFrame:
        return ads.get_valid_clicks(messages)

    def process(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        allowed_clicks = self.passing(batch_df)
        if self.sink is None:
            for (payload,) in allowed_clicks.select("payload").toLocalIterator():
                print(payload)
        elif isinstance(self.sink, TextTopic):
            self._publish_once(allowed_clicks, f"{txn_id.source}-{txn_id.number}")
        else:
            self.sink.publish(allowed_clicks)

    def result(self) -> DataFrame:
        if self.sink is None:
            return schemas.empty_dataframe(self.spark, "payload STRING")
        return self.sink.payloads()

    def _publish_once(self, messages: DataFrame, receipt_name: str) -> None:
        if not self._receipts.holds(receipt_name):
            # Spark never replays a batch once the next has started, so its receipt can be deleted.
            if self._own_receipt:
                self._receipts.remove(self._own_receipt)
            self._own_receipt = receipt_name
        self.sink.publish_once(messages, self._receipts, receipt_name)


class ClickDeduplicator(StreamJob):
    """Deduplicate clicks, regardless of how late a duplicate arrives."""

    stateful = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.clicks = self.table(
            "clicks", f"{schemas.AD_CLICKS_SCHEMA}, click_date DATE", "click_date"
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return ads.get_valid_clicks(messages).select(*ads.CLICK_FIELDS).dropDuplicates()

    def process(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        self.clicks.append(
            batch_df.withColumn("click_date", to_date("click_time")), txn_id
        )

    def result(self) -> DataFrame:
        return self.clicks.read().drop("click_date")


class DynamicBlacklist(StreamJob):
    """Blacklist users who click one ad `threshold` times in a day, and reject their later clicks.

    Clicks are counted in arrival order, so batches must come in that order. Alongside its clicks,
    each batch contains the running `total` for every user and (date, user, ad) key it updates.
    """

    output_mode = "update"
    stateful = True

    _COUNTED_BY = ["click_date", "user_id", "ad_id"]
    _ARRIVAL = ["received_at", "message_id"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        blacklist: Blacklist,
        threshold: int = 30,
    ):
        if threshold < 1:
            raise ValueError("the threshold must be at least 1")
        super().__init__(spark, folder)
        self.blacklist = blacklist
        self.threshold = threshold
        self.listings = self.table(
            "listings",
            "user_id BIGINT, received_at TIMESTAMP, message_id BIGINT, "
            "click_date DATE, ad_id BIGINT, passed_clicks BIGINT",
        )
        self.refusals = self.table(
            "refusals",
            "user_id BIGINT, refused_clicks BIGINT",
            combine=make_sum_reducer("user_id"),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        clicks = ads.get_valid_clicks(messages).select(
            *self._COUNTED_BY, *self._ARRIVAL
        )
        grouped = clicks.groupingSets(
            [self._COUNTED_BY, ["user_id"]], *self._COUNTED_BY
        )
        return grouped.agg(count("*").alias("total")).unionByName(
            clicks, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        blacklisted_users = self.blacklist.read().union(
            self.listings.read().select("user_id")
        )
        self.listings.append(
            self._new_listings(ads.drop_blacklisted(batch_df, blacklisted_users)),
            txn_id,
        )
        self.refusals.append(self._refused(batch_df, self.listings.read()), txn_id)
        add_to_blacklist(
            self.blacklist, self.listings.read().selectExpr("user_id AS userid")
        )

    def result(self) -> DataFrame:
        listings = self.listings.read().drop("received_at")
        return listings.join(self.refusals.read(), "user_id", "left").fillna(
            0, ["refused_clicks"]
        )

    def _new_listings(self, batch_df: DataFrame) -> DataFrame:
        """Return each user's first click to reach the threshold, and their click count up to it."""
        threshold_ranks = (
            batch_df.groupBy(*self._COUNTED_BY)
            .agg(F.max("total").alias("total"), count("message_id").alias("arrived"))
            .filter(f"ad_id IS NOT NULL AND total >= {self.threshold:d}")
            .selectExpr(
                *self._COUNTED_BY,
                f"greatest({self.threshold:d} - total + arrived, 1) AS place",
            )
        )
        # Only a key's first `threshold` clicks are candidates, so trim hot keys before the shuffle.
        clicks = batch_df.filter("total IS NULL").drop("total")
        earliest_clicks = top_k_per_group(
            clicks, self._COUNTED_BY, self._ARRIVAL, self.threshold, "place"
        )
        threshold_clicks = earliest_clicks.join(
            threshold_ranks, [*self._COUNTED_BY, "place"]
        )
        listings = materialize(
            top_k_per_group(threshold_clicks, ["user_id"], self._ARRIVAL, 1)
        )
        return (
            listings.join(
                batch_df.filter("ad_id IS NULL").select("user_id", "total"), "user_id"
            )
            .join(self._refused(batch_df, listings), "user_id", "left")
            .withColumn("passed_clicks", expr("total - coalesce(refused_clicks, 0)"))
        )

    def _refused(self, batch_df: DataFrame, listings: DataFrame) -> DataFrame:
        """Count each user's clicks in the batch that follow the click that blacklisted them."""
        arrival_key = struct(*self._ARRIVAL)
        cutoffs = listings.select("user_id", arrival_key.alias("cutoff"))
        return (
            lookup_join(batch_df.filter("total IS NULL"), cutoffs, "user_id")
            .filter(arrival_key > col("cutoff"))
            .groupBy("user_id")
            .agg(count("*").alias("refused_clicks"))
        )
