"""Detect conversions with a stream-stream join of ad clicks and actions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, to_date

from shoptrail.analytics.actions import IS_ORDER, get_valid_actions
from shoptrail.analytics.ads import get_valid_clicks
from shoptrail.functions.times import time_bucket
from shoptrail.sources.folder_table import TransactionId
from shoptrail.streaming.job import StreamJob

# Salt buckets for the join key: a user's clicks are spread across them, orders replicated to all.
_NUM_BUCKETS = 4


class AdConversions(StreamJob):
    """Find the distinct ad clicks followed by an order from the same user within `seconds`.

    Start the job with the message stream and the raw action stream; one checkpoint covers both. The
    join key includes the user and a time bucket of `seconds`, so a new row is compared only with
    the state for that key. Orders are deduplicated per user and second to bound matches per click.
    """

    stateful = True

    def __init__(self, spark: SparkSession, folder: str, seconds: int = 1800):
        if seconds < 1:
            raise ValueError("the time to convert must be at least a second")
        super().__init__(spark, folder)
        self.seconds = seconds
        self.conversions = self.table(
            "conversions",
            "message_id BIGINT, user_id BIGINT, ad_id BIGINT, click_time TIMESTAMP, day DATE",
            "day",
        )

    def prepare(self, messages: DataFrame, raw_actions: DataFrame) -> DataFrame:
        click_cols = ["message_id", "user_id", "ad_id", "click_time"]
        clicks = get_valid_clicks(messages).select(
            *click_cols,
            time_bucket("click_time", self.seconds).alias("stretch"),
            expr(f"pmod(hash(message_id), {_NUM_BUCKETS}) AS lane"),
        )
        order_bucket = time_bucket("action_time", self.seconds)
        orders = (
            get_valid_actions(raw_actions)
            .filter(f"{IS_ORDER} AND user_id IS NOT NULL")
            .select("user_id", "action_time")
            .dropDuplicates()
            .withColumn("stretch", explode(array(order_bucket, order_bucket - 1)))
            .withColumn("lane", expr(f"explode(sequence(0, {_NUM_BUCKETS - 1}))"))
        )
        deadline_expr = f"click_time + INTERVAL {self.seconds:d} SECONDS"
        return (
            clicks.join(orders, ["user_id", "stretch", "lane"])
            .filter(f"action_time BETWEEN click_time AND {deadline_expr}")
            .select(*click_cols)
            .dropDuplicates()
        )

    def process(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        self.conversions.append(
            batch_df.withColumn("day", to_date("click_time")), txn_id
        )

    def result(self) -> DataFrame:
        return self.conversions.read().drop("day")
