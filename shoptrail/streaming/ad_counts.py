"""Streaming jobs that maintain ad-click counts, excluding blacklisted users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, date_trunc, desc, expr, window

from shoptrail import schemas
from shoptrail.analytics import ads
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.runtime import materialize
from shoptrail.sources.folder_table import TransactionId
from shoptrail.streaming.ad_filter import BlacklistReader, FilteredClickJob
from shoptrail.streaming.job import upsert_counts, make_sum_reducer


class UserClickCounts(FilteredClickJob):
    """Count clicks per date, user and ad. Each micro-batch appends one row per key it contains."""

    def __init__(
        self, spark: SparkSession, folder: str, read_blacklist: BlacklistReader
    ):
        super().__init__(spark, folder, read_blacklist)
        sum_by_key = make_sum_reducer("click_date", "user_id", "ad_id")
        self.counts = self.table(
            "counts", schemas.CLICK_COUNTS_SCHEMA, "click_date", combine=sum_by_key
        )

    def process(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        self.counts.append(self.passing(ads.count_user_clicks(batch_df)), txn_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class HourlyClickCounts(FilteredClickJob):
    """Count clicks per ad in hourly windows that close `grace_minutes` after the hour ends.

    Lateness is based on broker ingestion time rather than processing time, so a backlog or a
    restart never changes a closed window. Late clicks are counted separately and stored in the
    `late_clicks` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_blacklist: BlacklistReader,
        grace_minutes: int = 10,
    ):
        super().__init__(spark, folder, read_blacklist)
        self.grace_minutes = grace_minutes
        self.counts = self.table(
            "counts",
            "click_date DATE, hour_start TIMESTAMP, ad_id BIGINT, "
            "on_time_clicks BIGINT, late_clicks BIGINT",
            "click_date",
        )
        self.late_clicks = self.table(
            "late_clicks",
            f"message_id BIGINT, received_at TIMESTAMP, {schemas.AD_CLICKS_SCHEMA}",
        )

    def process(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        keys = ["click_date", "hour_start", "ad_id"]
        cutoff_expr = f"hour_start + INTERVAL {60 + self.grace_minutes:d} MINUTES"
        clicks = materialize(
            self.passing(batch_df)
            .withColumn("hour_start", date_trunc("HOUR", "click_time"))
            .withColumn("is_late", expr(f"received_at > {cutoff_expr}"))
        )
        counts = clicks.groupBy(*keys).agg(
            expr("count_if(NOT is_late) AS on_time_clicks"),
            expr("count_if(is_late) AS late_clicks"),
        )
        self.late_clicks.append(clicks.filter("is_late"), txn_id)
        upsert_counts(self.counts, counts, keys, txn_id)

    def result(self) -> DataFrame:
        return self.counts.read().drop("click_date")


class ProvinceTopAds(FilteredClickJob):
    """Maintain the top `k` ads by click count per date and province."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_blacklist: BlacklistReader,
        k: int = 3,
    ):
        super().__init__(spark, folder, read_blacklist)
        self.k = k
        group_ddl = "click_date DATE, province BIGINT"
        counts_ddl = "ad_id BIGINT, click_count BIGINT"
        self.counts = self.table("counts", f"{group_ddl}, {counts_ddl}", "click_date")
        self.leaders = self.table(
            "leaders", f"{group_ddl}, rank_no INT, {counts_ddl}", "click_date"
        )

    def process(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        group_keys = ["click_date", "province"]
        counts = (
            self.passing(batch_df)
            .groupBy(*group_keys, "ad_id")
            .agg(count("*").alias("click_count"))
        )
        affected_dates = upsert_counts(
            self.counts, counts, [*group_keys, "ad_id"], txn_id
        )
        order_by = [desc("click_count"), "ad_id"]
        self.leaders.replace(
            top_k_per_group(
                self.counts.read(affected_dates), group_keys, order_by, self.k
            ),
            txn_id,
            affected_dates,
        )

    def result(self) -> DataFrame:
        return self.leaders.read()


class ClickTrend(FilteredClickJob):
    """Count clicks per ad in windows of `window_duration` that slide by `slide_duration`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_blacklist: BlacklistReader,
        window_duration: str = "1 hour",
        slide_duration: str = "10 minutes",
    ):
        super().__init__(spark, folder, read_blacklist)
        self.window = window("click_time", window_duration, slide_duration)
        self.counts = self.table(
            "counts",
            "start_date DATE, window_start TIMESTAMP, window_end TIMESTAMP, "
            "ad_id BIGINT, click_count BIGINT",
            "start_date",
        )

    def process(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        counts = (
            self.passing(batch_df)
            .groupBy(self.window, "ad_id")
            .count()
            .selectExpr(
                "to_date(window.start) AS start_date",
                "window.start AS window_start",
                "window.end AS window_end",
                "ad_id",
                "count AS click_count",
            )
        )
        upsert_counts(
            self.counts,
            counts,
            ["start_date", "window_start", "window_end", "ad_id"],
            txn_id,
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("start_date")
