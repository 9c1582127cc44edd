"""Streaming jobs over the raw action log."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    to_date,
    when,
)

from shoptrail import schemas
from shoptrail.analytics import categories
from shoptrail.analytics.actions import (
    ACTION_TYPE_CONDITIONS,
    get_rejected_actions,
    get_valid_actions,
)
from shoptrail.analytics.sessions import unpivot_counters, summarize_sessions
from shoptrail.functions.buckets import BUCKETS, TOTAL_COUNTER
from shoptrail.runtime import run_in_parallel
from shoptrail.sources.folder_table import TransactionId
from shoptrail.streaming.job import StreamJob, upsert_counts


class ActionIngest(StreamJob):
    """Ingest valid actions into a typed, date-partitioned table and quarantine the rest as is."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.actions = self.table(
            "actions", schemas.TYPED_ACTIONS_SCHEMA, "action_date"
        )
        self.quarantine = self.table("quarantine", schemas.RAW_ACTIONS_SCHEMA)

    def process(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        run_in_parallel(
            self.spark,
            [
                lambda: self.actions.append(get_valid_actions(batch_df), txn_id),
                lambda: self.quarantine.append(get_rejected_actions(batch_df), txn_id),
            ],
        )

    def result(self) -> DataFrame:
        """Return daily counts of actions, distinct sessions and each action type."""
        return (
            self.actions.read()
            .groupBy("action_date")
            .agg(
                count("*").alias("action_count"),
                count_distinct("session_id").alias("sessions"),
                *(
                    expr(f"count_if({condition}) AS {action_type}_count")
                    for action_type, condition in ACTION_TYPE_CONDITIONS.items()
                ),
            )
        )


class LiveSessionCounters(StreamJob):
    """Maintain the 16 session counters incrementally. Sessions never expire.

    A streaming aggregation tracks each session's start time, end time and step count. Duration and
    step count never decrease, so a session crosses each bucket's lower bound at most once. Each
    crossing increments that bucket's counter and decrements the previous bucket's.
    """

    output_mode = "update"
    stateful = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counters = self.table("counters", "counter STRING, sessions BIGINT")

    def prepare(self, raw_actions: DataFrame) -> DataFrame:
        reached_labels = [lit(TOTAL_COUNTER)] + [
            when(col(metric) >= lower_bound, label)
            for metric, buckets in BUCKETS.items()
            for label, lower_bound, _ in buckets
        ]
        return (
            summarize_sessions(get_valid_actions(raw_actions))
            .select("session_id", explode(array(*reached_labels)).alias("reached"))
            .dropna()
            .dropDuplicates()
        )

    def process(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        label_groups = [
            [TOTAL_COUNTER],
            *([label for label, *_ in buckets] for buckets in BUCKETS.values()),
        ]
        delta_exprs = [
            f"count_if(reached = '{label}') - count_if(reached = '{next_label}') AS `{label}`"
            for labels in label_groups
            for label, next_label in pairwise([*labels, ""])
        ]
        upsert_counts(
            self.counters,
            unpivot_counters(batch_df.selectExpr(*delta_exprs)),
            ["counter"],
            txn_id,
        )

    def result(self) -> DataFrame:
        return self.counters.read()


class LiveTopCategories(StreamJob):
    """Maintain the top `k` categories per event date.

    The streaming aggregation keeps one state row per date and category regardless of traffic, so
    it needs no watermark and every micro-batch can recompute the full ranking.
    """

    output_mode = "complete"
    stateful = True
    state_partitions = 8

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        super().__init__(spark, folder)
        self.k = k
        self.leaders = self.table(
            "leaders",
            "event_date DATE, rank_no INT, category_id BIGINT, "
            "click_count BIGINT, order_count BIGINT, pay_count BIGINT",
        )

    def prepare(self, raw_actions: DataFrame) -> DataFrame:
        actions = get_valid_actions(raw_actions).withColumn(
            "event_date", to_date("action_time")
        )
        return categories.count_category_actions(actions, ["event_date"])

    def process(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        self.leaders.replace(
            categories.select_top_categories(batch_df, ["event_date"], self.k), txn_id
        )

    def result(self) -> DataFrame:
        return self.leaders.read()
