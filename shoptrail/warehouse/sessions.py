"""Update stored session summaries incrementally, without rereading old actions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from shoptrail.analytics.sessions import VISIT_LENGTH_EXPR, summary_merge_aggregates
from shoptrail.operators.ranking import latest_per_key
from shoptrail.sources.files import Folder
from shoptrail.sources.folder_table import TransactionId
from shoptrail.sources.topics import LandingFolder
from shoptrail.streaming.job import StreamJob

_SPAN_FIELDS = "user_id BIGINT, start_time TIMESTAMP, end_time TIMESTAMP"
_FACTS_SCHEMA = f"session_id STRING, kind STRING, value STRING, {_SPAN_FIELDS}, step_length BIGINT, run INT"
_SESSIONS_SCHEMA = (
    f"session_id STRING, {_SPAN_FIELDS}, visit_length BIGINT, step_length BIGINT, "
    "keyword_count BIGINT, category_count BIGINT, last_run INT, version BIGINT"
)


class SessionTable(StreamJob):
    """Session summaries with exact distinct keyword and category counts, stored in `folder`.

    Each run is pre-aggregated into per-session facts: its step count, and each keyword and category.
    Spark's state store deduplicates the facts and aggregates them by session, and only changed
    sessions are written. Cost therefore scales with the size of the run, not the full history.
    """

    output_mode = "update"
    stateful = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._facts = LandingFolder(spark, f"{folder}/facts", _FACTS_SCHEMA)
        self._finished = Folder(spark, f"{folder}/finished")
        keep_latest = partial(latest_per_key, key="session_id", version="version")
        self._sessions = self.table("sessions", _SESSIONS_SCHEMA, combine=keep_latest)

    def merge(self, actions: DataFrame, run_number: int) -> None:
        """Merge a numbered batch of actions, skipping it if that run has already completed."""
        run_name = f"run-{run_number:d}"
        if self._finished.holds(run_name):
            return
        facts_expr = f"""stack(3,
            'steps', '{run_name}', 'keyword', search_keyword, 'category', string(click_category_id)
        ) AS (kind, value)"""
        self._facts.publish(
            actions.selectExpr("session_id", "user_id", "action_time", facts_expr)
            .filter("value IS NOT NULL")
            .groupBy("session_id", "kind", "value")
            .agg(
                expr("min(user_id) AS user_id"),
                expr("min(action_time) AS start_time"),
                expr("max(action_time) AS end_time"),
                expr("count_if(kind = 'steps') AS step_length"),
                lit(run_number).alias("run"),
            )
        )
        self.catch_up(self._facts.read_stream())
        self._finished.publish_text(run_name, "")

    def prepare(self, facts: DataFrame) -> DataFrame:
        return (
            facts.dropDuplicates(["session_id", "kind", "value"])
            .groupBy("session_id")
            .agg(
                *summary_merge_aggregates(),
                expr("count_if(kind = 'keyword') AS keyword_count"),
                expr("count_if(kind = 'category') AS category_count"),
                expr("max(run) AS last_run"),
                expr("count(*) AS version"),
            )
        )

    def process(self, batch: DataFrame, transaction_id: TransactionId) -> None:
        self._sessions.append(batch.selectExpr("*", VISIT_LENGTH_EXPR), transaction_id)

    def result(self) -> DataFrame:
        """Return the stored sessions, equivalent to a full recompute over all merged actions."""
        return self._sessions.read().drop("version")
