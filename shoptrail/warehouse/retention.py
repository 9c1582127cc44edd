"""Keep the action store small by archiving each old session as a single summary row."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, collect_set, expr, lit, to_date

from shoptrail import schemas
from shoptrail.analytics.sessions import summarize_sessions
from shoptrail.operators.joins import filter_by_key, filter_new_rows
from shoptrail.runtime import materialize, scratch_scope
from shoptrail.sources.folder_table import FolderTable

_ARCHIVE_SCHEMA = (
    "start_date DATE, session_id STRING, user_id BIGINT, start_time TIMESTAMP, "
    "visit_length BIGINT, step_length BIGINT"
)


class ActionStore:
    """Valid actions partitioned by date under `store`, with expired sessions under `archive`."""

    def __init__(self, spark: SparkSession, store: str, archive: str):
        self.spark = spark
        self.actions = FolderTable(
            spark, store, schemas.TYPED_ACTIONS_SCHEMA, "action_date"
        ).create()
        self.archive = FolderTable(
            spark, archive, _ARCHIVE_SCHEMA, "start_date"
        ).create()

    def expire(self, cutoff: date) -> list[str]:
        """Archive sessions logged entirely before `cutoff` and delete their actions.

        Only affected partitions are rewritten. Archiving runs first and is idempotent, so an
        interrupted run can be safely retried. Returns the result of `FolderTable.reclaim`.
        """
        with scratch_scope(self.spark):
            action_dates = collect_set("action_date").alias("days")
            expired = materialize(
                summarize_sessions(self.actions.read(), action_dates)
                .filter(array_max("days") < cutoff)
                .withColumn("start_date", to_date("start_time"))
            )
            days = self.actions.days_of(
                expired.selectExpr("explode(days) AS action_date")
            )
            if days:
                archived = self.archive.read(self.archive.days_of(expired))
                self.archive.append(
                    filter_new_rows(expired, archived, ["session_id", "start_time"])
                )
                retained = filter_by_key(
                    self.actions.read(days), expired.select("session_id"), False
                )
                self.actions.replace(retained, days=days)
        return self.actions.reclaim()

    def daily_report(self) -> DataFrame:
        """Return archived and live session and action counts, plus archived seconds, per start date."""
        live = summarize_sessions(self.actions.read()).withColumn("live", lit(True))
        archived = self.archive.read().withColumn("live", lit(False))
        return (
            live.unionByName(archived, allowMissingColumns=True)
            .groupBy(to_date("start_time").alias("start_date"))
            .agg(
                expr("count_if(NOT live) AS archived_sessions"),
                expr("sum(if(live, 0, step_length)) AS archived_steps"),
                expr("sum(if(live, 0, visit_length)) AS archived_seconds"),
                expr("count_if(live) AS live_sessions"),
                expr("sum(if(live, step_length, 0)) AS live_actions"),
            )
        )
