"""Load actions into event-date partitions, including late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    sha2,
    struct,
    to_date,
    to_json,
    unhex,
)

from shoptrail import schemas
from shoptrail.analytics.actions import is_valid, cast_actions
from shoptrail.operators.joins import filter_new_rows
from shoptrail.runtime import materialize, release_materialized
from shoptrail.sources.folder_table import FolderTable, TransactionId


class EventDayTable:
    """A table of valid, deduplicated actions in `folder`, partitioned by `event_date`."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"event_date DATE, {schemas.TYPED_ACTIONS_SCHEMA}, raw_digest BINARY"
        self.actions = FolderTable(
            spark, f"{folder}/actions", schema, "event_date"
        ).create()
        self._receipts = FolderTable(
            spark, f"{folder}/receipts", "event_date DATE, received BIGINT"
        ).create()

    def load(self, raw_actions: DataFrame, run_id: str) -> None:
        """Append the valid rows that are not stored yet. Does nothing if `run_id` has completed.

        Rows are duplicates if all raw columns match, so each is stored with a SHA-256 digest of its
        raw values. Only partitions for the incoming dates are read, and nothing is rewritten.
        Rows for a new partition are shuffled only once, for deduplication.
        """
        txn_id = TransactionId(run_id)
        if self._receipts.holds(txn_id):
            return
        valid_df = schemas.enforce_schema(
            raw_actions, schemas.RAW_ACTIONS_SCHEMA
        ).filter(is_valid())
        event_date = to_date(expr("try_cast(action_time AS TIMESTAMP)"))
        incoming_df = materialize(valid_df.withColumn("event_date", event_date))
        existing_df = self.actions.read(self.actions.days_of(incoming_df))
        in_existing_partition = col("event_date").isin(
            self.actions.days_of(existing_df)
        )
        new_partitions_df = _deduplicate_actions(
            incoming_df.filter(~in_existing_partition)
        )
        late_df = _deduplicate_actions(incoming_df.filter(in_existing_partition))
        inserts_df = new_partitions_df.unionByName(
            filter_new_rows(late_df, existing_df, ["raw_digest"])
        )
        self.actions.append(inserts_df, txn_id, rebalance=False)
        received_counts = incoming_df.groupBy("event_date").agg(
            count("*").alias("received")
        )
        self._receipts.append(received_counts, txn_id)
        release_materialized(incoming_df)

    def daily_report(self) -> DataFrame:
        """Count stored rows, rows logged on a later day and dropped duplicates per event date."""
        stored_counts = (
            self.actions.read()
            .groupBy("event_date")
            .agg(
                count("*").alias("stored_rows"),
                expr("count_if(action_date > event_date) AS late_rows"),
            )
        )
        received_counts = (
            self._receipts.read()
            .groupBy("event_date")
            .agg(F.sum("received").alias("all"))
        )
        return stored_counts.join(received_counts, "event_date").selectExpr(
            *stored_counts.columns, "`all` - stored_rows AS repeats_dropped"
        )


def _deduplicate_actions(df: DataFrame) -> DataFrame:
    """Deduplicate and cast raw rows. Digests do not compress, so add them after the shuffle."""
    raw_json = to_json(struct(*df.drop("event_date").columns))
    deduplicated_df = df.distinct().withColumn("raw_digest", unhex(sha2(raw_json, 256)))
    return cast_actions(deduplicated_df)
