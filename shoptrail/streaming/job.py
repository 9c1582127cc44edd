"""Base class and helpers for streaming jobs: checkpointing, triggers and exactly-once writes.

The jobs accept arbitrarily late data, so none uses a watermark. State that grows with traffic is
kept in Spark's RocksDB state store, where a micro-batch accesses only its own keys. Each write is
tagged with its batch's transaction ID, so replays after a failure are idempotent.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.runtime import configure, fork_session, materialize, scratch_scope
from shoptrail.sources.folder_table import FolderTable, TransactionId

DEFAULT_INTERVAL = "5 seconds"
# Number of state store partitions, fixed when a job first starts. Defaults to one per core.
STATE_PARTITIONS_SETTING = "spark.shoptrail.statePartitions"

# Defaults for stateful jobs. Values set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger, or an available-now trigger if `interval` is None."""
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables in `folder`, on shared storage."""

    output_mode = "append"
    # Whether `prepare` uses Spark's state store.
    stateful = False
    # Overrides STATE_PARTITIONS_SETTING, for jobs whose state stays small.
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder)

    def table(
        self, name: str, schema: str, partition_col: str | None = None, **options
    ) -> FolderTable:
        """Return a table in the job's folder, creating it if it does not exist."""
        return FolderTable(
            self.spark, f"{self.folder}/{name}", schema, partition_col, **options
        ).create()

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `process`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        """Apply one micro-batch to the job's tables. May be retried with the same `txn_id`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(
        self, *streams: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        prepared = self.prepare(*streams)
        writer = (
            (self._in_own_session(prepared) if self.stateful else prepared)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        return with_trigger(writer, interval).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams, interval=None).awaitTermination()

    def _in_own_session(self, stream: DataFrame) -> DataFrame:
        """Bind the stream to a forked session so its state settings do not affect other queries."""
        conf = self.spark.conf
        num_cores = self.spark.sparkContext.defaultParallelism
        settings = {
            key: conf.get(key, default) for key, default in _STATE_SETTINGS.items()
        }
        num_partitions = (
            self.state_partitions
            or conf.get(STATE_PARTITIONS_SETTING, None)
            or num_cores
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
        view_name = f"stream_{uuid.uuid4().hex}"
        stream.createGlobalTempView(view_name)
        try:
            return fork_session(self.spark, settings).table(f"global_temp.{view_name}")
        finally:
            self.spark.catalog.dropGlobalTempView(view_name)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so batch IDs from a new checkpoint are not
        # mistaken for batches that were already committed.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(self.spark):
            # Spark commits state only if the batch is fully consumed, even on a replay.
            input_df = materialize(batch_df, self.spark) if self.stateful else batch_df
            self.process(input_df, TransactionId(query_id, batch_id))


def make_sum_reducer(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that groups a DataFrame by `keys` and sums all other columns."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sum_exprs)

    return sum_by_key


def upsert_counts(
    table: FolderTable, counts: DataFrame, keys: Sequence[str], txn_id: TransactionId
) -> list[date]:
    """Insert new keys, increment existing counts and return the affected partition dates."""
    counts = materialize(counts)
    affected_dates = table.days_of(counts)
    table.merge(counts, make_sum_reducer(*keys), txn_id, affected_dates)
    return affected_dates
