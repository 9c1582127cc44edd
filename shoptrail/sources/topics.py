"""Sources and sinks for ad-click messages, read as `message_id`, `received_at` and `payload`.

A topic is configured by one setting: `kafka://<servers>/<topic>`, `log:<folder>` for Parquet files
of logged messages, or a plain folder of text files with one message per line.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.runtime import get_settings_by_prefix
from shoptrail.sources.files import Folder

KAFKA_PREFIX = "kafka://"
LOG_PREFIX = "log:"
# Session settings under this prefix, such as maxOffsetsPerTrigger, become connector options.
KAFKA_SETTINGS_PREFIX = "spark.shoptrail.topic."


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, topic: str):
        self.spark = spark
        self.topic = topic
        self.options = {
            **get_settings_by_prefix(spark, KAFKA_SETTINGS_PREFIX),
            "kafka.bootstrap.servers": bootstrap_servers,
        }

    def publish(self, messages: DataFrame) -> None:
        """Publish each `payload` without a key. Task retries can produce duplicates."""
        writer = messages.selectExpr("payload AS value").write.format("kafka")
        writer.options(topic=self.topic, **self.options).save()

    def payloads(self) -> DataFrame:
        """Return the `payload` column of all messages."""
        return self.read().select("payload")

    def read(self) -> DataFrame:
        """Read all messages retained in the topic."""
        reader = self.spark.read.format("kafka").options(
            subscribe=self.topic, **self.options
        )
        return self.as_messages(reader.load())

    def read_stream(self) -> DataFrame:
        """Stream messages from the latest offsets, or resume from the query's checkpoint."""
        reader = self.spark.readStream.format("kafka").option(
            "startingOffsets", "latest"
        )
        return self.as_messages(
            reader.options(subscribe=self.topic, **self.options).load()
        )

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, deriving the ID from the partition and offset."""
        return records.selectExpr(
            "shiftleft(bigint(`partition`), 48) + `offset` AS message_id",
            "`timestamp` AS received_at",
            "string(value) AS payload",
        )


class TextTopic:
    """A topic backed by a folder of text files, for running without a broker."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def publish(self, messages: DataFrame) -> None:
        """Append each `payload` as a line."""
        messages.select("payload").write.mode("append").text(self.folder)

    def publish_once(
        self, messages: DataFrame, receipts: Folder, receipt_name: str
    ) -> None:
        """Publish a batch idempotently, resuming an interrupted attempt if there is one.

        Files are written to a hidden staging folder, whose name is recorded in a receipt, and then
        moved into place. The receipt is the commit marker: once it exists, `messages` is ignored.
        """
        folder = Folder(self.spark, self.folder)
        is_first_attempt = not receipts.holds(receipt_name)
        if is_first_attempt:
            staging_dir = f"_staged-{uuid.uuid4().hex}"
            messages.select("payload").write.text(f"{folder.path}/{staging_dir}")
            receipts.publish_text(receipt_name, staging_dir)
        else:
            staging_dir = receipts.read_text(receipt_name)
        for file_name in folder.names(staging_dir, "part-"):
            folder.move(f"{staging_dir}/{file_name}", file_name)
        if is_first_attempt:
            folder.remove(staging_dir)

    def payloads(self) -> DataFrame:
        """Return the `payload` of all messages, read directly from the text files."""
        return self.spark.read.text(self.folder).toDF("payload")

    def read(self) -> DataFrame:
        """Read all messages in the folder."""
        return self._as_messages(self.spark.read.text(self.folder))

    def read_stream(self) -> DataFrame:
        """Stream messages from files as they arrive."""
        return self._as_messages(self.spark.readStream.text(self.folder))

    @staticmethod
    def _as_messages(lines: DataFrame) -> DataFrame:
        """Convert lines to messages with IDs that increase within a file, even across splits.

        An ID is the sum of the file name's hash, the split's byte offset and the row number within
        the split. Streams have no row number expression, so it is computed over Arrow batches.
        """

        def add_row_numbers(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_split, row_offset = None, 0
            for batch in batches:
                ids = batch["message_id"].to_numpy().copy()
                for split_ids in np.split(ids, np.flatnonzero(np.diff(ids)) + 1):
                    current_split, row_offset = split_ids[0], (
                        row_offset if split_ids[0] == current_split else 0
                    )
                    split_ids += row_offset + np.arange(len(split_ids))
                    row_offset += len(split_ids)
                yield batch.set_column(0, "message_id", pa.array(ids))

        # Only a file's first split contains a line that starts exactly at the split's offset.
        offset = "_metadata.file_block_start + int(_metadata.file_block_start > 0)"
        return lines.selectExpr(
            f"shiftright(xxhash64(_metadata.file_name), 1) + {offset} AS message_id",
            "_metadata.file_modification_time AS received_at",
            "value AS payload",
        ).mapInArrow(add_row_numbers, schemas.AD_MESSAGES_SCHEMA)


class LandingFolder:
    """A landing folder for Parquet files with a fixed schema."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str = schemas.AD_MESSAGES_SCHEMA
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def publish(self, df: DataFrame) -> None:
        """Append rows as new Parquet files."""
        schemas.enforce_schema(df, self.schema).write.mode("append").parquet(
            self.folder
        )

    def payloads(self) -> DataFrame:
        """Return the `payload` column of all messages."""
        return self.read().select("payload")

    def read(self) -> DataFrame:
        """Read all rows in the folder."""
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def read_stream(self) -> DataFrame:
        """Stream rows from files as they arrive."""
        return self.spark.readStream.schema(self.schema).parquet(self.folder)


Topic = KafkaTopic | TextTopic | LandingFolder


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Return the topic implementation that matches `uri`."""
    if uri.startswith(KAFKA_PREFIX):
        bootstrap_servers, _, topic = uri.removeprefix(KAFKA_PREFIX).partition("/")
        if not bootstrap_servers or not topic:
            raise ValueError(f"expected {KAFKA_PREFIX}<servers>/<topic>, got {uri!r}")
        return KafkaTopic(spark, bootstrap_servers, topic)
    if uri.startswith(LOG_PREFIX):
        return LandingFolder(spark, uri.removeprefix(LOG_PREFIX))
    return TextTopic(spark, uri)
