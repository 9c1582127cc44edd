"""Replay a stored log through a streaming job, to backfill its tables or to test it."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_date, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.parsing import parse_date
from shoptrail.operators.splits import split_evenly
from shoptrail.runtime import scratch_folder
from shoptrail.sources.topics import LandingFolder
from shoptrail.streaming.job import StreamJob


def split_message_log(messages: DataFrame, num_batches: int = 3) -> list[DataFrame]:
    """Split the ad-click log into batches of similar size, ordered by arrival time."""
    return split_evenly(messages, unix_seconds("received_at"), num_batches)


def split_action_log(raw_actions: DataFrame, num_batches: int = 3) -> list[DataFrame]:
    """Split the raw action log into batches of similar size, ordered by log date."""
    return split_evenly(raw_actions, unix_date(parse_date("action_date")), num_batches)


def create_landing_folder(df: DataFrame) -> LandingFolder:
    """Create an empty temporary landing folder with the schema of `df`."""
    spark = df.sparkSession
    return LandingFolder(spark, scratch_folder(spark, "inbox"), df.schema.toDDL())


def replay(job: StreamJob, *batches_per_stream: Sequence[DataFrame]) -> DataFrame:
    """Write each batch to a landing folder, run the job on it, and return the final result.

    Pass one sequence of batches per input stream. The job stops after each batch and resumes from
    its checkpoint for the next.
    """
    landing_folders = [
        create_landing_folder(batches[0]) for batches in batches_per_stream
    ]
    for current_batches in zip(*batches_per_stream, strict=True):
        for folder, batch_df in zip(landing_folders, current_batches):
            folder.publish(batch_df)
        job.catch_up(*(folder.read_stream() for folder in landing_folders))
    return job.result()


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query and stop it on exit, even if the block raises."""
    try:
        yield query
    finally:
        query.stop()


def wait_until_processed(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that arrived before this call."""
    # The first call can return early if a poll listed the folder just before the files arrived.
    query.processAllAvailable()
    query.processAllAvailable()
