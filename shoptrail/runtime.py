"""Spark session settings and shared scratch storage for intermediate tables."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.files import Folder

# Required for correct results and skew handling; set on every session that opens a shop.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Apply per-group top-k limits before the shuffle, regardless of k.
    "spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1),
}

# Applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # The JVM never JIT-compiles longer methods, so such stages are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # 1 MB of compressed log is about 80,000 rows to parse, enough to justify a task.
    "spark.sql.files.openCostInBytes": "1m",
    # The default INT96 encoding has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Defaults for sessions created by this package.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and micro-batch jobs reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

T = TypeVar("T")

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and preferred settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "shoptrail", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from spark-submit or `settings`."""
    builder = SparkSession.builder.appName(app_name)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def fork_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create an isolated session with a copy of `spark`'s config, overridden by `settings`."""
    fork = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **(settings or {}),
    }.items() - fork.conf.getAll.items():
        fork.conf.set(key, value)
    return fork


def get_settings_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with `prefix`, with the prefix removed."""
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results once all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    path = f"{shared_folder(spark)}/shoptrail-{label}-{uuid.uuid4().hex}"
    Folder(spark, path).create_until_exit()
    return path


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back with `reader`, or else the same session.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it gives the planner
    accurate size statistics and allows column pruning downstream.
    """
    spark = reader or rows.sparkSession
    folder = scratch_folder(spark, "table")
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    rows.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _table_folders[materialized_df] = folder
    return materialized_df


def release_materialized(df: DataFrame) -> None:
    """Delete the files of a DataFrame returned by `materialize`. It must not be read afterwards."""
    Folder(df.sparkSession, _table_folders.pop(df)).remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` created inside the block.

    Long-running applications, such as streaming jobs, would otherwise accumulate them.
    """
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            Folder(spark, folder).remove()
