"""Run vectorized functions on Arrow batches inside Spark tasks."""

import ctypes
import io
import sys
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.runtime import scratch_folder
from shoptrail.sources.files import Folder

Columns = Sequence[Sequence | pa.Array]

# The kernels use tens of bytes per byte of text, so capping the batch size bounds worker memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 2**20
_PACKAGE = Path(__file__).resolve().parents[1]
_supplied_contexts = weakref.WeakSet()
_supplying = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and distribute this package to current and future executors."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    # If the package is not a directory, it came from an archive that Spark already distributed.
    with _supplying:
        if spark.sparkContext not in _supplied_contexts and _PACKAGE.is_dir():
            _distribute_package(spark)
            _supplied_contexts.add(spark.sparkContext)


def _distribute_package(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    folder = Folder(spark, scratch_folder(spark, "code"))
    name = f"{_PACKAGE.name}-for-tasks.zip"
    folder.publish(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")


def release_memory() -> None:
    """Return freed memory to the OS after a task, since a reused worker would otherwise keep it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. `func` must yield columns in `schema` order."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(df: DataFrame, func: Callable[..., Columns], schema: str) -> DataFrame:
    """Apply `func` to each batch's columns. `func` must return columns in `schema` order."""
    return map_partitions(
        df, lambda batches: (func(*batch.columns) for batch in batches), schema
    )
