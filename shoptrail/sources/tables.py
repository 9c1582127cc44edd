"""Result tables in a store selected by one setting: a JDBC URL, `catalog:<database>` or a folder."""

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from shoptrail.runtime import (
    is_single_process,
    materialize,
    scratch_folder,
    get_settings_by_prefix,
)
from shoptrail.schemas import SchemaMismatch, enforce_schema, empty_dataframe
from shoptrail.sources.files import Folder
from shoptrail.sources.folder_table import FolderTable

CATALOG_PREFIX = "catalog:"
# Session settings under this prefix, such as user and password, become JDBC options.
JDBC_SETTINGS_PREFIX = "spark.shoptrail.jdbc."
# Config key for a database in which trial runs may create and overwrite tables.
SCRATCH_DATABASE_SETTING = "spark.shoptrail.scratchDatabase"

_JDBC_DEFAULTS = {"batchsize": "10000", "fetchsize": "10000", "numPartitions": "16"}
_ROWS_PER_CONNECTION = 100_000
_RANGE_TYPES = ("bigint", "int", "decimal", "timestamp")


class JdbcTable:
    """A table in a relational database. Connection and SQL errors propagate to the caller.

    Each task commits separately, so writes are not atomic, and a task that fails just after
    committing writes duplicates when retried. Use a folder store where that matters.
    """

    def __init__(self, spark: SparkSession, url: str, name: str, schema: str):
        self.spark = spark
        self.schema = schema
        session_options = get_settings_by_prefix(spark, JDBC_SETTINGS_PREFIX)
        self._options = {
            **_JDBC_DEFAULTS,
            **session_options,
            "url": url,
            "dbtable": name,
        }

    def create(self) -> "JdbcTable":
        """Create an empty table if it does not exist."""
        self._save(empty_dataframe(self.spark, self.schema), "ignore")
        return self

    def read(self) -> DataFrame:
        """Read the table. Raise if it is missing or does not match the declared schema."""
        df = self.as_stored()
        expected_schema = empty_dataframe(self.spark, self.schema).schema
        if missing := set(expected_schema.names) - {
            name.lower() for name in df.columns
        }:
            raise SchemaMismatch(
                f"{self._options['dbtable']} lacks {', '.join(sorted(missing))}"
            )
        try:
            return df.to(expected_schema)
        except AnalysisException as error:
            raise SchemaMismatch(error.getMessage()) from error

    def as_stored(self) -> DataFrame:
        """Read with the stored schema, range-partitioned on the first numeric or timestamp column."""
        df = self._load()
        partition_col = next(
            (name for name, dtype in df.dtypes if dtype.startswith(_RANGE_TYPES)), None
        )
        if partition_col is None:
            return df
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        quoted = dialects.get(self._options["url"]).quoteIdentifier(partition_col)
        bounds_sql = (
            f"SELECT MIN({quoted}) AS low, MAX({quoted}) AS high, COUNT({quoted}) AS n"
        )
        bounds_df = self._load(
            dbtable=f"({bounds_sql} FROM {self._options['dbtable']}) extent"
        )
        low, high, count = bounds_df.selectExpr(
            "string(low)", "string(high)", "bigint(n)"
        ).first()
        num_partitions = min(
            count // _ROWS_PER_CONNECTION + 1, int(self._options["numPartitions"])
        )
        if num_partitions == 1:
            return df
        return self._load(
            partitionColumn=partition_col,
            lowerBound=low,
            upperBound=high,
            numPartitions=num_partitions,
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. `df` is materialized first, so it may be derived from this table."""
        self.insert(enforce_schema(df, self.schema))

    def insert(self, df: DataFrame) -> None:
        """Append rows that already match the stored schema."""
        self._save(materialize(df), "append")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table. `df` is materialized before the existing rows are deleted."""
        self._save(materialize(enforce_schema(df, self.schema)), "overwrite")

    def _load(self, **options) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options | options).load()

    def _save(self, df: DataFrame, mode: str) -> None:
        writer = df.write.format("jdbc").options(**self._options).mode(mode)
        if "task_id" in df.columns:
            # Results are looked up by task_id, and some databases cannot compare unbounded text.
            writer = writer.option("createTableColumnTypes", "task_id VARCHAR(255)")
        writer.save()


class CatalogTable:
    """A Parquet table in the session's catalog, such as a Hive metastore."""

    def __init__(
        self, spark: SparkSession, name: str, schema: str, day: str | None = None
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self._partition_by = [day] if day else []

    def create(self) -> "CatalogTable":
        """Create an empty table if it does not exist."""
        self._save(empty_dataframe(self.spark, self.schema), "ignore")
        return self

    def read(self) -> DataFrame:
        """Read the table, including writes by other applications. Raise if it is missing."""
        return enforce_schema(self.as_stored(), self.schema)

    def as_stored(self) -> DataFrame:
        """Refresh the table and read it with the stored schema."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self.insert(enforce_schema(df, self.schema))

    def insert(self, df: DataFrame) -> None:
        """Append rows that already match the stored schema."""
        self._save(df, "append")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table. `df` is materialized before the existing rows are deleted."""
        self._save(materialize(enforce_schema(df, self.schema)), "overwrite")

    def _save(self, df: DataFrame, mode: str) -> None:
        rebalanced_df = df.hint("rebalance", *self._partition_by)
        rebalanced_df.write.saveAsTable(
            self.name, "parquet", mode, self._partition_by or None
        )


class ParquetTable:
    """A plain, append-only Parquet folder that any tool can read by path."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day: str | None = None
    ):
        self.spark = spark
        self.name = path
        self.schema = schema
        self._partition_by = [day] if day else []

    def create(self) -> "ParquetTable":
        """Create an empty table if it does not exist."""
        if not Folder(self.spark, self.name).names(""):
            self.insert(empty_dataframe(self.spark, self.schema))
        return self

    def read(self) -> DataFrame:
        """Read the table. Raise if it is missing."""
        return enforce_schema(
            self.spark.read.schema(self.schema).parquet(self.name), self.schema
        )

    def as_stored(self) -> DataFrame:
        """Read with the stored schema. Raise if the files have inconsistent columns."""
        df = self.spark.read.parquet(self.name)
        if self.spark.read.parquet(self.name, mergeSchema=True).columns != df.columns:
            raise SchemaMismatch(f"the files of {self.name} have different columns")
        return df

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self.insert(enforce_schema(df, self.schema))

    def insert(self, df: DataFrame) -> None:
        """Append rows that already match the stored schema."""
        rebalanced_df = df.hint("rebalance", *self._partition_by)
        rebalanced_df.write.parquet(self.name, "append", self._partition_by or None)
        for date_col in self._partition_by:
            # An empty partitioned write produces no files, so readers could not infer the schema.
            if not Folder(self.spark, self.name).names("", f"{date_col}="):
                df.drop(date_col).limit(0).write.parquet(
                    f"{self.name}/{date_col}=1970-01-01"
                )


Table = FolderTable | JdbcTable | CatalogTable | ParquetTable


def open_table(spark: SparkSession, store: str, name: str, schema: str) -> Table:
    """Return a handle to the table `name` in `store`, without reading or creating it."""
    if store.startswith("jdbc:"):
        return JdbcTable(spark, store, name, schema)
    if store.startswith(CATALOG_PREFIX):
        return CatalogTable(
            spark, f"{store.removeprefix(CATALOG_PREFIX)}.{name}", schema
        )
    return FolderTable(spark, f"{store}/{name}", schema)


def append_missing(
    table: Table, df: DataFrame, keys: Sequence[str], predicate: Column | str = "true"
) -> None:
    """Append rows whose key is not yet in the table, so that a retry completes a partial write.

    Only existing rows that match `predicate` are checked. The filter is pushed down to the store.
    """
    existing_keys_df = table.create().read().filter(predicate).select(*keys)
    table.append(df.join(existing_keys_df, list(keys), "left_anti"))


def scratch_catalog(spark: SparkSession) -> str:
    """Create a catalog database in scratch storage for trial runs and return its name."""
    name = f"shoptrail_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_folder(spark, 'catalog')}'")
    return name


def scratch_database(spark: SparkSession) -> str:
    """Return a JDBC URL for trial runs of jobs that write to a database.

    Uses `SCRATCH_DATABASE_SETTING` if set, otherwise a new in-memory Derby database. The latter is
    visible only within its own process, so running on a cluster without the setting raises an error.
    """
    configured_url = spark.conf.get(SCRATCH_DATABASE_SETTING, None)
    if configured_url:
        return configured_url
    if is_single_process(spark):
        return f"jdbc:derby:memory:shoptrail{uuid.uuid4().hex};create=true"
    raise RuntimeError(
        f"set {SCRATCH_DATABASE_SETTING} to a JDBC URL that all executors reach"
    )
