"""Append deliveries of actions, users and products to the warehouse tables."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from itertools import pairwise
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date

from shoptrail import schemas
from shoptrail.analytics.actions import get_rejected_actions, get_valid_actions
from shoptrail.functions.parsing import parse_date
from shoptrail.operators.joins import union_all
from shoptrail.operators.splits import split_at
from shoptrail.runtime import configure, run_in_parallel
from shoptrail.shop import ACTION_LOG
from shoptrail.sources.tables import CATALOG_PREFIX, CatalogTable, ParquetTable, Table

INGESTED_TABLES = (ACTION_LOG, "user_info", "product_info")


def load_date(table_name: str) -> Column:
    """Return the date a raw row of `table_name` was logged or loaded, or null if malformed."""
    return (
        parse_date("action_date") if table_name == ACTION_LOG else to_date("loaded_at")
    )


def split_by_load_date(
    df: DataFrame, table_name: str, boundaries: Sequence[date]
) -> list[DataFrame]:
    """Split raw rows of `table_name` by `load_date`; rows with a null date go in the last split.

    The bounds are also applied to the source column so predicate pushdown can skip other days.
    """
    source_col = "action_date" if table_name == ACTION_LOG else "loaded_at"
    *bounded_splits, last_split = split_at(df, load_date(table_name), boundaries)
    filtered_splits = [
        split.filter(
            f"{source_col} < '{end}'"
            + (f" AND {source_col} >= '{start}'" if start else "")
        )
        for split, (start, end) in zip(bounded_splits, pairwise([None, *boundaries]))
    ]
    return [*filtered_splits, last_split]


class Warehouse:
    """Tables in a catalog database, or in a folder if `target` is a path.

    Use `Shop(spark, warehouse.location)` to run reports on them. A folder needs no metastore: each
    table is resolved by name as `<table>.parquet`.
    """

    def __init__(self, spark: SparkSession, target: str):
        def make_table(
            name: str, schema: str, partition_col: str | None = None
        ) -> Table:
            if self.database:
                return CatalogTable(
                    spark, f"{self.database}.{name}", schema, partition_col
                )
            return ParquetTable(
                spark, f"{target}/{name}.parquet", schema, partition_col
            )

        self.spark = configure(spark)
        self.database = None if "/" in target else target.removeprefix(CATALOG_PREFIX)
        self.location = f"{CATALOG_PREFIX}{self.database}" if self.database else target
        self.tables = {
            ACTION_LOG: make_table(
                ACTION_LOG, schemas.TYPED_ACTIONS_SCHEMA, "action_date"
            ),
            "user_info": make_table("user_info", schemas.USERS_SCHEMA),
            "product_info": make_table("product_info", schemas.PRODUCTS_SCHEMA),
        }
        self.quarantine = make_table("rejected_action", schemas.RAW_ACTIONS_SCHEMA)
        self._log = make_table("load_log", "delivery_id STRING, table_name STRING")
        self._log_lock = Lock()

    def load(
        self, delivery: Mapping[str, DataFrame], delivery_id: str | None = None
    ) -> None:
        """Append raw rows from a mapping of table name to DataFrame, creating tables as needed.

        If any input fails schema validation, nothing is written. Valid actions are stored with typed
        columns and invalid ones are quarantined as is. Users and products are stored unchanged.

        With a `delivery_id`, each table is recorded in `load_log` right after its append,
        and retrying the same delivery loads only the tables not yet recorded.
        """
        unknown_tables = sorted(set(delivery) - set(self.tables))
        if unknown_tables:
            raise ValueError(
                f"the warehouse has no table named {', '.join(unknown_tables)}"
            )
        writes = {}
        for name, raw_df in delivery.items():
            df = schemas.enforce_schema(raw_df, schemas.INPUT_TABLE_SCHEMAS[name])
            if name == ACTION_LOG:
                writes[self.quarantine] = get_rejected_actions(df)
                df = get_valid_actions(df)
            writes[self.tables[name]] = df
        if self.database:
            self._create_database()
        loaded_tables = self._finished_tables(delivery_id) if delivery_id else set()
        pending = [
            (table, df)
            for table, df in writes.items()
            if table.name not in loaded_tables
        ]
        run_in_parallel(
            self.spark,
            (partial(self._append, *write, delivery_id) for write in pending),
        )

    def row_counts(self) -> DataFrame:
        """Count stored and rejected rows per table and load date by scanning the tables."""

        def read_tagged_rows(
            name: str, table: Table, day: Column, is_stored: bool
        ) -> DataFrame:
            df = table.create().read().select(lit(name), day, lit(is_stored))
            return df.toDF("table_name", "load_date", "stored")

        tagged_dfs = [
            read_tagged_rows(ACTION_LOG, self.quarantine, load_date(ACTION_LOG), False)
        ]
        for name, table in self.tables.items():
            day = col("action_date") if name == ACTION_LOG else load_date(name)
            tagged_dfs.append(read_tagged_rows(name, table, day, True))
        return (
            union_all(tagged_dfs)
            .groupBy("table_name", "load_date")
            .agg(
                expr("count_if(stored) AS stored_rows"),
                expr("count_if(NOT stored) AS rejected_rows"),
            )
        )

    def _create_database(self) -> None:
        in_session_catalog = "." not in self.database and (
            self.spark.catalog.currentCatalog() == "spark_catalog"
        )
        if (
            in_session_catalog
            and self.spark.conf.get("spark.sql.catalogImplementation") != "hive"
        ):
            logging.getLogger(__name__).warning(
                "the catalog is in memory, so the tables of %s end with this process; load into a "
                "folder or set spark.sql.catalogImplementation=hive",
                self.database,
            )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    def _finished_tables(self, delivery_id: str) -> set[str]:
        log_entries = (
            self._log.create().read().filter(col("delivery_id") == delivery_id)
        )
        return {row.table_name for row in log_entries.collect()}

    def _append(self, table: Table, df: DataFrame, delivery_id: str | None) -> None:
        table.append(df)
        if delivery_id:
            log_entry = schemas.literal_dataframe(
                self.spark, [(delivery_id, table.name)], self._log.schema
            )
            with self._log_lock:
                self._log.append(log_entry)
