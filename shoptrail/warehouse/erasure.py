"""Erase user data from the stored raw logs, including malformed rows."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, to_date

from shoptrail import schemas
from shoptrail.analytics.ads import get_blacklisted_users, parse_click_messages
from shoptrail.operators.joins import filter_by_key, union_all
from shoptrail.runtime import run_in_parallel, materialize
from shoptrail.shop import ACTION_LOG
from shoptrail.sources.folder_table import FolderTable
from shoptrail.warehouse.loading import load_date

# Default partition for rows with a missing or malformed date.
_DEFAULT_DATE_SQL = "DATE '1970-01-01'"


def _erase_users(users: DataFrame, named: DataFrame) -> DataFrame:
    return filter_by_key(users, named, keep=False)


def _erase_actions(actions: DataFrame, named: DataFrame) -> DataFrame:
    """Drop the given users' actions and any anonymous actions in their sessions."""
    user_actions = filter_by_key(actions.filter("session_id != ''"), named)
    session_ids = materialize(user_actions.select("session_id").distinct())
    is_anonymous = expr("coalesce(user_id, -1) = -1")
    return filter_by_key(actions.filter(~is_anonymous), named, keep=False).union(
        filter_by_key(actions.filter(is_anonymous), session_ids, keep=False)
    )


def _erase_messages(messages: DataFrame, named: DataFrame) -> DataFrame:
    """Drop the given users' clicks and any malformed messages that contain one of their IDs."""
    ids_expr = (
        "if(is_valid, array(string(user_id)), regexp_extract_all(payload, '[0-9]+', 0))"
    )
    candidate_ids = parse_click_messages(messages).selectExpr(
        "message_id", f"explode({ids_expr}) AS digits"
    )
    matches = filter_by_key(
        candidate_ids, named.selectExpr("string(user_id) AS digits")
    )
    return filter_by_key(
        messages, materialize(matches.select("message_id")), keep=False
    )


_ERASURE_FILTERS = {
    ACTION_LOG: _erase_actions,
    "user_info": _erase_users,
    "ad_click_log": _erase_messages,
}
PERSONAL_DATA_TABLES = tuple(_ERASURE_FILTERS)


def _row_date(table_name: str) -> Column:
    return (
        to_date("received_at")
        if table_name == "ad_click_log"
        else load_date(table_name)
    )


class ErasureResult(NamedTuple):
    """Erased and retained row counts per table and date, plus stale folders from earlier runs."""

    report: DataFrame
    dead_folders: list[str]


class RawStore:
    """Raw copies of the `PERSONAL_DATA_TABLES`, stored in `folder` and partitioned by day."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = {
            name: FolderTable(
                spark,
                f"{folder}/{name}",
                f"{schemas.INPUT_TABLE_SCHEMAS[name]}, day DATE",
                "day",
            )
            for name in PERSONAL_DATA_TABLES
        }

    def load(self, delivery: Mapping[str, DataFrame]) -> None:
        """Append raw rows from a mapping of table name to DataFrame."""

        def append(name: str, df: DataFrame) -> None:
            day = coalesce(_row_date(name), expr(_DEFAULT_DATE_SQL))
            self.tables[name].create().append(df.withColumn("day", day))

        run_in_parallel(
            self.spark, (partial(append, *item) for item in delivery.items())
        )

    def erase(self, requests: DataFrame) -> ErasureResult:
        """Delete all rows for each requested `userid`, ignoring null and -1.

        Each table is updated atomically and only affected partitions are rewritten, so an
        interrupted run can be safely retried. Superseded files written by this instance are deleted
        immediately. Erasure is complete only once the `dead_folders` of earlier runs are deleted too.
        """
        named = materialize(get_blacklisted_users(requests).filter("user_id != -1"))
        tasks = (partial(self._erase_from, name, named) for name in self.tables)
        report = union_all(run_in_parallel(self.spark, tasks))
        return ErasureResult(
            report, [path for table in self.tables.values() for path in table.reclaim()]
        )

    def _erase_from(self, table_name: str, named: DataFrame) -> DataFrame:
        def count_by_date(df: DataFrame, count_col: str) -> DataFrame:
            grouped = df.groupBy("day", _row_date(table_name).alias("row_date"))
            return grouped.agg(count("*").alias(count_col))

        def compare_counts(left: DataFrame, right: DataFrame) -> DataFrame:
            combined = left.unionByName(right, allowMissingColumns=True).fillna(0)
            return combined.groupBy("day", "row_date").agg(
                expr("sum(stored - kept) AS erased_rows"),
                expr("sum(kept) AS kept_rows"),
            )

        table = self.tables[table_name]
        before = materialize(count_by_date(table.read(), "stored"))
        retained = _ERASURE_FILTERS[table_name](table.read(), named)
        if days := table.days_of(
            compare_counts(before, count_by_date(retained, "kept")).filter(
                "erased_rows > 0"
            )
        ):
            table.replace(retained.filter(col("day").isin(days)), days=days)
        report = compare_counts(before, count_by_date(table.read(), "kept")).drop("day")
        return materialize(report.select(lit(table_name).alias("table_name"), "*"))
