"""Command-line interface to run reports, load the warehouse and start streaming jobs."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.analytics.sampling import DEFAULT_BUDGET
from shoptrail.plans.index import all_plans
from shoptrail.runtime import build_session, scratch_folder
from shoptrail.shop import Shop
from shoptrail.sources.folder_table import FolderTable
from shoptrail.sources.tables import open_table
from shoptrail.sources.topics import LandingFolder, open_topic
from shoptrail.streaming import actions, ad_counts, ad_filter, conversions
from shoptrail.streaming.job import DEFAULT_INTERVAL, StreamJob
from shoptrail.tasks import InvalidTask
from shoptrail.warehouse import task_reports
from shoptrail.warehouse.ads import publish_clicks
from shoptrail.warehouse.blacklist import add_to_blacklist, open_blacklist
from shoptrail.warehouse.erasure import RawStore
from shoptrail.warehouse.loading import INGESTED_TABLES, Warehouse
from shoptrail.warehouse.retention import ActionStore

# Maps each streaming job to its class and its required source, blacklist and sink options.
STREAM_JOBS = {
    "blacklist-filter": (ad_filter.BlacklistFilter, ("topic", "blacklist")),
    "relay": (ad_filter.MessageRelay, ("topic", "blacklist", "sink")),
    "dynamic-blacklist": (ad_filter.DynamicBlacklist, ("topic", "blacklist")),
    "dedup": (ad_filter.ClickDeduplicator, ("topic",)),
    "user-click-counts": (ad_counts.UserClickCounts, ("topic", "blacklist")),
    "hourly-close": (ad_counts.HourlyClickCounts, ("topic", "blacklist")),
    "province-top-ads": (ad_counts.ProvinceTopAds, ("topic", "blacklist")),
    "click-trend": (ad_counts.ClickTrend, ("topic", "blacklist")),
    "conversions": (conversions.AdConversions, ("topic", "actions")),
    "action-ingest": (actions.ActionIngest, ("actions",)),
    "session-counters": (actions.LiveSessionCounters, ("actions",)),
    "top-categories": (actions.LiveTopCategories, ("actions",)),
}

_STORE_LOCATION_HELP = "a folder, catalog:<database> or a JDBC URL"
_OPTIONS = {
    "data": {
        "help": "the shop's tables: a folder of <table>.parquet, or catalog:<database>"
    },
    "store": {"help": f"where tables are stored: {_STORE_LOCATION_HELP}"},
    "blacklist": {"help": f"the store that holds ad_blacklist: {_STORE_LOCATION_HELP}"},
    "topic": {
        "help": "kafka://<servers>/<topic>, log:<Parquet folder> or a folder of text files"
    },
    "actions": {"help": "the folder in which Parquet files of raw actions land"},
    "task": {"help": "the task as JSON"},
    "task-id": {"help": "the id to store results under (default: a new one)"},
    "budget": {
        "type": int,
        "default": DEFAULT_BUDGET,
        "help": "most sessions to sample per task",
    },
    "seed": {"type": int, "default": 0, "help": "the same seed draws the same sample"},
    "output": {
        "help": "a new folder to write the result to as Parquet, instead of showing it"
    },
    "database": {"help": "the warehouse: a catalog database, or the path of a folder"},
    "sink": {
        "help": "where passed clicks go: a topic for relay, a folder for blacklist-filter"
    },
    "table": {"help": "the folder of a stored table"},
    "archive": {"help": "the folder of the table of expired sessions"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "sessions logged wholly before this expire",
    },
    "conf": {
        "action": "append",
        "default": [],
        "help": "a Spark setting as key=value; repeatable",
    },
    "delivery-id": {
        "help": "names the delivery, so that a rerun skips the tables it finished"
    },
    "tables": {
        "nargs": "+",
        "choices": INGESTED_TABLES,
        "default": INGESTED_TABLES,
        "help": "the tables that the delivery holds (default: all three)",
    },
    "input": {"help": "a Parquet file or folder"},
    "folder": {"help": "where the job keeps its checkpoint and tables"},
    "interval": {"default": DEFAULT_INTERVAL, "help": "time between batches"},
    "threshold": {
        "type": int,
        "default": 30,
        "help": "daily clicks on one ad that list a user",
    },
    "catch-up": {"action": "store_true", "help": "process what has arrived, then stop"},
}


class UsageError(Exception):
    """Raised when the options are invalid for the selected plan or job."""


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a plan and show or write its result."""
    plan = all_plans()[args.plan]
    if args.task and "task_json" not in inspect.signature(plan).parameters:
        raise UsageError(f"{args.plan} takes no task")
    result = plan(spark, args.data, **({"task_json": args.task} if args.task else {}))
    if not args.output:
        return result
    result.write.parquet(args.output)
    return None


def _write_top_categories(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite top10_category with the top ten categories of a task's cohort."""
    shop = Shop(spark, args.data)
    top_categories = task_reports.store_top_categories(
        shop, args.task, args.store, args.task_id
    )
    return top_categories.orderBy("rank_no")


def _write_session_sample(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append a sample of a task's cohort to session_extract."""
    return task_reports.store_sample(
        Shop(spark, args.data),
        args.task,
        args.store,
        args.task_id,
        args.budget,
        args.seed,
    )


def _run_pending_tasks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run every task in analysis_tasks that has no stored status yet."""
    shop = Shop(spark, args.data)
    requests = shop.table("analysis_tasks")
    return task_reports.run_tasks(shop, requests, args.store, args.budget, args.seed)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append a delivery of actions, users and products to the warehouse."""
    delivery = Shop(spark, args.data)
    warehouse = Warehouse(spark, args.database)
    warehouse.load(
        {name: delivery.table(name) for name in args.tables}, args.delivery_id
    )
    return warehouse.row_counts()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish typed ad clicks as messages, writing unpublishable ones to a dead-letter table."""
    dead_letter_table = open_table(
        spark, args.store, "unpublishable_click", schemas.AD_CLICKS_SCHEMA
    )
    publish_clicks(
        spark.read.parquet(args.input), open_topic(spark, args.topic), dead_letter_table
    )


def _add_to_blacklist(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the userid values of a table to the blacklist, creating it if needed."""
    blacklist = open_blacklist(spark, args.blacklist)
    add_to_blacklist(blacklist, spark.read.parquet(args.input))
    return blacklist.read().selectExpr("count(DISTINCT userid) AS listed_users")


def _expire_sessions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Archive expired sessions and delete their rows from the actions table."""
    store = ActionStore(spark, args.table, args.archive)
    _report_obsolete_folders(store.expire(args.cutoff))
    return store.daily_report().orderBy("start_date")


def _erase_users(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Erase the userid values of a table from the raw logs stored in a folder."""
    erasure = RawStore(spark, args.store).erase(spark.read.parquet(args.input))
    _report_obsolete_folders(erasure.dead_folders)
    return erasure.report.groupBy("table_name").sum()


def _list_obsolete_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the subfolders that a table's commits mark as replaced and that are safe to delete."""
    for path in FolderTable(spark, args.table, schema="").reclaim():
        print(path)


def _report_obsolete_folders(paths: Sequence[str]) -> None:
    if paths:
        print(
            "Delete these replaced folders to be rid of the old rows:", *paths, sep="\n"
        )


def _watch_ad_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the parsed ad stream or, given a blacklist, the messages that pass the filter."""
    messages = open_topic(spark, args.topic).read_stream()
    interval = None if args.catch_up else args.interval
    if args.blacklist:
        blacklist = open_blacklist(spark, args.blacklist)
        job = ad_filter.MessageRelay(
            spark, scratch_folder(spark, "stream"), blacklist.read, None
        )
        query = job.start(messages, interval=interval)
    else:
        query = ad_filter.print_stream(ad_filter.parse_ad_messages(messages), interval)
    query.awaitTermination()


def _run_stream_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start a streaming job, or resume it from its checkpoint."""
    _, required_options = STREAM_JOBS[args.job]
    missing = [f"--{name}" for name in required_options if not getattr(args, name)]
    if missing:
        raise UsageError(f"{args.job} needs {' and '.join(missing)}")
    streams = []
    if "topic" in required_options:
        streams.append(open_topic(spark, args.topic).read_stream())
    if "actions" in required_options:
        streams.append(
            LandingFolder(spark, args.actions, schemas.RAW_ACTIONS_SCHEMA).read_stream()
        )
    job = _build_stream_job(spark, args)
    job.start(
        *streams, interval=None if args.catch_up else args.interval
    ).awaitTermination()
    return job.result()


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    job_class, required_options = STREAM_JOBS[args.job]
    if "blacklist" not in required_options:
        return job_class(spark, args.folder)
    blacklist = open_blacklist(spark, args.blacklist)
    if job_class is ad_filter.DynamicBlacklist:
        return job_class(spark, args.folder, blacklist, args.threshold)
    if job_class is ad_filter.MessageRelay:
        return job_class(
            spark, args.folder, blacklist.read, open_topic(spark, args.sink)
        )
    if job_class is ad_filter.BlacklistFilter:
        return job_class(spark, args.folder, blacklist.read, args.sink)
    return job_class(spark, args.folder, blacklist.read)


def _parse_settings(pairs: Sequence[str]) -> dict[str, str]:
    if not all("=" in pair for pair in pairs):
        raise UsageError("--conf takes key=value")
    return dict(pair.split("=", 1) for pair in pairs)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("plans", help="List the plans that run can start.")

    def add_command(
        name: str, handler, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for options, is_required in ((required, True), (f"{optional} conf", False)):
            for option in options.split():
                subparser.add_argument(
                    f"--{option}", required=is_required, **_OPTIONS[option]
                )
        return subparser

    run_parser = add_command("run", _run_plan, "data", "task output")
    run_parser.add_argument("plan", choices=all_plans(), metavar="plan")
    add_command("top-categories", _write_top_categories, "data task store", "task-id")
    add_command(
        "sample", _write_session_sample, "data task store", "task-id budget seed"
    )
    add_command("analyze", _run_pending_tasks, "data store", "budget seed")
    add_command("load", _load, "data database", "tables delivery-id")
    add_command("publish", _publish, "input topic store")
    add_command("blacklist", _add_to_blacklist, "input blacklist")
    add_command("expire", _expire_sessions, "table archive cutoff")
    add_command("erase", _erase_users, "store input")
    add_command("dead-folders", _list_obsolete_folders, "table")
    add_command("watch", _watch_ad_stream, "topic", "blacklist interval catch-up")
    stream_parser = add_command(
        "stream",
        _run_stream_job,
        "folder",
        "topic actions blacklist sink threshold interval catch-up",
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "plans":
        for name, plan in all_plans().items():
            print(f"{name:34}{plan.__doc__.splitlines()[0]}")
        return
    try:
        spark = build_session(f"shoptrail-{args.command}", _parse_settings(args.conf))
        result = args.handler(spark, args)
    except (UsageError, InvalidTask, schemas.SchemaMismatch) as error:
        parser.error(str(error))
    if result is not None:
        result.show(50, truncate=60)
