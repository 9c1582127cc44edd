"""Test table storage: round trips, idempotency and recovery from partial failures."""

from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    spark_partition_id,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
)

from shoptrail import Shop, runtime, schemas
from shoptrail.analytics import ads, archive
from shoptrail.plans import ads as ad_plans
from shoptrail.plans import logs, sessions
from shoptrail.sources import folder_table, tables
from shoptrail.sources.folder_table import FolderTable, TransactionId
from shoptrail.sources.tables import (
    append_missing,
    open_table,
    scratch_catalog,
    scratch_database,
)
from shoptrail.sources.topics import KafkaTopic, TextTopic, open_topic
from shoptrail.warehouse.ads import click_count_table, restate_counts
from shoptrail.warehouse.backfill import EventDayTable
from shoptrail.warehouse.erasure import PERSONAL_DATA_TABLES, RawStore
from shoptrail.warehouse.loading import Warehouse
from tests.comparison import run_query, to_multiset
from tests.failures import SimulatedCrash, crash_before_commit
from tests.shops import START, make_action, make_user, write_shop_tables
from tests.traffic import record_exchange_metrics

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
DAILY_SCHEMA = "day DATE, n BIGINT"
SPARK_ERRORS = (Py4JJavaError, PySparkException)


@pytest.fixture(params=["folder", "catalog", "database"])
def store(request, spark, tmp_path) -> str:
    if request.param == "catalog":
        return f"catalog:{scratch_catalog(spark)}"
    return scratch_database(spark) if request.param == "database" else str(tmp_path)


def inject_failure(rows, column: str):
    return rows.withColumn(
        column, expr(f"if(rand() > 0, raise_error('lost'), {column})")
    )


def test_store_appends_replaces_and_preserves_data_on_failed_replace(spark, store):
    schema = "task_id STRING, note STRING, seen TIMESTAMP, n INT"
    first = ("a", "台灯" * 2000, datetime(2025, 3, 9, 2, 30), 1)
    second = ("b", None, None, None)
    third = ("c", "", None, 0)
    table = open_table(spark, store, "results", schema)
    with pytest.raises((FileNotFoundError, *SPARK_ERRORS)):
        table.read()

    table.create().append(spark.createDataFrame([first, first], schema))
    append_missing(table, spark.createDataFrame([first, second], schema), ["task_id"])
    assert to_multiset(table.create().read()) == to_multiset([first, first, second])
    assert to_multiset(table.read().filter("task_id = 'b'")) == to_multiset([second])
    assert table.read().dtypes == schemas.empty_dataframe(spark, schema).dtypes

    table.replace(spark.createDataFrame([third], schema))
    with pytest.raises(SPARK_ERRORS):
        table.replace(inject_failure(spark.createDataFrame([first], schema), "n"))
    assert to_multiset(table.read()) == to_multiset([third])


def create_daily_df(spark, *rows):
    return spark.createDataFrame(list(rows), DAILY_SCHEMA)


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("n").alias("n"))


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = FolderTable(spark, tmp_path, DAILY_SCHEMA, "day").create()
    table.append(create_daily_df(spark, (MONDAY, 1), (TUESDAY, 2)))
    monday_files = table.read([MONDAY]).inputFiles()
    snapshot_df = table.read()
    for _ in range(2):
        reopened = FolderTable(spark, tmp_path, DAILY_SCHEMA, "day")
        reopened.merge(
            create_daily_df(spark, (TUESDAY, 5)), add_up, TransactionId("load", 1)
        )
    assert to_multiset(table.read()) == to_multiset([(MONDAY, 1), (TUESDAY, 7)])
    assert table.read([MONDAY]).inputFiles() == monday_files
    assert to_multiset(snapshot_df) == to_multiset([(MONDAY, 1), (TUESDAY, 2)])


def test_concurrent_write_conflict_raises_without_data_loss(spark, tmp_path):
    table, concurrent_writer = (
        FolderTable(spark, tmp_path, DAILY_SCHEMA).create() for _ in range(2)
    )

    def append_during_merge(rows):
        concurrent_writer.append(create_daily_df(spark, (MONDAY, 1)))
        return rows

    with pytest.raises(FileExistsError):
        table.merge(create_daily_df(spark, (TUESDAY, 2)), append_during_merge)
    assert to_multiset(table.read()) == to_multiset([(MONDAY, 1)])


def test_small_appends_are_compacted_and_preexisting_files_are_retained(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_table, "JOIN_APPENDS_AT", 3)
    monkeypatch.setattr(folder_table, "GRACE_SECONDS", 0)
    monkeypatch.setattr(folder_table, "COMMITS_KEPT", 2)
    FolderTable(spark, tmp_path, DAILY_SCHEMA, "day").create().append(
        create_daily_df(spark, (MONDAY, 0))
    )
    preexisting_paths = set(tmp_path.rglob("*"))

    table = FolderTable(spark, tmp_path, DAILY_SCHEMA, "day")
    for n in range(1, 7):
        table.append(create_daily_df(spark, (MONDAY, n)), TransactionId("stream", n))
    assert to_multiset(table.read()) == to_multiset((MONDAY, n) for n in range(7))
    assert len(table.read().inputFiles()) == 3
    assert len(list(tmp_path.glob("write=*"))) == 4
    assert preexisting_paths <= set(tmp_path.rglob("*"))
    assert table.holds(TransactionId("stream", 6)) and not table.holds(
        TransactionId("other stream", 0)
    )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with runtime.scratch_scope(spark):
        (df,) = runtime.run_in_parallel(
            spark, [lambda: runtime.materialize(spark.range(3))]
        )
        file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert file.is_relative_to(runtime.shared_folder(spark).removeprefix("file:"))
        assert file.exists()
    assert not file.exists()


def test_cluster_never_falls_back_to_local_storage():
    cluster_spark = mock.Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(cluster_spark)
    with pytest.raises(RuntimeError, match=tables.SCRATCH_DATABASE_SETTING):
        scratch_database(cluster_spark)
    cluster_spark.conf.get.return_value = "hdfs:///shared/"
    assert runtime.shared_folder(cluster_spark) == "hdfs:///shared"


def test_schema_mismatch_rejects_entire_batch(spark, odd_shop):
    shop = Shop(spark, odd_shop)
    database = scratch_catalog(spark)
    users = shop.table("user_info")
    for invalid_df in (users.drop("age"), users.withColumn("age", lit("old"))):
        with pytest.raises(schemas.SchemaMismatch, match="age"):
            Warehouse(spark, database).load(
                {"user_visit_action": shop.raw_actions(), "user_info": invalid_df}
            )
    assert not spark.catalog.tableExists(f"{database}.user_visit_action")


def test_load_resumes_after_failure_and_is_idempotent_per_batch_id(spark, odd_shop):
    shop = Shop(spark, odd_shop)
    warehouse = Warehouse(spark, scratch_catalog(spark))
    users = shop.table("user_info")
    products = shop.table("product_info")
    with pytest.raises(SPARK_ERRORS):
        warehouse.load(
            {
                "user_info": users,
                "product_info": inject_failure(products, "product_id"),
            },
            "a",
        )
    for batch_id in ("a", "a", "b"):
        warehouse.load({"user_info": users, "product_info": products}, batch_id)
    assert to_multiset(warehouse.tables["user_info"].read()) == to_multiset(
        users.union(users)
    )
    assert to_multiset(warehouse.tables["product_info"].read()) == to_multiset(
        products.union(products)
    )


def test_enforce_schema_allows_widening_and_rejects_narrowing(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2025-03-05 01:02:03' AS at, 1 AS id, 'x' AS extra"
    )
    widened = schemas.enforce_schema(df, "id BIGINT, at TIMESTAMP")
    assert widened.dtypes == [("id", "bigint"), ("at", "timestamp")]
    assert to_multiset(widened) == to_multiset([(1, datetime(2025, 3, 5, 1, 2, 3))])
    with pytest.raises(schemas.SchemaMismatch, match="id should be int"):
        schemas.enforce_schema(widened, "id INT")


def test_warehouse_casts_and_partitions_actions_and_quarantines_invalid_rows(
    spark, odd_shop
):
    shop = Shop(spark, odd_shop)
    database = scratch_catalog(spark)
    warehouse = Warehouse(spark, database)
    warehouse.load({"user_visit_action": shop.raw_actions()})
    rejected = run_query(
        odd_shop, "SELECT unnest(raw_row) FROM typed_actions WHERE NOT is_valid"
    )
    assert to_multiset(warehouse.quarantine.read()) == to_multiset(rejected)

    stored = Shop(spark, f"catalog:{database}").actions(MONDAY, TUESDAY)
    assert to_multiset(stored.select(to_json(struct("*")))) == to_multiset(
        shop.actions(MONDAY, TUESDAY).select(to_json(struct("*")))
    )
    assert all("/action_date=" in file for file in stored.inputFiles())


def test_backfill_deduplicates_across_runs_but_keeps_differently_formatted_rows(
    spark, tmp_path
):
    def load(run_id, *rows):
        shop = Shop(
            spark, write_shop_tables(tmp_path / run_id, user_visit_action=list(rows))
        )
        table.load(shop.raw_actions(), run_id)

    table = EventDayTable(spark, tmp_path / "table")
    row = make_action("s", "1:2:3")
    next_day_row = make_action("s", "2025-03-06 1:2:3")
    load("first", row, row, next_day_row)
    next_day_files = table.actions.read([date(2025, 3, 6)]).inputFiles()
    for _ in range(2):
        load(
            "second",
            row,
            make_action("s", "01:02:03"),
            row | {"action_date": "2025-03-20"},
        )
    expected = [(date(2025, 3, 5), 3, 1, 2), (date(2025, 3, 6), 1, 0, 0)]
    assert to_multiset(table.daily_report()) == to_multiset(expected)
    assert table.actions.read([date(2025, 3, 6)]).inputFiles() == next_day_files


def test_backfill_shuffles_new_partition_rows_once(
    spark, tmp_path, settings, monkeypatch
):
    def load(day, *extra_rows):
        rows = [make_action(f"s{n}", f"2025-03-0{day} 1:2:3") for n in range(200)]
        shop = write_shop_tables(
            tmp_path / f"day{day}", user_visit_action=[*rows, *extra_rows]
        )
        table.load(Shop(spark, shop).raw_actions(), f"day{day}")

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = EventDayTable(spark, tmp_path / "table")
    duplicate_row = make_action("s", "2025-03-05 1:2:3")
    load(6, duplicate_row)
    exchange_metrics = record_exchange_metrics(monkeypatch)
    load(7, duplicate_row)
    assert 200 <= sum(metrics["shuffled"] for metrics in exchange_metrics) < 250
    counts = table.daily_report().selectExpr(
        "day(event_date)", "stored_rows", "repeats_dropped"
    )
    assert to_multiset(counts) == to_multiset([(5, 1, 1), (6, 200, 0), (7, 200, 0)])


def test_restate_counts_is_idempotent(spark, tmp_path):
    counts = click_count_table(spark, tmp_path)
    rows = [(MONDAY, 1, 9, 5), (MONDAY, 2, 9, 3), (TUESDAY, 1, 9, 4)]
    counts.append(spark.createDataFrame(rows, counts.schema))
    blacklist = spark.createDataFrame([(1,), (1,), (None,)], schemas.BLACKLIST_SCHEMA)
    expected = [(MONDAY, 9, 8, 3, 1), (TUESDAY, 9, 4, 0, 1)]
    assert to_multiset(restate_counts(counts, blacklist)) == to_multiset(expected)
    assert to_multiset(restate_counts(counts, blacklist)) == to_multiset(
        [(MONDAY, 9, 3, 3, 0)]
    )
    assert count_parquet_rows(tmp_path) == 1


def test_published_clicks_round_trip_and_unpublishable_clicks_are_quarantined(
    spark, odd_shop, tmp_path
):
    ad_plans.publish_ad_clicks(spark, odd_shop, f"{tmp_path}/topic", str(tmp_path))
    received = ads.get_valid_clicks(TextTopic(spark, f"{tmp_path}/topic").read())
    quarantined = open_table(
        spark, str(tmp_path), "unpublishable_click", schemas.AD_CLICKS_SCHEMA
    ).read()
    sent = Shop(spark, odd_shop).table("ad_click_outbox").exceptAll(quarantined)
    truncated_click_time = timestamp_millis(unix_millis("click_time"))
    assert to_multiset(received.select(*ads.CLICK_FIELDS)) == to_multiset(
        sent.withColumn("click_time", truncated_click_time)
    )
    assert received.select("message_id").distinct().count() == sent.count() > 0


def test_exported_records_decode_to_original_sessions(spark, odd_shop, tmp_path):
    export_results = logs.encode_packed_records(spark, odd_shop, f"{tmp_path}/lines")
    decoded = archive.decode_sessions(
        spark.read.text(f"{tmp_path}/lines").toDF("packed")
    )
    summaries = sessions.session_summary(spark, odd_shop).drop("user_id", "end_time")
    accepted = summaries.join(
        export_results.filter("NOT is_rejected"), "session_id", "left_semi"
    )
    # The decoder only accepts unsigned IDs, so it rejects lists containing odd_shop's category -2.
    expected_category_ids = expr(
        "if(click_category_ids LIKE '-2%', '', click_category_ids)"
    )
    expected_df = accepted.withColumn("click_category_ids", expected_category_ids)
    assert to_multiset(decoded.select(summaries.columns).fillna("")) == to_multiset(
        expected_df
    )


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/clicks")
    assert (topic.topic, *topic.options.values()) == ("clicks", "one:9092,two:9092")
    timestamp = datetime(2025, 3, 5)
    records = spark.createDataFrame(
        [(0, 7, timestamp, b"text"), (1, 7, timestamp, None)],
        "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY",
    )
    messages = schemas.enforce_schema(
        KafkaTopic.as_messages(records), schemas.AD_MESSAGES_SCHEMA
    )
    assert to_multiset(messages) == to_multiset(
        [(7, timestamp, "text"), (2**48 + 7, timestamp, None)]
    )


def test_large_text_file_is_split_into_partitions_with_increasing_ids(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
        }
    )
    lines = [""] * 1_500 + [str(n) for n in range(1_000)]
    (tmp_path / "messages").write_bytes(
        ("\n" * 1_500 + "\r\n".join(lines[1_500:])).encode()
    )
    df = TextTopic(spark, str(tmp_path)).read().withColumn("task", spark_partition_id())
    ids, _, payloads, partition_ids = zip(*sorted(df.collect()))
    assert (
        list(payloads) == lines
        and len(set(ids)) == len(lines)
        and len(set(partition_ids)) > 4
    )


def count_parquet_rows(folder: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def test_reclaim_deletes_own_stale_files_and_reports_those_from_previous_runs(
    spark, tmp_path
):
    FolderTable(spark, tmp_path, DAILY_SCHEMA).create().append(
        create_daily_df(spark, (MONDAY, 1))
    )
    (preexisting_dir,) = tmp_path.glob("write=*")
    (untracked_dir := tmp_path / "write=unknown").mkdir()
    table = FolderTable(spark, tmp_path, DAILY_SCHEMA)
    for n in (2, 3):
        table.replace(create_daily_df(spark, (MONDAY, n)))
    assert table.reclaim() == [str(preexisting_dir)]
    assert count_parquet_rows(tmp_path) == 2 and untracked_dir.exists()
    assert to_multiset(table.read()) == to_multiset([(MONDAY, 3)])


def test_keyed_appends_are_aggregated_on_read_and_on_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_table, "JOIN_APPENDS_AT", 3)
    table = FolderTable(spark, tmp_path, DAILY_SCHEMA, "day", combine=add_up).create()
    for _ in range(4):
        table.append(create_daily_df(spark, (MONDAY, 1)))
    table.reclaim()
    assert (
        to_multiset(table.read()) == to_multiset([(MONDAY, 4)])
        and count_parquet_rows(tmp_path) == 2
    )


def test_erasure_resumes_after_crash_and_purges_rows_from_disk(spark, tmp_path):
    def make_row(session_id, user_id):
        return make_action(session_id, "1:2:3", user_id=user_id)

    erased_payloads = ["1741000000000 1 1 007 1", "x7y", "7"]
    retained_payloads = ["1741000000000 7 7 8 7", "x07y 77", None, "-1"]
    erased_actions = [
        make_row("shared", 7),
        make_row("shared", -1),
        make_row("", 7),
        make_row(None, 7),
    ]
    retained_actions = [
        make_row("shared", 8),
        make_row("other", None),
        make_row("", -1),
        make_row(None, None),
    ]
    location = write_shop_tables(
        tmp_path / "shop",
        user_visit_action=erased_actions + retained_actions,
        user_info=[make_user(7), make_user(8), make_user(-1)],
        ad_click_log=[
            {"message_id": n, "received_at": START, "payload": payload}
            for n, payload in enumerate(erased_payloads + retained_payloads)
        ],
    )
    store = RawStore(spark, tmp_path / "store")
    store.load(
        {name: Shop(spark, location).table(name) for name in PERSONAL_DATA_TABLES}
    )
    requests = spark.sql("SELECT explode(array(7L, 7L, -1L, NULL)) AS userid")
    with crash_before_commit("user_info"), pytest.raises(SimulatedCrash):
        store.erase(requests)
    report, stale_dirs = store.erase(requests)
    expected_counts = [
        ("user_visit_action", 0, 4),
        ("user_info", 1, 2),
        ("ad_click_log", 0, 4),
    ]
    assert (
        to_multiset(report.drop("row_date")) == to_multiset(expected_counts)
        and not stale_dirs
    )
    assert to_multiset(
        store.tables["ad_click_log"].read().select("payload")
    ) == to_multiset(zip(retained_payloads))
    remaining_df = (
        store.tables["user_visit_action"].read().select("session_id", "user_id")
    )
    assert to_multiset(remaining_df) == to_multiset(
        (row["session_id"], row["user_id"]) for row in retained_actions
    )
    assert count_parquet_rows(tmp_path / "store") == 10
