"""Test streaming jobs with crashes, different batch boundaries and a changing blacklist."""

from datetime import timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail import Shop, schemas
from shoptrail.analytics.actions import get_valid_actions
from shoptrail.sources.files import Folder
from shoptrail.sources.tables import scratch_catalog
from shoptrail.sources.topics import TextTopic
from shoptrail.streaming import actions, ad_counts, ad_filter, conversions
from shoptrail.streaming.replay import (
    split_action_log,
    create_landing_folder,
)
from shoptrail.warehouse.sessions import SessionTable
from tests.comparison import run_query, assert_matches_sql, to_multiset
from tests.failures import crash_before_commit
from tests.shops import START, make_ad_click_payload


@pytest.fixture
def shop(spark, odd_shop):
    return Shop(spark, odd_shop)


def split_into_out_of_order_batches(df, key_column: str):
    """Split rows into two batches by key hash, so that half of them arrive weeks late."""
    return [df.filter(f"pmod(hash({key_column}), 2) = {bucket}") for bucket in range(2)]


def replay_with_crash(job, table: str, *batches_by_stream):
    """Replay two batches, failing the second just before it commits to `table` and retrying it."""
    landing_folders = [
        create_landing_folder(batches[0]) for batches in batches_by_stream
    ]
    streams = [landing_folder.read_stream() for landing_folder in landing_folders]
    for batch_index, batches in enumerate(zip(*batches_by_stream)):
        for landing_folder, batch_df in zip(landing_folders, batches):
            landing_folder.publish(batch_df)
        if batch_index:
            with crash_before_commit(table), pytest.raises(
                StreamingQueryException, match="Crash"
            ):
                job.catch_up(*streams)
        job.catch_up(*streams)
    return job.result()


@pytest.mark.parametrize(
    ("job", "last_table", "plan"),
    [
        (ad_filter.BlacklistFilter, "passed_clicks", "stream_blacklist_filter"),
        (ad_counts.UserClickCounts, "counts", "stream_ad_user_click_counts"),
        (ad_counts.ProvinceTopAds, "leaders", "stream_province_top_ads"),
        (ad_counts.ClickTrend, "counts", "stream_ad_click_trend"),
    ],
)
def test_click_jobs_recover_from_crash(spark, shop, tmp_path, job, last_table, plan):
    message_batches = split_into_out_of_order_batches(
        shop.table("ad_click_log"), "message_id"
    )
    result_df = replay_with_crash(
        job(spark, tmp_path, shop.blacklist), last_table, message_batches
    )
    assert_matches_sql(result_df.drop("received_at"), shop.location, plan)


def test_hourly_counts_recover_and_store_late_clicks_exactly_once(
    spark, shop, tmp_path
):
    job = ad_counts.HourlyClickCounts(spark, tmp_path, shop.blacklist)
    result_df = replay_with_crash(
        job,
        "counts",
        split_into_out_of_order_batches(shop.table("ad_click_log"), "message_id"),
    )
    assert_matches_sql(result_df, shop.location, "stream_hourly_ad_close")
    late_clicks_sql = """SELECT message_id FROM passing_clicks
        WHERE received_at > date_trunc('hour', click_time) + INTERVAL 70 MINUTE"""
    assert to_multiset(job.late_clicks.read().select("message_id")) == to_multiset(
        run_query(shop.location, late_clicks_sql)
    )


def test_deduplicates_resent_clicks_after_crash(spark, shop, tmp_path):
    job = ad_filter.ClickDeduplicator(spark, tmp_path)
    result_df = replay_with_crash(
        job,
        "clicks",
        split_into_out_of_order_batches(shop.table("ad_click_log"), "message_id"),
    )
    assert_matches_sql(result_df, shop.location, "stream_dedup_ad_clicks")


def test_conversions_recover_regardless_of_arrival_order(spark, shop, tmp_path):
    result_df = replay_with_crash(
        conversions.AdConversions(spark, tmp_path),
        "conversions",
        split_into_out_of_order_batches(shop.table("ad_click_log"), "message_id"),
        split_action_log(shop.raw_actions(), 2)[::-1],
    )
    assert_matches_sql(result_df, shop.location, "stream_ad_conversions")


def create_click_messages_df(spark, first_id: int, *clicks: tuple[int, int]):
    """Build messages from (user, ad) pairs with the same arrival time, so IDs determine order."""
    rows = [
        (
            message_id,
            START,
            make_ad_click_payload(START + timedelta(seconds=message_id), *click),
        )
        for message_id, click in enumerate(clicks, first_id)
    ]
    return spark.createDataFrame(rows, schemas.AD_MESSAGES_SCHEMA)


def create_blacklist_df(spark, *user_ids):
    return spark.createDataFrame(
        [(user_id,) for user_id in user_ids], schemas.BLACKLIST_SCHEMA
    )


def test_replay_of_written_batch_is_idempotent(spark, tmp_path):
    class CrashAfterWriteJob(ad_counts.UserClickCounts):
        def process(self, batch, run):
            super().process(batch, run)
            raise RuntimeError(f"lost after {run.source}")

    landing_folder = create_landing_folder(create_click_messages_df(spark, 1))
    landing_folder.publish(create_click_messages_df(spark, 1, (1, 7), (1, 7)))
    job_args = (spark, tmp_path, lambda: create_blacklist_df(spark))
    query = CrashAfterWriteJob(*job_args).start(
        landing_folder.read_stream(), interval=None
    )
    with pytest.raises(StreamingQueryException, match=f"lost after {query.id}"):
        query.awaitTermination()
    job = ad_counts.UserClickCounts(*job_args)
    job.catch_up(landing_folder.read_stream())
    assert to_multiset(job.result()) == to_multiset([(START.date(), 1, 7, 2)])


def test_streaming_state_survives_replay_of_written_batch(spark, shop, tmp_path):
    class CrashAfterWriteJob(actions.LiveTopCategories):
        def process(self, batch, run):
            super().process(batch, run)
            raise RuntimeError("lost")

    first_batch_df, second_batch_df = split_action_log(shop.raw_actions(), 2)
    landing_folder = create_landing_folder(first_batch_df)
    landing_folder.publish(first_batch_df)
    with pytest.raises(StreamingQueryException, match="lost"):
        CrashAfterWriteJob(spark, tmp_path).catch_up(landing_folder.read_stream())
    landing_folder.publish(second_batch_df)
    job = actions.LiveTopCategories(spark, tmp_path)
    job.catch_up(landing_folder.read_stream())
    assert_matches_sql(job.result(), shop.location, "stream_top_categories")


@pytest.mark.parametrize("step", ["publish_text", "move", "remove"])
def test_relay_writes_to_text_sink_exactly_once_despite_crash(
    spark, shop, tmp_path, step
):
    sink = TextTopic(spark, str(tmp_path / "sink"))
    job = ad_filter.MessageRelay(spark, tmp_path / "job", shop.blacklist, sink)
    crash = mock.patch.object(Folder, step, side_effect=RuntimeError("lost"))
    with crash, pytest.raises(StreamingQueryException, match="lost"):
        job.catch_up(shop.stream("ad_click_log"))
    job.catch_up(shop.stream("ad_click_log"))
    files = (tmp_path / "sink").glob("*.txt")
    lines = [(line,) for file in files for line in file.read_text().splitlines()]
    expected_payloads = run_query(shop.location, "SELECT payload FROM passing_clicks")
    assert (
        to_multiset(lines)
        == to_multiset(job.result())
        == to_multiset(expected_payloads)
    )


@pytest.mark.parametrize("in_catalog", [True, False])
def test_streaming_read_of_multi_file_table_matches_batch_read(
    spark, shop, tmp_path, in_catalog
):
    click_log_df = shop.table("ad_click_log")
    database = scratch_catalog(spark)
    path = f"{tmp_path}/ad_click_log.parquet"
    click_log_df.repartition(3).write.saveAsTable(f"{database}.ad_click_log", path=path)
    job = ad_filter.BlacklistFilter(spark, tmp_path / "job", shop.blacklist)
    shop_copy = Shop(spark, f"catalog:{database}" if in_catalog else tmp_path)
    job.catch_up(shop_copy.stream("ad_click_log"))
    result_df = job.result().drop("received_at")
    assert_matches_sql(result_df, shop.location, "stream_blacklist_filter")


def generate_clicks_and_orders(spark, first_id: int, num_users: int):
    """Generate one ad click and one order per user on a single day, with one session per user."""
    users_df = spark.range(first_id, first_id + num_users, numPartitions=1)
    clicks_df = users_df.selectExpr(
        "id AS message_id",
        "timestamp_seconds(id) AS received_at",
        "concat('1741000000000 1 1 ', id, ' 7') AS payload",
    )
    orders_df = users_df.selectExpr(
        "'2025-03-03' AS action_date",
        "id AS user_id",
        "string(id) AS session_id",
        "'2025-03-03 11:10:00' AS action_time",
        "'1' AS order_category_ids",
    )
    action_log_df = schemas.empty_dataframe(
        spark, schemas.RAW_ACTIONS_SCHEMA
    ).unionByName(orders_df, allowMissingColumns=True)
    return {"clicks": clicks_df, "log": action_log_df}


def get_last_batch_io_metrics(query, new_files):
    """Return the last batch's output row count and its (writes, reads) for each state store."""
    state_store_io = [
        (state.numRowsUpdated, state.customMetrics["rocksdbGetCount"])
        for state in query.lastProgress.stateOperators
    ]
    return sum(pq.read_metadata(file).num_rows for file in new_files), state_store_io


def test_session_merge_io_is_independent_of_history_size(spark, tmp_path):
    class InstrumentedSessionTable(SessionTable):
        state_partitions = 1

        def start(self, *streams, **options):
            self.query = super().start(*streams, **options)
            return self.query

    table = InstrumentedSessionTable(spark, tmp_path)
    io_metrics = []
    for run_no, (first_id, num_users) in enumerate(((0, 50), (50, 1_000), (1_050, 50))):
        existing_files = set(tmp_path.rglob("*.parquet"))
        table.merge(
            get_valid_actions(
                generate_clicks_and_orders(spark, first_id, num_users)["log"]
            ),
            run_no,
        )
        io_metrics.append(
            get_last_batch_io_metrics(
                table.query, set(tmp_path.rglob("*.parquet")) - existing_files
            )
        )
    assert io_metrics[0] == io_metrics[2] != io_metrics[1]
