"""End-to-end CLI tests, from argument parsing to stored results."""

import pytest

from shoptrail import Shop
from shoptrail.cli import main
from shoptrail.plans import defaults
from shoptrail.plans.index import all_plans
from shoptrail.streaming.ad_filter import BlacklistFilter
from shoptrail.streaming.conversions import AdConversions
from tests.comparison import run_query, assert_matches_sql, to_multiset


def run(command: str, **options) -> None:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*command.split(), *flags])


def test_plans_command_lists_all_plans_with_descriptions(capsys):
    run("plans")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_plans())
    assert all(line.endswith(".") for line in lines)


def test_task_option_overrides_default_task(spark, odd_shop, tmp_path):
    run(
        "run filter_sessions",
        data=odd_shop,
        task=defaults.MEN_TASK,
        output=tmp_path / "out",
    )
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/out"), odd_shop, "filter_equal")


def test_streaming_commands_apply_blacklist_to_published_clicks(
    spark, odd_shop, tmp_path, capsys
):
    topic = tmp_path / "topic"
    spark.range(1).toDF("userid").write.parquet(f"{tmp_path}/requests")
    run("blacklist", input=tmp_path / "requests", blacklist=tmp_path)
    run(
        "publish",
        input=f"{odd_shop}/ad_click_outbox.parquet",
        topic=topic,
        store=tmp_path,
    )
    run("watch --catch-up", topic=topic)
    inputs = {"topic": topic, "blacklist": tmp_path}
    sink_path = f"{tmp_path}/passed"
    for _ in range(2):
        run(
            "stream blacklist-filter --catch-up",
            folder=tmp_path / "filter",
            sink=sink_path,
            **inputs,
        )
    run(
        "stream relay --catch-up",
        folder=tmp_path / "relay",
        sink=tmp_path / "onward",
        **inputs,
    )
    capsys.readouterr()
    run("watch --catch-up", **inputs)
    output_lines = capsys.readouterr().out.splitlines()

    expected = run_query(
        odd_shop,
        """SELECT user_id, ad_id FROM ad_click_outbox
        WHERE province >= 0 AND city >= 0 AND user_id > 0 AND ad_id >= 0
            AND length((epoch_us(click_time) // 1000)::VARCHAR) = 13""",
    )
    filtered_clicks = BlacklistFilter(
        spark, tmp_path / "filter", None, sink_path
    ).result()
    assert to_multiset(filtered_clicks.select("user_id", "ad_id")) == to_multiset(
        expected
    )
    assert to_multiset(
        map(int, line.split()[3:]) for line in output_lines
    ) == to_multiset(expected)
    assert to_multiset(spark.read.text(f"{tmp_path}/onward")) == to_multiset(
        zip(output_lines)
    )


def test_conf_option_sets_spark_session_config(spark, odd_shop):
    run("run scan_users", data=odd_shop, conf="spark.shoptrail.note=a=b")
    assert spark.conf.get("spark.shoptrail.note") == "a=b"


def test_conversions_job_catches_up_on_both_streams(spark, odd_shop, tmp_path):
    for name in ("ad_click_log", "user_visit_action"):
        Shop(spark, odd_shop).table(name).write.parquet(f"{tmp_path}/{name}")
    streams = {
        "topic": f"log:{tmp_path}/ad_click_log",
        "actions": tmp_path / "user_visit_action",
    }
    run("stream conversions --catch-up", folder=tmp_path, **streams)
    conversions = AdConversions(spark, tmp_path).result()
    assert_matches_sql(conversions, odd_shop, "stream_ad_conversions")


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("top-categories --data=x --store=x --task={}", "startDate is required"),
        ("run scan_users --data=x --task={}", "takes no task"),
        ("run scan_users --data=x --conf=fast", "key=value"),
        ("stream click-trend --folder=x", "needs --topic and --blacklist"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, command, message):
    with pytest.raises(SystemExit):
        run(command)
    assert message in capsys.readouterr().err
