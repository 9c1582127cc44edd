"""Test the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from shoptrail import Shop, Task
from shoptrail.analytics import categories
from shoptrail.operators import joins
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.plans import catalog, cohorts, defaults, logs, sessions
from shoptrail.warehouse.loading import split_by_load_date


@pytest.fixture
def explained(capsys):
    def explain(df, mode="formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_top_categories_uses_one_pruned_log_scan_and_no_global_sort(
    spark, odd_shop, explained
):
    shop = Shop(spark, odd_shop)
    task = Task.from_json(defaults.AGE_TASK)
    actions = shop.actions(task.start_date, task.end_date)
    plan = explained(categories.get_top_categories(actions, shop.profiles(), task))
    assert plan.count("ReadSchema: struct<action_date") == 1
    assert "GreaterThanOrEqual(action_date,2025-03-04)" in plan
    assert "TakeOrderedAndProject" in plan
    assert not re.search(
        "search_keyword|city_id|username|Python|Cartesian|NestedLoop", plan
    )


@pytest.mark.parametrize(
    "plan", [cohorts.task_top_categories, sessions.page_flow_conversion]
)
def test_reports_scan_action_log_once(spark, odd_shop, explained, plan):
    assert explained(plan(spark, odd_shop)).count("ReadSchema: struct<action_date") == 1


def test_load_date_filters_are_pushed_down(spark, odd_shop, explained):
    raw_actions = Shop(spark, odd_shop).raw_actions()
    second_batch_plan = explained(
        split_by_load_date(raw_actions, "user_visit_action", defaults.WEEK_START_DATES)[
            1
        ]
    )
    assert "GreaterThanOrEqual(action_date,2025-03-10)" in second_batch_plan
    assert "LessThan(action_date,2025-03-17)" in second_batch_plan


@pytest.mark.parametrize("k", [3, 5000])
def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, explained, k):
    df = spark.range(100_000).withColumn("key", col("id") % 2)
    plan = explained(top_k_per_group(df, ["key"], ["id"], k), "simple")
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_uses_aqe_skew_join_with_aggregated_lookup(
    spark, settings, explained, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    facts = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "rand(0) AS x"
    )
    lookup = spark.range(3000).selectExpr("id % 1000 AS key").groupBy("key").count()
    totals = joins.lookup_join(facts, lookup, "key", how).groupBy("key").sum()
    totals.collect()
    assert "skew=true" in explained(totals, "simple")


def test_filter_by_key_avoids_partition_skew_on_duplicate_rows(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    df = spark.range(0, 90_000, 1, 32).selectExpr("if(id % 3 = 0, 0, id) AS key")
    filtered_df = joins.filter_by_key(df, spark.range(90_000).toDF("key"))
    partition_sizes = [
        n for _, n in filtered_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 2 * 90_000 / 16


@pytest.mark.parametrize(
    "plan",
    [
        cohorts.category_full_counts,
        catalog.product_performance,
        catalog.category_conversion_funnel,
        logs.normalize_action_log,
        logs.scan_actions_by_date,
        sessions.page_transitions,
    ],
)
def test_codegen_method_size_stays_below_jit_limit(
    spark, odd_shop, settings, explained, plan
):
    df = plan(spark, odd_shop)
    settings({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explained(df, "codegen"))
    assert 0 < max(map(int, method_sizes)) < 8000
