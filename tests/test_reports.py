"""Test reports against hand-computed results, and against brute force if no reference SQL exists."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col

from shoptrail import Shop, Task
from shoptrail.analytics import archive, cohorts, pages, patterns, sessions
from shoptrail.functions import parsing
from shoptrail.functions.buckets import BUCKETS
from shoptrail.plans import cohorts as cohort_plans
from shoptrail.plans import defaults, sql
from shoptrail.runtime import materialize
from tests.comparison import run_query, assert_matches_sql, to_multiset, connect
from tests.shops import MAX_BIGINT, make_action, make_user, write_shop_tables
from tests.traffic import record_exchange_metrics


@pytest.fixture(scope="module")
def small_shop(tmp_path_factory):
    return write_shop_tables(
        tmp_path_factory.mktemp("small"),
        user_info=[
            make_user(1, age=20),
            make_user(1, age=20),
            make_user(2, age=50),
            make_user(3, 0, age=30),
        ]
        + [make_user(3, 1, age=51)],
        user_visit_action=[
            make_action("s1", "2:0:6", user_id=1, click_category_id=7),
            make_action("s1", "2:0:7", user_id=-1, click_category_id=7),
            make_action("s1", "2:0:9", user_id=3, order_category_ids="7,8"),
            make_action("s1", "2025-03-30 1:0:0", user_id=1, click_category_id=7),
            make_action("s2", "3:5:0", user_id=2, click_category_id=8),
            make_action("s2", "3:5:10", user_id=2, search_keyword="small lamp"),
            make_action("s2", "3:5:20", user_id=2, search_keyword="lamp"),
            make_action("s2", "3:5:30", user_id=2, click_category_id=8),
            make_action("s2", "3:6:1", user_id=2, pay_category_ids="8,19"),
            make_action("s2", "25:0:0", user_id=2, click_category_id=8),
            make_action("s3", "4:0:0", user_id=3, click_category_id=9),
            make_action("s4", "5:0:0", user_id=4, click_category_id=9),
            make_action("s5", "6:0:0", user_id=1),
        ],
    )


def test_top_categories_count_only_valid_in_range_cohort_actions(spark, small_shop):
    actual_df = cohort_plans.top_categories(spark, small_shop).drop("task_id")
    assert to_multiset(actual_df) == to_multiset(
        [(1, 8, 2, 1, 1), (2, 7, 2, 1, 0), (3, 19, 0, 0, 1)]
    )


def test_zero_second_session_is_counted_but_excluded_from_duration_buckets(
    spark, small_shop
):
    counters = dict(cohort_plans.session_stat_counters(spark, small_shop).collect())
    assert len(counters) == 16
    assert +Counter(counters) == {
        "session_count": 3,
        "1s_3s": 1,
        "1m_3m": 1,
        "1_3": 2,
        "4_6": 1,
    }


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({"startAge": 20}, {"s1", "s2", "s3", "s5"}),
        ({"categoryIds": "7,19"}, {"s1"}),
        ({"keywords": "lamp"}, {"s2"}),
        ({"keywords": "amp"}, set()),
        ({"sex": "male"}, set()),
    ],
)
def test_cohort_filters(spark, small_shop, filters, expected):
    actual_df = cohort_plans.filter_sessions(
        spark, small_shop, defaults.task_json(**filters)
    )
    assert {row.session_id for row in actual_df.collect()} == expected


def test_bucket_bounds_are_inclusive(spark):
    seconds = [
        0,
        1,
        3,
        4,
        6,
        7,
        9,
        10,
        30,
        31,
        60,
        61,
        180,
        181,
        600,
        601,
        1800,
        1801,
        10**12,
    ]
    steps = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 10**12]
    for metric, values in (("visit_length", seconds), ("step_length", steps)):
        df = spark.createDataFrame([(value,) for value in values], [metric])
        histogram = dict(sessions.compute_length_histogram(df, metric).collect())
        assert histogram == {label: 2 for label, _, _ in BUCKETS[metric]}


def test_observed_counters_match_computed_session_counters(spark, small_shop):
    observation = Observation()
    cohort = cohort_plans.filter_range(spark, small_shop)
    cohort.observe(observation, *sessions.counter_aggregates()).collect()
    assert observation.get == dict(sessions.compute_session_counters(cohort).collect())


def test_parse_id_list_accepts_only_ids_within_bigint_range(spark):
    numbers = [
        MAX_BIGINT + sign * 10**exponent
        for exponent in range(19)
        for sign in (-1, 0, 1)
    ]
    texts = {
        f"0,{'0' * zeros}{n},": n
        for n in [*numbers, 0, 10**18, 10**19]
        for zeros in (0, 30)
    }
    expected = {text: [0, n] if n <= MAX_BIGINT else None for text, n in texts.items()}
    expected["12," * 200_000] = [12] * 200_000
    df = spark.createDataFrame([(text,) for text in expected], ["ids"])
    assert dict(df.select("ids", parsing.parse_id_list("ids")).collect()) == expected


def create_hourly_sessions_df(spark, session_counts: dict[tuple[int, int], int]):
    rows = [
        (f"{day}-{hour}-{n}", datetime(2025, 3, day, hour))
        for (day, hour), count in session_counts.items()
        for n in range(count)
    ]
    return spark.createDataFrame(rows, "session_id STRING, start_time TIMESTAMP")


def test_batched_task_cohorts_match_single_task_cohorts(spark, odd_shop):
    shop = Shop(spark, odd_shop)
    task_configs = (
        defaults.SALE_DAY_TASK,
        defaults.LAMP_TASK,
        defaults.ALL_FILTERS_TASK,
    )
    tasks = {str(n): Task.from_json(config) for n, config in enumerate(task_configs)}
    batched_df = cohorts.build_task_cohorts(shop.actions(), shop.profiles(), tasks)
    columns = ["session_id", "start_time", "visit_length", "step_length"]
    for task_id, task in tasks.items():
        expected_df = cohorts.get_cohort_sessions(
            shop.actions(), shop.profiles(), task
        ).select(columns)
        assert to_multiset(
            batched_df.filter(col("task_id") == task_id).select(columns)
        ) == to_multiset(expected_df)


def test_page_flow_funnels_match_sql_when_sessions_are_chunked(
    spark, odd_shop, monkeypatch
):
    monkeypatch.setattr(pages, "_LONG_SESSION_STEPS", 2)
    funnels = cohort_plans.task_page_flows(spark, odd_shop)
    assert_matches_sql(funnels, odd_shop, "task_page_flows")


def test_member_listings_match_sql_when_paginated(spark, odd_shop, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    profiles = Shop(spark, odd_shop).profiles()
    listings = archive.list_members_by_city(profiles)
    assert archive.paginate_city_members(profiles).count() > listings.count()
    assert_matches_sql(listings, odd_shop, "group_members")


def test_payment_probabilities_match_fixed_point_iteration(spark, odd_shop):
    session_paths = defaultdict(list)
    transitions = defaultdict(Counter)
    for session, page, is_payment in run_query(
        odd_shop,
        """SELECT session_id, page_id, pays FROM (
            SELECT *, pay_category_ids IS NOT NULL AS pays FROM valid_actions
        ) WHERE page_id IS NOT NULL ORDER BY action_time, page_id, pays""",
    ):
        session_paths[session] += [page, "paid"] if is_payment else [page]
    for path in session_paths.values():
        for page, next_state in zip(path, [*path[1:], "left"]):
            if page == "paid":
                break
            transitions[page][next_state] += 1
    probabilities = defaultdict(float, paid=1.0)
    for _ in range(2000):
        for page, counts in transitions.items():
            probabilities[page] = (
                sum(n * probabilities[next_state] for next_state, n in counts.items())
                / counts.total()
            )

    rows = pages.compute_payment_probabilities(
        Shop(spark, odd_shop).actions()
    ).collect()
    assert {page: n for page, n, _ in rows} == {
        page: n.total() for page, n in transitions.items()
    }
    assert {page: p for page, _, p in rows} == pytest.approx(
        {p: probabilities[p] for p in transitions}
    )


@pytest.mark.parametrize("seed", range(3))
def test_pruning_long_path_to_payment_preserves_patterns(spark, tmp_path, seed):
    rng = random.Random(seed)
    steps = [
        set(rng.choices(range(5), [30, 12, 2, 1, 1], k=rng.randint(1, 2)))
        for _ in range(40)
    ]
    rows = [
        make_action("s", f"{n // 15}:{n % 15}:0", page_id=page)
        for n, step in enumerate(steps)
        for page in step
    ]
    shop = write_shop_tables(
        tmp_path,
        user_visit_action=[
            *rows,
            make_action("s", "9:0:0", page_id=9, pay_category_ids="1"),
        ],
    )
    expected = {
        ">".join(map(str, pattern))
        for length in (2, 3, 4)
        for subsequence in combinations(steps, length)
        for pattern in product(*subsequence)
    }
    actual_df = patterns.mine_frequent_paths_to_payment(
        Shop(spark, shop).actions(), Fraction(1), 4
    )
    assert {row.pattern_pages for row in actual_df.collect()} == expected


@pytest.mark.parametrize(
    ("similarity", "min_products"), [(0.5, 5), (0.3, 1), (0.8, 2), (1, 3)]
)
def test_find_similar_users_matches_brute_force_jaccard(
    spark, monkeypatch, similarity, min_products
):
    monkeypatch.setattr("shoptrail.operators.similarity._TWINS_PER_SHARD", 2)
    rng = random.Random(min_products)
    weights = [1 / (1 + product) for product in range(40)]
    product_sets = [
        set(rng.choices(range(40), weights, k=rng.choice([2, 5, 9, 30])))
        for _ in range(150)
    ]
    product_sets += [*product_sets[:9], *product_sets[5:15] * 4, set(range(40))]
    clicks = spark.createDataFrame(
        [
            (user_id, product)
            for user_id, products in enumerate(product_sets)
            for product in products
        ],
        "user_id BIGINT, click_product_id BIGINT",
    )
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(product_sets), 2)
        if min(len(x), len(y)) >= min_products and len(x & y) / len(x | y) >= similarity
    ]
    assert to_multiset(
        patterns.find_similar_users(clicks, similarity, min_products)
    ) == to_multiset(expected)


def test_find_similar_users_does_not_shuffle_low_overlap_pairs(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    product_sets = [rng.sample(range(400), 20) for _ in range(500)]
    product_sets.append([*product_sets[0][:15], *range(400, 405)])
    rows = [
        (user_id, product)
        for user_id, products in enumerate(product_sets)
        for product in products
    ]
    clicks = spark.createDataFrame(rows, "user_id BIGINT, click_product_id BIGINT")
    exchange_metrics = record_exchange_metrics(monkeypatch)
    assert to_multiset(materialize(patterns.find_similar_users(clicks))) == to_multiset(
        [(0, 500, 15, 0.6)]
    )
    assert max(metrics["shuffled"] for metrics in exchange_metrics) < 5 * len(rows)


@pytest.mark.parametrize("delimiter", ["|", ".", "\\", "*|", "；", "\t"])
def test_rewrite_field_supports_arbitrary_delimiters(spark, delimiter):
    line = delimiter.join(["a=1", "", "b", "b=2", ""])
    lines = spark.createDataFrame([(line,)], ["packed"])
    rewritten_df = archive.rewrite_field(lines, "b", "$1", delimiter)
    expected = delimiter.join(["a=1", "", "b=$1", "b=2", ""])
    assert to_multiset(rewritten_df) == to_multiset([(expected, True)])
    assert to_multiset(
        archive.rewrite_field(rewritten_df, "b", "$1", delimiter)
    ) == to_multiset([(expected, False)])
    with pytest.raises(ValueError, match="one piece"):
        archive.rewrite_field(lines, "b", f"x{delimiter}y", delimiter)
