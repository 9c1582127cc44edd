"""Test models for data leakage and for correct behavior on minimal training data."""

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, expr

from shoptrail import Shop
from shoptrail.models import forecast, fraud, purchase, recommendations, users
from shoptrail.plans import models
from tests.comparison import run_query, to_multiset
from tests.shops import (
    START,
    make_action,
    make_ad_click_payload,
    make_user,
    write_shop_tables,
)

CUTOFF = date(2025, 3, 24)


@pytest.fixture
def shop(spark, odd_shop):
    return Shop(spark, odd_shop)


def test_purchase_scores_ignore_actions_after_first_minute(shop, tmp_path):
    session_start = expr("min(action_time) OVER (PARTITION BY session_id)")
    truncated_actions = (
        shop.actions()
        .withColumn("started", session_start)
        .filter(f"started < '{CUTOFF}' OR action_time < started + INTERVAL 60 SECONDS")
    )

    def score_sessions(actions, model_name):
        result = purchase.predict_purchases(
            actions, shop.profiles(), CUTOFF, f"{tmp_path}/{model_name}"
        )
        return dict(result.drop("paid").collect())

    assert score_sessions(truncated_actions, "cut") == pytest.approx(
        score_sessions(shop.actions(), "whole")
    )


def test_fraud_scores_ignore_labels_from_same_fold(shop):
    all_users = shop.ad_clicks().selectExpr("user_id AS userid")

    def score_fold_zero(blacklist):
        result = fraud.score_users(shop.ad_clicks(), blacklist).filter("fold = 0")
        return dict(result.select("user_id", "score").collect())

    extended_blacklist = shop.blacklist().union(all_users.filter("pmod(userid, 3) = 0"))
    assert score_fold_zero(extended_blacklist) == pytest.approx(
        score_fold_zero(shop.blacklist())
    )


def test_age_predictions_ignore_holdout_labels(shop):
    def predict(profiles):
        return dict(users.predict_ages(shop.actions(), profiles).drop("age").collect())

    modified_profiles = shop.profiles().withColumn(
        "age", expr("if(user_id % 5 = 0, 99, age)")
    )
    assert predict(modified_profiles) == pytest.approx(predict(shop.profiles()))


def test_forecast_ignores_actions_in_forecast_horizon(shop):
    def predict(actions):
        return to_multiset(
            forecast.forecast_clicks(actions, START.date(), CUTOFF).drop(
                "actual_clicks"
            )
        )

    train_actions = shop.actions().filter(col("action_time") < CUTOFF)
    assert predict(train_actions) == predict(shop.actions())


def test_recommendations_match_brute_force_scoring(shop, odd_shop):
    seen_by_user = defaultdict(set)
    for user_id, product in run_query(
        odd_shop,
        "SELECT user_id, product_id FROM product_events WHERE user_id IS NOT NULL",
    ):
        seen_by_user[user_id].add(product)
    categories = dict(
        run_query(
            odd_shop,
            """SELECT product, first(category ORDER BY n DESC, category) FROM (
                SELECT click_product_id AS product, click_category_id AS category, count(*) AS n
                FROM valid_actions WHERE user_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL
            ) GROUP BY product""",
        )
    )
    popularity = Counter(
        product for products in seen_by_user.values() for product in products
    )
    categories = dict.fromkeys(popularity) | categories
    category_popularity = Counter(
        categories[product] for product in popularity.elements()
    )
    expected = {}
    for user_id, seen in seen_by_user.items():
        affinity = Counter(
            categories[product] for product in seen if categories[product] is not None
        )
        scores = [
            popularity[p]
            * (
                affinity[categories[p]] / category_popularity[categories[p]]
                + 20 / popularity.total()
            )
            for p in popularity.keys() - seen
        ]
        expected |= {
            (user_id, rank): score
            for rank, score in enumerate(sorted(scores, reverse=True)[:10], 1)
        }

    rows = recommendations.recommend(shop.actions()).collect()
    assert {(row.user_id, row.rank_no): row.score for row in rows} == pytest.approx(
        expected
    )
    assert not any(row.product_id in seen_by_user[row.user_id] for row in rows)


@pytest.fixture(scope="module")
def tiny_shop(tmp_path_factory):
    """Write a dataset of two users with identical activity, no payments and no blacklist entries."""
    rows = [
        make_action(
            f"s{user_id}-{day}-{n}",
            f"2025-03-{day} 1:0:{second}",
            user_id=user_id,
            **columns,
        )
        for user_id in (1, 5)
        for day, keyword in (("05", "red lamp"), ("25", "blue LAMP"), ("26", "???"))
        for n in range(2)
        for second, columns in enumerate(
            [
                {"search_keyword": keyword, "page_id": 1},
                {"click_category_id": 4, "click_product_id": 40, "page_id": 3},
                {"click_product_id": 41},
            ]
        )
    ]
    return write_shop_tables(
        tmp_path_factory.mktemp("tiny"),
        user_visit_action=rows,
        user_info=[make_user(1, age=33), make_user(5, age=70)],
        ad_click_log=[
            {
                "message_id": user_id,
                "received_at": START,
                "payload": make_ad_click_payload(START, user_id),
            }
            for user_id in (1, 5)
        ],
    )


@pytest.mark.parametrize(
    ("plan", "column", "values"),
    [
        (models.session_purchase_model, "score", [0] * 8),
        (models.click_fraud_model, "score", [0, 0]),
        (models.user_age_model, "predicted_age", [33]),
        (models.user_segments, "segment", [0, 0]),
        (models.keyword_category_model, "category_id", [4, 4]),
        (models.similar_products_model, "similar_product_id", [40, 41]),
        (models.product_recommendations, "product_id", []),
        (models.product_communities, "community_id", [40, 40]),
        (models.session_anomaly_scores, "score", [0] * 12),
    ],
)
def test_models_handle_zero_variance_data(spark, tiny_shop, plan, column, values):
    assert sorted(
        row[column] for row in plan(spark, tiny_shop).collect()
    ) == pytest.approx(values)


def test_top_categories_exclude_bot_sessions(spark, tmp_path):
    human_actions = [
        make_action(f"s{n}", f"1:{step}:{n % 60}", user_id=1, click_category_id=1)
        for n in range(60)
        for step in range(2 + n % 5)
    ]
    bot_actions = [
        make_action("robot", f"2:{n // 60}:{n % 60}", user_id=1, click_category_id=2)
        for n in range(900)
    ]
    shop_path = write_shop_tables(
        tmp_path,
        user_visit_action=human_actions + bot_actions,
        user_info=[make_user(1, age=30)],
    )
    assert to_multiset(
        models.top_categories_without_robots(spark, shop_path)
    ) == to_multiset([(1, 1, 240, 0, 0)])


def test_communities_include_all_products_of_large_order_regardless_of_position(
    spark, tmp_path
):
    def get_communities(name, reorder):
        baskets = [range(200), range(300, 306), range(303, 309)]
        orders = [
            make_action(
                f"s{n}", "1:2:3", order_product_ids=",".join(map(str, reorder(ids)))
            )
            for n, ids in enumerate(baskets)
        ]
        shop_path = write_shop_tables(tmp_path / name, user_visit_action=orders)
        return {
            row[0]: row[1]
            for row in models.product_communities(spark, shop_path).collect()
        }

    baseline = get_communities("listed", list)
    assert {baseline[product] for product in range(200)} == {0} and baseline[300] == 300
    assert (
        get_communities("shuffled", lambda ids: sorted(ids, key=lambda n: n * 37 % 11))
        == baseline
    )
