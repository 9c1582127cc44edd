"""Evaluate models and estimates against held-out ground truth on the largest sample dataset."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from shoptrail.analytics import reach
from shoptrail.plans import ads, catalog, models, sessions
from tests.comparison import run_query, to_multiset


@pytest.fixture(scope="module")
def location(data_dir):
    return str(data_dir / "sf0.1")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def assert_ranked_lists(pdf: pd.DataFrame, group_col: str, item_col: str) -> None:
    pdf = pdf.sort_values([group_col, "rank_no"])
    assert np.isfinite(pdf.score).all()
    assert not pdf.duplicated([group_col, item_col]).any()
    assert (pdf.groupby(group_col).cumcount() + 1 == pdf.rank_no).all()
    assert (pdf.groupby(group_col).score.diff().dropna() <= 0).all()


def assert_close(estimates, expected, p95_rtol=0.05, max_rtol=0.2, scale=None) -> None:
    errors = np.abs(np.array(estimates) - np.array(expected))
    scale = np.array(expected if scale is None else scale)
    assert (errors <= np.maximum(p95_rtol * scale, 2)).mean() >= 0.95
    assert (errors <= np.maximum(max_rtol * scale, 5)).all()


def test_purchase_scores_rank_paid_sessions_higher_and_are_calibrated(
    spark, location, tmp_path
):
    result = models.session_purchase_model(
        spark, location, model_path=f"{tmp_path}/m"
    ).toPandas()
    expected = run_query(
        location,
        """SELECT session_id, paid FROM all_sessions s WHERE start_time >= '2025-03-24'
        AND NOT EXISTS (SELECT 1 FROM valid_actions a WHERE a.session_id = s.session_id
            AND pay_category_ids IS NOT NULL AND action_time < start_time + INTERVAL 60 SECOND)""",
    )
    assert sorted(zip(result.session_id, result.paid)) == sorted(expected)
    assert (tmp_path / "m" / "metadata").exists()
    assert result.score.between(0, 1).all()
    assert area_under_curve(result.score, result.paid) >= 0.64
    assert abs(result.score.mean() - result.paid.mean()) <= 0.03


def test_fraud_scores_rank_blacklisted_users_higher(spark, location):
    result = models.click_fraud_model(spark, location).toPandas()
    assert [(u,) for u in sorted(result.user_id)] == run_query(
        location, "SELECT DISTINCT user_id FROM valid_clicks ORDER BY 1"
    )
    blacklisted_users = [
        user for (user,) in run_query(location, "SELECT userid FROM ad_blacklist")
    ]
    assert (result.is_blacklisted == result.user_id.isin(blacklisted_users)).all()
    assert (result.fold == result.user_id % 3).all()
    assert result.score.between(0, 1).all()
    assert area_under_curve(result.score, result.is_blacklisted) >= 0.8


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, location
):
    result = models.product_recommendations(spark, location).toPandas()
    train, test = {}, {}
    for user, product, is_train in run_query(
        location,
        """SELECT DISTINCT user_id, product_id, action_time < '2025-03-24'
        FROM product_events WHERE user_id IS NOT NULL""",
    ):
        (train if is_train else test).setdefault(user, set()).add(product)
    popularity = pd.Series(
        [p for products in train.values() for p in products]
    ).value_counts()
    ranked_products = sorted(
        popularity.index, key=lambda product: (-popularity[product], product)
    )
    recommended = result.groupby("user_id").product_id.agg(set).to_dict()

    assert_ranked_lists(result, "user_id", "product_id")
    assert recommended.keys() == train.keys()
    assert set(result.product_id) <= set(ranked_products)
    hits = baseline_hits = 0
    for user, seen in train.items():
        assert len(recommended[user] - seen) == 10
        baseline_products = [
            p for p in ranked_products[: len(seen) + 10] if p not in seen
        ][:10]
        hits += not recommended[user].isdisjoint(test.get(user, ()))
        baseline_hits += not set(baseline_products).isdisjoint(test.get(user, ()))
    assert hits >= 1.3 * baseline_hits


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, location):
    result = models.user_segments(spark, location).toPandas()
    expected = run_query(
        location,
        """SELECT user_id, count(DISTINCT session_id), count(search_keyword),
            count(click_category_id), count(order_category_ids), count(pay_category_ids)
        FROM valid_actions WHERE user_id IS NOT NULL GROUP BY 1""",
    )
    assert to_multiset(
        result.drop(columns="segment").itertuples(index=False)
    ) == to_multiset(expected)
    log_counts = np.log1p(result.drop(columns=["user_id", "segment"]).to_numpy())
    features = (log_counts - log_counts.mean(0)) / log_counts.std(0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [features[result.segment == segment].mean(0) for segment in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (sq_distances.argmin(1) == result.segment).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(result)), result.segment].sum()
        <= 0.3 * (features**2).sum()
    )


def test_age_predictions_beat_median_baseline(spark, location):
    result = models.user_age_model(spark, location).toPandas()
    users_with_clicks = run_query(
        location,
        """SELECT user_id, age FROM user_profiles WHERE user_id IN
        (SELECT user_id FROM valid_actions WHERE click_category_id IS NOT NULL)""",
    )
    train_ages = {
        user: age
        for user, age in users_with_clicks
        if age and 1 <= age <= 100 and user % 5
    }
    assert sorted(result.user_id) == sorted(
        user for user, _ in users_with_clicks if user not in train_ages
    )
    assert result.predicted_age.between(1, 100).all()
    baseline_mae = (result.age - np.median(list(train_ages.values()))).abs().mean()
    assert (result.age - result.predicted_age).abs().mean() <= 0.85 * baseline_mae


def test_keyword_model_is_at_least_as_accurate_as_exact_lookup(spark, location):
    result = (
        models.keyword_category_model(spark, location)
        .toPandas()
        .set_index("search_keyword")
    )
    attributed_clicks = pd.DataFrame(
        run_query(
            location,
            "SELECT search_keyword, category_id, action_time < '2025-03-24' FROM credited_clicks",
        ),
        columns=["keyword", "category", "is_past"],
    )
    train = attributed_clicks[attributed_clicks.is_past]
    test = attributed_clicks[~attributed_clicks.is_past]
    mode_by_keyword = train.groupby("keyword").category.agg(
        lambda categories: categories.mode()[0]
    )
    baseline_predictions = test.keyword.map(mode_by_keyword).fillna(
        train.category.mode()[0]
    )
    assert result.test_clicks.to_dict() == test.keyword.value_counts().to_dict()
    n_correct = (test.keyword.map(result.category_id) == test.category).sum()
    assert n_correct >= (baseline_predictions == test.category).sum()


def test_forecast_beats_category_mean_baseline(spark, location):
    result = models.category_click_forecast(spark, location).toPandas()
    daily_means = dict(
        run_query(
            location,
            """SELECT category_id, count(*) / 21 FROM category_events WHERE kind = 'click'
            AND action_time::DATE BETWEEN '2025-03-03' AND '2025-03-23' GROUP BY 1""",
        )
    )
    assert len(result) == 7 * len(daily_means)
    expected = run_query(
        location,
        """SELECT category_id, action_time::DATE AS day, count(*) FROM category_events
        WHERE kind = 'click' AND day BETWEEN '2025-03-24' AND '2025-03-30' GROUP BY ALL""",
    )
    nonzero_actuals = result[result.actual_clicks != 0].drop(columns="predicted_clicks")
    assert to_multiset(nonzero_actuals.itertuples(index=False)) == to_multiset(
        row for row in expected if row[0] in daily_means
    )
    assert (result.predicted_clicks >= 0).all()
    baseline_error = (
        (result.category_id.map(daily_means) - result.actual_clicks).abs().sum()
    )
    assert (
        result.predicted_clicks - result.actual_clicks
    ).abs().sum() <= 0.95 * baseline_error


def test_similar_products_share_category_more_often_than_chance(spark, location):
    result = models.similar_products_model(spark, location).toPandas()
    categories = dict(
        run_query(
            location,
            """SELECT click_product_id, mode(click_category_id) FROM valid_actions
            WHERE click_product_id IS NOT NULL
            GROUP BY 1 HAVING count(DISTINCT session_id) >= 10""",
        )
    )
    assert_ranked_lists(result, "product_id", "similar_product_id")
    assert result.groupby("product_id").size().to_dict() == dict.fromkeys(categories, 5)
    assert set(result.similar_product_id) <= set(categories)
    assert (result.product_id != result.similar_product_id).all()
    random_match_rate = (pd.Series(categories).value_counts(normalize=True) ** 2).sum()
    same_category = result.product_id.map(categories) == result.similar_product_id.map(
        categories
    )
    assert same_category.mean() >= 5 * random_match_rate


def test_communities_recover_product_categories(spark, location):
    result = models.product_communities(spark, location).toPandas()
    assert [(p,) for p in sorted(result.product_id)] == run_query(
        location, "SELECT DISTINCT product_id FROM product_events ORDER BY 1"
    )
    members = result.groupby("community_id").product_id
    assert (members.transform("size") == result.community_size).all()
    assert (members.transform("min") == result.community_id).all()
    assert result.community_size.median() >= 20
    assert result.fits_category.dropna().mean() >= 0.7


def test_anomaly_scores_detect_bot_sessions(spark, location):
    result = models.session_anomaly_scores(spark, location).toPandas()
    is_bot = result.user_id == result.groupby("user_id").step_length.sum().idxmax()
    bot_sessions = result[is_bot]
    human_sessions = result[~is_bot]
    assert np.isfinite(result.score).all()
    assert (
        bot_sessions.step_length[bot_sessions.is_anomalous].sum()
        >= 0.9 * bot_sessions.step_length.sum()
    )
    assert human_sessions.is_anomalous.mean() <= 0.01


def test_approx_category_reach_is_within_tolerance(spark, location):
    rows = sorted(map(tuple, catalog.approx_category_reach(spark, location).collect()))
    expected = run_query(
        location,
        """SELECT action_time::DATE, click_category_id, count(*), count(DISTINCT user_id),
            count(DISTINCT session_id)
        FROM valid_actions WHERE click_category_id IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    for column in (3, 4):
        assert_close([row[column] for row in rows], [row[column] for row in expected])


def test_approx_rolling_ad_reach_is_within_tolerance(spark, location):
    rows = sorted(map(tuple, ads.approx_rolling_ad_reach(spark, location).collect()))
    expected = run_query(
        location,
        """SELECT ad_id, day, count(DISTINCT user_id) FILTER (click_date = day),
            count(DISTINCT user_id) FILTER (click_date > day - 7), count(DISTINCT user_id)
        FROM (SELECT DISTINCT ad_id, click_date AS day FROM passing_clicks)
        JOIN passing_clicks USING (ad_id) WHERE click_date <= day GROUP BY ALL ORDER BY ALL""",
    )
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    for column in (2, 3, 4):
        assert_close([row[column] for row in rows], [row[column] for row in expected])


def test_approx_audience_overlap_is_within_tolerance(spark, location):
    result = catalog.approx_category_audience_overlap(spark, location).toPandas()
    audiences = {
        category: set(users)
        for category, users in run_query(
            location,
            """SELECT click_category_id, list(user_id) FROM valid_actions
            WHERE click_category_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1""",
        )
    }
    pairs = list(zip(result.category_a, result.category_b))
    assert sorted(pairs) == list(combinations(sorted(audiences), 2))
    union_sizes = [len(audiences[a] | audiences[b]) for a, b in pairs]
    intersection_sizes = [len(audiences[a] & audiences[b]) for a, b in pairs]
    assert_close(result.approx_either, union_sizes, 0.03, 0.15)
    assert_close(result.approx_both, intersection_sizes, 0.03, 0.15, scale=union_sizes)


def test_high_cardinality_sketches_are_unaffected_by_duplicates_and_partitioning(spark):
    # Category c is clicked by user IDs in [20,000 * c, 20,000 * c + 100,000).
    clicks = spark.range(400_000).selectExpr(
        "id % 4 AS click_category_id",
        "id DIV 4 + 20000 * (id % 4) AS user_id",
        "string(id DIV 8) AS session_id",
        "TIMESTAMP '2025-03-04 10:00:00' AS action_time",
    )
    baseline = (
        reach.estimate_category_reach(clicks)
        .drop("click_count")
        .sort("category_id")
        .collect()
    )
    with_duplicates = reach.estimate_category_reach(
        clicks.union(clicks).repartition(5)
    ).drop("click_count")
    assert with_duplicates.sort("category_id").collect() == baseline
    assert_close([row.approx_users for row in baseline], [100_000] * 4)
    assert_close([row.approx_sessions for row in baseline], [50_000] * 4)

    overlap = reach.estimate_category_audience_overlap(clicks).toPandas()
    offset = 20_000 * (overlap.category_b - overlap.category_a)
    assert_close(overlap.approx_either, 100_000 + offset, 0.03, 0.15)
    assert_close(
        overlap.approx_both, 100_000 - offset, 0.03, 0.15, scale=100_000 + offset
    )


def test_approx_session_quantiles_are_within_rank_error_bound(spark, location):
    rows = sessions.approx_session_quantiles(spark, location).collect()
    lengths = {}
    for day, visit_lengths, step_lengths in run_query(
        location,
        """SELECT start_time::DATE, list(visit_length), list(step_length)
        FROM all_sessions GROUP BY 1""",
    ):
        lengths[day, "visit_length"], lengths[day, "step_length"] = sorted(
            visit_lengths
        ), sorted(step_lengths)
    assert {(row.start_date, row.metric) for row in rows} == set(lengths)
    for row in rows:
        values = np.array(lengths[row.start_date, row.metric])
        assert row.sessions == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.002 * len(values) + 1
            )
