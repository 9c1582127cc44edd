"""Test the generic operators against native window functions and brute-force references."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    last,
    lead,
    lit,
    rank,
    row_number,
    timestamp_seconds,
)

from shoptrail.analytics.fraud import detect_click_rings
from shoptrail.operators import graphs, joins, overlaps, ranking, sequences
from shoptrail.operators.markov import absorption_probabilities
from shoptrail.operators.overlaps import overlapping_pairs
from tests.comparison import to_multiset
from tests.traffic import record_exchange_metrics


@pytest.fixture
def series(spark):
    """Return rows with unique positions per key, one hot key, and gaps that leave buckets empty."""
    rng = random.Random(0)
    rows = [
        (key, position, rng.choice([None, None, rng.randrange(9)]))
        for key, size in {"hot": 300, "few": 12, "two": 2, "one": 1}.items()
        for position in rng.sample(range(-400, 400), size)
    ]
    return spark.createDataFrame(rows, "key STRING, position BIGINT, value BIGINT")


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_with_lead_columns_matches_native_lead(series, width):
    lead_specs = {"next": ("value", 1), "third": ("position", 3)}
    window = Window.partitionBy("key").orderBy("position")
    actual_df = sequences.with_lead_columns(
        series, "key", ["position"], floor(col("position") / width), lead_specs
    )
    expected_cols = {
        name: lead(*spec).over(window) for name, spec in lead_specs.items()
    }
    assert to_multiset(actual_df) == to_multiset(series.withColumns(expected_cols))


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_total_and_forward_fill_match_native_windows(series, width):
    window = Window.partitionBy("key").orderBy("position")
    args = (series, ["key"], col("position"), width, "value", "result")
    total = coalesce(F.sum("value").over(window), lit(0))
    latest = last("value", ignorenulls=True).over(window)
    assert to_multiset(sequences.running_total(*args)) == to_multiset(
        series.withColumn("result", total)
    )
    assert to_multiset(sequences.forward_fill(*args)) == to_multiset(
        series.withColumn("result", latest)
    )


@pytest.mark.parametrize("keep", [True, False])
@pytest.mark.parametrize(
    ("broadcast_up_to", "heaviest"), [(10, 1), (0, 1), (0, 2), (0, 10)]
)
def test_filter_by_key_matches_semi_and_anti_joins(
    spark, series, monkeypatch, keep, broadcast_up_to, heaviest
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_up_to)
    monkeypatch.setattr(joins, "HEAVIEST_KEYS", heaviest)
    df = series.union(series).replace("one", None)
    keys = spark.createDataFrame(
        [("hot",), ("two",), ("two",), ("absent",), (None,)], ["key"]
    )
    expected_df = df.join(keys, "key", "left_semi" if keep else "left_anti")
    assert to_multiset(joins.filter_by_key(df, keys, keep)) == to_multiset(expected_df)


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark):
    def ts(minutes):
        return datetime(2025, 3, 5) + timedelta(minutes=minutes)

    left_rows = [
        (1, ts(0)),
        (1, ts(5)),
        (1, ts(5)),
        (1, ts(999)),
        (1, ts(5000)),
        (2, ts(9)),
    ]
    right_rows = [(1, ts(5), "first"), (1, ts(1000), None), (None, ts(0), "nobody's")]
    joined = sequences.as_of_join(
        spark.createDataFrame([*left_rows, (None, ts(9))], "key INT, asked TIMESTAMP"),
        spark.createDataFrame(right_rows, "key INT, since TIMESTAMP, label STRING"),
        "key",
        "asked",
        "since",
    )
    assert to_multiset(joined) == to_multiset(
        [
            (1, ts(0), None, None),
            (1, ts(5), ts(5), "first"),
            (1, ts(5), ts(5), "first"),
            (1, ts(999), ts(5), "first"),
            (1, ts(5000), ts(1000), None),
            (2, ts(9), None, None),
            (None, ts(9), None, None),
        ]
    )


def test_lower_median_handles_wide_value_ranges(spark):
    groups = {
        "odd": [-(10**9), 0, 10**9],
        "even": [1, 2, 10**6, 10**7],
        "heavy": [5] * 9 + [-1] * 8,
    }
    rows = [
        (key, *pair)
        for key, values in groups.items()
        for pair in Counter(values).items()
    ]
    histogram = spark.createDataFrame(rows, "key STRING, value BIGINT, n BIGINT")
    medians = sequences.lower_median(histogram, ["key"], "value", "n", "median")
    assert dict(medians.collect()) == {"odd": 0, "even": 2, "heavy": 5}


def test_rankings_match_native_windows_across_many_partitions(series, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = series.fillna(0)
    order = [desc("value"), "key", "position"]
    numbered = df.withColumn("rank_no", row_number().over(Window.orderBy(*order)))
    assert to_multiset(ranking.with_row_number(df, order)) == to_multiset(numbered)

    top = ranking.top_k_overall(df, order, 20)
    assert to_multiset(top.union(top)) == to_multiset(
        numbered.filter("rank_no <= 20").collect() * 2
    )

    ranked = ranking.rank_by_count(df, "value", "rank", "n").select(
        *df.columns, "rank", "n"
    )
    expected_df = df.select(
        "*", rank().over(Window.orderBy(desc("value"))), lit(df.count())
    )
    assert to_multiset(ranked) == to_multiset(expected_df)


@pytest.mark.parametrize(
    ("min_shared", "small"), [(1, 4), (2, 4), (3, 1), (3, 6), (4, 8), (3, 99)]
)
def test_overlapping_pairs_matches_brute_force(spark, monkeypatch, min_shared, small):
    monkeypatch.setattr(overlaps, "_MEMBERS_PER_TILE", 4)
    rng = random.Random(small)
    sizes = [60, 60, 40, 25, 12, 12, 9, 9, 7, *[rng.randint(1, 6) for _ in range(60)]]
    groups = [
        (sorted({0, *rng.sample(range(60), size)}), rng.randint(1, 3)) for size in sizes
    ]
    pair_weights = defaultdict(list)
    for members, weight in groups:
        for pair in combinations(members, 2):
            pair_weights[pair].append(weight)
    memberships = spark.createDataFrame(
        [
            (m, key, weight)
            for key, (members, weight) in enumerate(groups)
            for m in members
        ],
        "member BIGINT, group_key BIGINT, weight BIGINT",
    )
    expected = [
        (*pair, sum(weights))
        for pair, weights in pair_weights.items()
        if len(weights) >= min_shared
    ]
    assert to_multiset(
        overlapping_pairs(memberships, min_shared, small)
    ) == to_multiset(expected)


@pytest.mark.parametrize("min_shared", [2, 3, 4])
def test_overlapping_pairs_when_all_groups_are_large(spark, min_shared):
    rng = random.Random(min_shared)
    groups = [
        set(rng.sample(range(40), rng.choice([*range(1, 8), 3, 4, 35])))
        for _ in range(150)
    ]
    memberships = spark.createDataFrame(
        [(member, key, 1) for member, keys in enumerate(groups) for key in keys],
        "member BIGINT, group_key BIGINT, weight BIGINT",
    )
    overlap_counts = [
        (a, b, len(x & y)) for (a, x), (b, y) in combinations(enumerate(groups), 2)
    ]
    expected = [pair for pair in overlap_counts if pair[2] >= min_shared]
    assert to_multiset(
        overlapping_pairs(memberships, min_shared, small=2)
    ) == to_multiset(expected)


def test_overlapping_pairs_avoids_pair_explosion_on_skewed_groups_and_members(spark):
    # A self-join on either large group, or on member 0's groups, would produce five billion rows.
    large_groups = spark.range(100_000).selectExpr(
        "id AS member", "explode(array(-1, -2, id)) AS group_key"
    )
    hot_member_groups = spark.range(100_000, 200_000).selectExpr(
        "explode(array(0, id))", "id"
    )
    extra_overlap = spark.createDataFrame([(8, 7)], "member BIGINT, group_key BIGINT")
    memberships = (
        large_groups.union(hot_member_groups)
        .union(extra_overlap)
        .withColumn("weight", lit(1))
    )
    assert to_multiset(overlapping_pairs(memberships, 3)) == to_multiset([(7, 8, 3)])


@pytest.mark.parametrize(("min_shared", "small"), [(2, 1), (3, 5)])
def test_overlap_graph_pairs_at_distance_two_match_overlapping_pairs(
    spark, min_shared, small
):
    rng = random.Random(min_shared)
    groups = [
        set(rng.sample(range(90), rng.choice([*range(1, 9), 3, 4]))) for _ in range(80)
    ]
    groups = [
        keys | set(range(100, 106 * (n % 9 == 0))) for n, keys in enumerate(groups)
    ]
    groups += [set(range(70)), set(range(20, 90))]
    memberships = spark.createDataFrame(
        [(member, key, 1) for member, keys in enumerate(groups) for key in keys],
        "member BIGINT, group_key BIGINT, weight BIGINT",
    )
    actual_pairs, hubs = set(), defaultdict(list)
    for source, target, length in overlaps.overlap_graph(
        memberships, min_shared, small
    ).collect():
        assert length == (1 if target < 0 else 2)
        hubs[target if target < 0 else (source, target)] += [source, target]
    for members in hubs.values():
        actual_pairs.update(
            combinations(sorted({member for member in members if member >= 0}), 2)
        )
    pairs = combinations(enumerate(groups), 2)
    assert actual_pairs == {
        (a, b) for (a, x), (b, y) in pairs if len(x & y) >= min_shared
    }


def test_large_click_farm_is_detected_as_one_ring_with_exact_hop_counts(spark):
    # Each account also clicks one unique ad and one shared with a neighbour.
    # Enumerating all account pairs in the click farm would produce five billion rows.
    farm_clicks = spark.range(100_000).selectExpr(
        "id AS user_id", "explode(array(1, 2, 3, -1 - id, 10 + id DIV 2)) AS ad_id"
    )
    bridge_clicks = spark.range(99_999, 100_001).selectExpr(
        "id", "explode(array(4, 5, 6))"
    )
    clicks = farm_clicks.union(bridge_clicks).withColumn(
        "click_time", timestamp_seconds(lit(0))
    )
    rings = detect_click_rings(clicks, spark.sql("SELECT 5L AS userid"))
    sizes = rings.groupBy("ring_id", "ring_size", "hops").count()
    assert to_multiset(sizes) == to_multiset(
        (0, 100_001, hops, n) for hops, n in enumerate([1, 99_999, 1])
    )


def create_edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "source BIGINT, target BIGINT")


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = list(pairwise(range(1000, 1400)))
    star = [(50, leaf) for leaf in range(10, 40)]
    components = graphs.connected_components(
        create_edges_df(spark, [*chain, *star, *star, (7, 7)])
    )
    expected = [(node, 1000, 400) for node in range(1000, 1400)]
    expected += [(node, 10, 31) for node in [50, *range(10, 40)]]
    assert to_multiset(components) == to_multiset(expected)


def test_shortest_path_lengths_use_nearest_seed(spark):
    edges = create_edges_df(
        spark, [*pairwise([0, 1, 2, 3, 4, 5, 6, 0]), (4, 7), (8, 7), (20, 21)]
    )
    seeds = spark.createDataFrame([(0,), (8,), (8,)], "node BIGINT")
    hops = {0: 0, 1: 1, 2: 2, 3: 3, 4: 2, 5: 2, 6: 1, 7: 1, 8: 0}
    assert to_multiset(graphs.shortest_path_lengths(edges, seeds)) == to_multiset(
        hops.items()
    )


def test_shortest_path_lengths_on_long_chain_and_cycle(spark):
    chain, cycle = range(700), range(1000, 1301)
    edges = create_edges_df(spark, [*pairwise(chain), *pairwise([*cycle, 1000])])
    seeds = spark.createDataFrame([(0,), (1000,)], "node BIGINT")
    expected = [(n, n) for n in chain] + [(n, min(n - 1000, 1301 - n)) for n in cycle]
    assert to_multiset(graphs.shortest_path_lengths(edges, seeds)) == to_multiset(
        expected
    )


def test_detect_communities_separates_cliques_joined_by_bridge(spark):
    pairs = [*combinations(range(8), 2), *combinations(range(10, 18), 2), (0, 10)]
    labels = graphs.detect_communities(
        create_edges_df(spark, pairs).withColumn("weight", lit(1))
    )
    assert dict(labels.collect()) == dict.fromkeys(range(8), 0) | dict.fromkeys(
        range(10, 18), 10
    )


def test_detect_communities_converges_or_raises_at_max_rounds(spark):
    rng = random.Random(0)
    intra_community_pairs = [
        (a, b) for a, b in combinations(range(240), 2) if a % 6 == b % 6
    ]
    pairs = [pair for pair in intra_community_pairs if rng.random() < 0.3]
    edges = create_edges_df(spark, pairs).withColumn("weight", lit(1))
    assert dict(graphs.detect_communities(edges).collect()) == {
        node: node % 6 for node in range(240)
    }
    with pytest.raises(RuntimeError, match="did not settle"):
        graphs.detect_communities(edges, max_rounds=7)


def test_pagerank_matches_power_iteration_when_hubs_are_sharded(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_PER_SHARD", 3)
    weights = np.random.default_rng(0).integers(-3, 4, (15, 15)).clip(0)
    weights[-3:] = 0
    weights[:, -1] = 0
    rows = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    edges = spark.createDataFrame(rows, "source BIGINT, target BIGINT, weight BIGINT")
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(15, 1 / 15) for row in weights]
    )
    scores = np.full(15, 1 / 15)
    for _ in range(4):
        scores = 0.15 / 15 + 0.85 * scores @ transition_matrix
    actual_df = graphs.pagerank(spark.range(15).toDF("node"), edges, iterations=4)
    assert dict(actual_df.collect()) == pytest.approx(
        dict(enumerate(scores)), rel=1e-12
    )


def test_pagerank_does_not_broadcast_nodes(spark, monkeypatch):
    nodes = spark.range(50).toDF("node")
    cycle_edges = nodes.selectExpr(
        "node AS source", "(node + 1) % 50 AS target", "1 AS weight"
    )
    exchange_metrics = record_exchange_metrics(monkeypatch)
    actual_df = graphs.pagerank(nodes, cycle_edges, iterations=3)
    assert dict(actual_df.collect()) == pytest.approx(dict.fromkeys(range(50), 1 / 50))
    assert exchange_metrics and not any(
        metrics["broadcast"] for metrics in exchange_metrics
    )


def test_absorption_probabilities_with_self_loops_and_zero_probability_state(spark):
    transitions = spark.createDataFrame(
        [
            (1, 1, False, 1000),
            (1, 2, False, 1),
            (1, None, False, 9),
            (2, 1, False, 1),
            (2, None, True, 4),
            (2, 3, False, 5),
            (3, 3, False, 2),
            (3, None, False, 1),
        ],
        "source BIGINT, target BIGINT, wins BOOLEAN, moves BIGINT",
    )
    probabilities = dict(absorption_probabilities(transitions).drop("moves").collect())
    assert probabilities == pytest.approx({1: 4 / 99, 2: 40 / 99, 3: 0}, abs=1e-12)
    assert probabilities[3] == 0


def test_absorption_probabilities_match_direct_solve_for_600_states(spark):
    rng, num_states = np.random.default_rng(0), 600
    counts = np.zeros((num_states, num_states + 2), int)
    for state in range(num_states):
        counts[state, [*(state // 20 * 20 + rng.integers(20, size=3)), state % 7]] = 50
    counts[:, num_states:] = rng.integers(1, 3, (num_states, 2))
    rows = [
        (
            int(a),
            int(b) if b < num_states else None,
            bool(b == num_states),
            int(counts[a, b]),
        )
        for a, b in zip(*counts.nonzero())
    ]
    transitions = spark.createDataFrame(
        rows, "source BIGINT, target BIGINT, wins BOOLEAN, moves BIGINT"
    )
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_states) - transition_matrix[:, :num_states],
        transition_matrix[:, num_states],
    )
    probabilities = dict(absorption_probabilities(transitions).drop("moves").collect())
    assert probabilities == pytest.approx(dict(enumerate(expected)), abs=1e-11)
