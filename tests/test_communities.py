"""Test community detection and click sequences for shuffle volume and invariance to tuning."""

import random
from itertools import combinations

from pyspark.sql.functions import expr, timestamp_seconds

from shoptrail.analytics import patterns
from shoptrail.operators import graphs
from shoptrail.runtime import materialize
from tests.comparison import to_multiset
from tests.traffic import record_exchange_metrics

EDGE_SCHEMA = "source BIGINT, target BIGINT, weight BIGINT"


def test_last_iteration_shuffles_fewer_rows_than_edge_count(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edge_rows = [(a, b, 1) for a, b in combinations(range(120), 2) if a % 2 == b % 2]
    exchange_metrics = record_exchange_metrics(monkeypatch)
    communities = graphs.detect_communities(
        spark.createDataFrame(edge_rows, EDGE_SCHEMA)
    )
    assert dict(communities.collect()) == {node: node % 2 for node in range(120)}
    assert 0 < exchange_metrics[-1]["shuffled"] < len(edge_rows)


def test_incremental_updates_with_sharded_hubs_match_full_recount(spark, monkeypatch):
    rng = random.Random(1)
    pairs = [
        (a, b)
        for a, b in combinations(range(30), 2)
        if a % 3 == b % 3 or rng.random() < 0.2
    ]
    edges = spark.createDataFrame(
        [(a, b, rng.randint(1, 4)) for a, b in pairs], EDGE_SCHEMA
    )
    monkeypatch.setattr(graphs, "_RECOUNT_SHARE", 0)
    expected = to_multiset(graphs.detect_communities(edges))
    monkeypatch.setattr(graphs, "_RECOUNT_SHARE", 1)
    monkeypatch.setattr(graphs, "_EDGES_PER_SHARD", 12)
    assert to_multiset(graphs.detect_communities(edges)) == expected


def test_click_sequences_shuffle_once_and_are_unaffected_by_splitting(
    spark, monkeypatch
):
    clicks = spark.range(600).select(
        expr("string(if(id < 300, -1, id div 30)) AS session_id"),
        timestamp_seconds(expr("id div 7")).alias("action_time"),
        expr("id * id % 11 AS click_product_id"),
    )
    exchange_metrics = record_exchange_metrics(monkeypatch)
    expected = to_multiset(materialize(patterns.build_click_sequences(clicks, 3)))
    assert sum(metrics["shuffled"] for metrics in exchange_metrics) < 700
    monkeypatch.setattr(patterns, "_LONGEST_UNCUT_TRAIL", 100)
    assert to_multiset(patterns.build_click_sequences(clicks, 3)) == expected
