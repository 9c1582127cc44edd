"""Integration tests for the pipeline stages and scalability checks on their query plans."""

from unittest import mock

import pytest

import corpus_pipeline
from shoptrail.llm import plans
from shoptrail.llm.corpus import broadcast_if_small, read_table, salted_left_join
from shoptrail.llm.token_store import TokenStore
from shoptrail.runtime import materialize
from tests.comparison import to_multiset


def test_each_stage_filters_previous_stage_output(spark, sample, sample_docs, odd_docs):
    negative_id_docs = odd_docs.withColumn(
        "doc_id", -1 - odd_docs.doc_id.bitwiseAND(255)
    )
    docs = read_table(spark, sample, "documents").unionByName(
        negative_id_docs, allowMissingColumns=True
    )
    snapshots = [to_multiset(docs)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = materialize(stage(spark, docs, sample))
        snapshots.append(to_multiset(docs))
        assert docs.columns == columns and snapshots[-1] < snapshots[-2]
    _, filtered, deduplicated, decontaminated, mixed = snapshots

    passed = sample_docs.index.isin([row[0] for row in filtered])
    assert passed[sample_docs.quality == 1].mean() >= 0.99
    assert passed[sample_docs.quality == 0].mean() <= 0.05
    assert all(row[1].strip() for row in filtered)
    assert (
        len({row[1] for row in deduplicated})
        == deduplicated.total()
        >= 0.85 * filtered.total()
    )
    benchmark_texts = [
        item.text for item in read_table(spark, sample, "benchmark").collect()
    ]
    assert set(decontaminated) == {
        row
        for row in deduplicated
        if not any(text in row[1] for text in benchmark_texts)
    }
    assert 0.4 < mixed.total() / decontaminated.total() < 0.7
    stored_df = corpus_pipeline.write_tokens(spark, docs, sample)
    assert to_multiset(stored_df.select("doc_id")) == to_multiset(docs.select("doc_id"))


def test_run_writes_tokens_to_configured_path(spark, data_dir, tmp_path):
    spark.conf.set(corpus_pipeline.TOKEN_STORE_CONF_KEY, str(tmp_path))
    try:
        result_df = corpus_pipeline.run(spark, str(data_dir / "sf0.001"))
    finally:
        spark.conf.unset(corpus_pipeline.TOKEN_STORE_CONF_KEY)
    stored_df = (
        TokenStore(spark, str(tmp_path))
        .documents()
        .selectExpr("doc_id", "start", "size(ids)")
    )
    assert (
        to_multiset(result_df.drop("ids_crc32"))
        == to_multiset(stored_df)
        != to_multiset([])
    )


def test_empty_corpus_yields_empty_result(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sample, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("plan", "module"),
    [
        (plans.source_mixture, "mixing"),
        (plans.rule_verdicts, "quality_rules"),
        (plans.secret_spans, "secret_scan"),
    ],
)
def test_jvm_only_jobs_do_not_use_python_workers(spark, data_dir, capsys, plan, module):
    with mock.patch(
        f"shoptrail.llm.{module}.materialize", wraps=materialize
    ) as materialize_spy:
        result_df = plan(spark, str(data_dir / "sf0.001"))
    for df in [*(call.args[0] for call in materialize_spy.call_args_list), result_df]:
        df.explain()
    explain_output = capsys.readouterr().out
    assert "text:string" in explain_output
    assert not any(
        keyword in explain_output
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "Cartesian")
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts_df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "1 AS found")
    joined_df = salted_left_join(facts_df, lookup_df, "key", facts_df.id)
    by_partition = joined_df.selectExpr(
        "spark_partition_id() AS task", "1 AS one", "found"
    ).groupBy("task")
    _, row_counts, match_counts = zip(*by_partition.sum("one", "found").collect())
    assert (sum(row_counts), sum(match_counts)) == (60_000, 40_000) and max(
        row_counts
    ) < 6_000


def test_broadcasts_join_side_only_within_row_limit(spark, capsys):
    for max_rows, strategy in ((10, "BroadcastHashJoin"), (9, "ShuffledHashJoin")):
        spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        ).explain()
        assert strategy in capsys.readouterr().out
