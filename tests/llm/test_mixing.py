"""Tests for raking (iterative proportional fitting) and calibrated sampling."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shoptrail.llm import plans
from shoptrail.llm.mixing import Mixture, sample_mixture, mix_documents, rake_cells
from tests.comparison import to_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, table

CELLS_SCHEMA = "source string, lang string, topic string, tokens long"


def expected_tokens(raked_df, margin: str) -> dict:
    return dict(
        raked_df.groupBy(margin).agg(expr("sum(tokens * probability)")).collect()
    )


def test_weights_match_reference_raking(spark):
    targets = [{"a": 5, "b": 3, None: 2}, {"en": 1, "fi": 1}, {"x": 1, "y": 3}]
    tokens = np.random.default_rng(0).integers(200, 2_000, (3, 2, 2))
    fitted = tokens.astype(float)
    for axis in [0, 1, 2] * 200:
        margin = fitted.sum(tuple({0, 1, 2} - {axis}), keepdims=True)
        target_weights = np.reshape(list(targets[axis].values()), margin.shape)
        fitted *= 0.1 * tokens.sum() * target_weights / target_weights.sum() / margin
    cells = [(*cell, int(n)) for cell, n in zip(product(*targets), tokens.flat)]
    raked_df = rake_cells(
        table(spark, cells, CELLS_SCHEMA),
        Mixture(*targets, token_share=0.1),
        tolerance=1e-7,
    )
    expected = dict(zip(product(*targets), (fitted / tokens).flat))
    assert {row[:3]: row.probability for row in raked_df.collect()} == pytest.approx(
        expected
    )


def test_shortfall_from_capped_cells_is_redistributed(spark):
    cells = [
        (*cell, n)
        for cell, n in zip(product("ab", ["en", "fi"], "x"), [800, 200, 390, 10])
    ]
    raked_df = rake_cells(
        table(spark, cells, CELLS_SCHEMA),
        Mixture(0, {"en": 3, "fi": 1}),
        tolerance=1e-6,
    )
    assert expected_tokens(raked_df, "source") == pytest.approx(
        {"a": 350, "b": 350}, rel=1e-4
    )
    assert expected_tokens(raked_df, "lang") == pytest.approx(
        {"en": 525, "fi": 175}, rel=1e-4
    )
    assert raked_df.agg(F.max("probability")).first()[0] == 1


def test_scarce_source_is_fully_sampled_and_unlisted_source_is_excluded(spark):
    source_tokens = {"scarce": 50, "ample": 700, "huge": 1_000, "unlisted": 250}
    cells = [
        (source, lang, "x", n // 2)
        for source, n in source_tokens.items()
        for lang in ("en", "fi")
    ]
    raked_df = rake_cells(
        table(spark, cells, CELLS_SCHEMA),
        Mixture({"scarce": 1, "ample": 1, "huge": 1, "no": 9}),
    )
    expected = {"scarce": 50, "ample": 475, "huge": 475, "unlisted": 0}
    assert expected_tokens(raked_df, "source") == pytest.approx(expected)


def test_source_targets_take_precedence_when_targets_conflict(spark):
    cells_df = table(
        spark, [("a", "en", "x", 500), ("b", "fi", "x", 500)], CELLS_SCHEMA
    )
    raked_df = rake_cells(cells_df, Mixture({"a": 4, "b": 1}, {"en": 1, "fi": 4}))
    assert expected_tokens(raked_df, "source") == pytest.approx({"a": 400, "b": 100})


def test_sampled_tokens_meet_targets_regardless_of_partitioning(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(id % 7)) AS text",
        "if(id % 5 = 0, 'fi', 'en') AS lang",
        "if(id % 3 = 0, 'books', 'web') AS source",
    )
    mixture = Mixture(0, {"en": 7, "fi": 3}, 1, token_share=0.3)
    topic = expr("doc_id % 2")
    rows = sample_mixture(docs, mixture, topic).toPandas()
    shares = rows.n_tokens * rows.sampled / rows.n_tokens.sum() / 0.3
    assert list(shares.groupby(rows.source).sum()) == pytest.approx(
        [0.5, 0.5], abs=0.02
    )
    assert list(shares.groupby(rows.lang).sum()) == pytest.approx([0.7, 0.3], abs=0.02)
    repartitioned_sample = mix_documents(docs.repartition(3), mixture, topic).toPandas()
    assert sorted(repartitioned_sample.doc_id) == sorted(rows.doc_id[rows.sampled])


def test_default_mixture_applies_temperature_scaling_to_every_margin(
    spark, sample, sample_docs
):
    rows = plans.source_mixture(spark, sample).toPandas()
    assert sorted(rows.doc_id) == sorted(sample_docs.index)
    for margin in ("source", "lang", "topic"):
        weights = rows.groupby(margin).n_tokens.sum() ** getattr(Mixture(), margin)
        actual = (rows.n_tokens * rows.probability).groupby(rows[margin]).sum()
        targets = weights / weights.sum() * rows.n_tokens.sum() / 2
        assert len(targets) > 1 and list(actual) == pytest.approx(
            list(targets), rel=2e-3
        )


def test_token_counting_and_sampling_handle_edge_case_rows(odd_docs, no_docs):
    rows = sample_mixture(odd_docs).collect()
    expected_counts = [
        (doc_id, len((text or "").encode().split()) + 1)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert to_multiset((row.doc_id, row.n_tokens) for row in rows) == to_multiset(
        expected_counts
    )
    assert all(0 < row.probability <= 1 for row in rows)
    assert to_multiset(mix_documents(odd_docs, Mixture(token_share=1))) == to_multiset(
        odd_docs
    )
    assert mix_documents(no_docs).isEmpty()


@pytest.mark.parametrize(
    "wrong", [{"token_share": 0}, {"source": {}}, {"lang": {"en": -1}}]
)
def test_rejects_invalid_mixtures(wrong):
    with pytest.raises(ValueError):
        Mixture(**wrong)
