"""Tests for the line-level quality classifier."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shoptrail.llm import plans
from shoptrail.llm.corpus import in_fold, read_table
from shoptrail.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.comparison import to_multiset
from tests.llm.corpora import (
    LABELS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    junk,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def model(spark):
    junk_with_headings = [f"{generate_text(i, 10)}\n{junk(i)}" for i in range(30)]
    texts = [
        *(generate_text(i, 20 + i) for i in range(90)),
        *map(junk, range(30)),
        *junk_with_headings,
    ]
    labels = [(doc_id, int(doc_id < 90)) for doc_id in range(150)] + [
        (None, 1),
        (1, None),
        (999, 0),
        (100, 1),
    ]
    return fit_quality_model(
        documents(spark, texts), table(spark, labels, LABELS_SCHEMA)
    )


def test_predicts_held_out_labels(spark, sample, sample_docs):
    rows = plans.quality_scores(spark, sample).toPandas().join(sample_docs, on="doc_id")
    assert sorted(rows.doc_id) == sorted(sample_docs.index)
    assert list(rows.held_out) == [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in rows.doc_id
    ]
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.5)).all()
    )
    held_out = rows[rows.held_out].dropna(subset="quality")
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    flipped_quality = when(in_fold(1, 3), 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_table(spark, sample, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    original_model, flipped_model = (
        plans.train_quality_model(spark, path) for path in (sample, str(tmp_path))
    )
    assert np.array_equal(original_model.weights, flipped_model.weights)


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    clean_text = generate_text(500, 400)
    junk_text = junk(501, 400)
    (row,) = score_quality(
        documents(spark, [f"{clean_text}\n\n{junk_text}"]), model
    ).collect()
    assert min(row.line_scores[:18]) > 0.5 > max(row.line_scores[22:])
    lengths = [len(line) for line in f"{clean_text}\n{junk_text}".split("\n")]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=lengths), abs=1e-6
    )


def test_scores_every_edge_case_row(odd_docs, model):
    rows = score_quality(odd_docs, model).collect()
    assert [row.doc_id for row in rows] == [row[0] for row in EDGE_CASE_ROWS]
    assert all(0 <= row.score <= 1 for row in rows)
    assert [(row.score, row.line_scores) for row in rows[:3]] == [(0, [])] * 3
    assert len(rows[7].line_scores) == LONG_TEXT.count("\n") + 1
    expected = [doc for doc, row in zip(odd_docs.collect(), rows) if row.score >= 0.5]
    assert to_multiset(drop_low_quality(odd_docs, model)) == to_multiset(expected)


def test_empty_input_yields_no_rows_and_neutral_model(spark, no_docs):
    neutral_model = fit_quality_model(no_docs, table(spark, [], LABELS_SCHEMA))
    assert score_quality(no_docs, neutral_model).isEmpty()
    assert score_quality(documents(spark, ["a\nb"]), neutral_model).first().score == 0.5
