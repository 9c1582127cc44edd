"""Tests for text measures and divergence-based quality rules."""

from dataclasses import replace

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptrail.llm import plans
from shoptrail.llm.corpus import read_table
from shoptrail.llm.quality_rules import QualityThresholds, apply_quality_rules
from shoptrail.llm.statements import TEXT_MEASURES_SQL
from tests.comparison import assert_same_rows, to_multiset
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    junk,
    generate_text,
    table,
)


def compute_text_measures(docs):
    return duckdb.connect().register("documents", docs.toArrow()).sql(TEXT_MEASURES_SQL)


def test_sample_measures_match_duckdb_and_low_quality_docs_are_rejected(
    spark, sample, sample_docs
):
    rows = plans.rule_verdicts(spark, sample).toArrow()
    expected = compute_text_measures(
        read_table(spark, sample, "documents")
    ).to_arrow_table()
    assert_same_rows(rows.select(expected.column_names), expected)
    rows = rows.to_pandas().join(sample_docs, on="doc_id")
    assert not rows.kept[rows.base_failed].any()
    pass_rates = rows[~rows.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_edge_case_measures_match_duckdb(spark, odd_docs, no_docs):
    repeated_ngram = "a b c d e " * 2
    filler = [f"w{i}" for i in range(40)]
    boundary_texts = [
        "a " * 5,
        "a " * 6,
        "x\n\nx\n \n \nx\r\nx",
        "a b c d e f x A b c d e f <|>",
    ]
    boundary_texts += [
        repeated_ngram + " ".join(filler),
        repeated_ngram + " ".join(filler[1:]),
    ]
    docs = odd_docs.unionByName(
        documents(spark, boundary_texts), allowMissingColumns=True
    )
    rows = apply_quality_rules(docs).collect()
    texts = [*(text for _, text, *_ in EDGE_CASE_ROWS), *boundary_texts]
    doc_ids = [*(doc_id for doc_id, *_ in EDGE_CASE_ROWS), *range(len(boundary_texts))]
    expected = [
        (doc_ids[i], *measures)
        for i, *measures in compute_text_measures(documents(spark, texts)).fetchall()
    ]
    assert to_multiset(row[:7] for row in rows) == to_multiset(expected)
    assert all(row.kept == (not row.base_failed) for row in rows)
    assert apply_quality_rules(no_docs).isEmpty()


def test_reference_distribution_is_per_language_and_not_skewed_by_duplicates(spark):
    clean_rows = [
        (0, generate_text(i, 300, lang), lang)
        for i in range(20)
        for lang in ("en", "ru")
    ]
    test_rows = [
        *[(1, junk(3, 300), "en")] * 100,
        (2, junk(4, 300), "en"),
        (3, generate_text(50, 300, "ru"), "en"),
        (4, generate_text(50, 20, "ru"), "en"),
        (5, generate_text(50, 300, "ru"), None),
        (6, junk(3, 300), "rare"),
        (7, f"{generate_text(51, 15)} 1234567890123456 20250304", "en"),
    ]
    result_df = apply_quality_rules(
        table(spark, clean_rows + test_rows, DOCUMENTS_SCHEMA)
    ).select("doc_id", "kept")
    assert set(to_multiset(result_df)) == {
        (doc_id, doc_id not in (1, 2, 3)) for doc_id in range(8)
    }


def test_word_distance_matches_jensen_shannon_distance(spark):
    def make_text(the_count: int, of_count: int) -> str:
        return " ".join(
            f"{word} w{i:05d}"
            for i, word in enumerate(["The"] * the_count + ["of"] * of_count)
        )

    thresholds = replace(
        QualityThresholds(),
        min_reference_documents=1,
        max_char_distance=1,
        max_word_distance=1,
    )
    result_df = apply_quality_rules(
        documents(spark, [make_text(40, 10), make_text(0, 50)]), thresholds
    )
    observed = np.array([0.4, 0.1, 0.5])
    reference = np.array([0.2, 0.3, 0.5])
    midpoint = (observed + reference) / 2
    divergence = (
        observed @ np.log2(observed / midpoint)
        + reference @ np.log2(reference / midpoint)
    ) / 2
    assert result_df.where(col("doc_id") == 0).first().word_distance == pytest.approx(
        divergence**0.5
    )


def test_out_of_vocabulary_words_are_counted_exactly_in_last_bin(spark):
    def make_text(the_count: int, of_count: int) -> str:
        return " ".join(
            f"{word} w{i:05d}"
            for i, word in enumerate(["the"] * the_count + ["of"] * of_count)
        )

    thresholds = QualityThresholds(
        common_words=1, min_reference_documents=1, max_word_distance=1
    )
    result_df = apply_quality_rules(
        documents(spark, [make_text(40, 10), make_text(20, 30)]), thresholds
    )
    observed = np.array([0.4, 0.6])
    reference = np.array([0.3, 0.7])
    midpoint = (observed + reference) / 2
    divergence = (
        observed @ np.log2(observed / midpoint)
        + reference @ np.log2(reference / midpoint)
    ) / 2
    assert result_df.where(col("doc_id") == 0).first().word_distance == pytest.approx(
        divergence**0.5
    )
