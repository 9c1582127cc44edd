"""Tests for language identification on held-out texts."""

from zlib import crc32

import pytest

from shoptrail.llm import language_id, plans
from shoptrail.llm.language_id import fit_language_model, identify_languages
from tests.comparison import to_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b" the",
    b"th",
    b"ssa",
    "ст".encode(),
]


def test_predicts_language_of_held_out_documents(spark, sample, sample_docs):
    rows = (
        plans.document_languages(spark, sample)
        .toPandas()
        .join(sample_docs, on="doc_id")
    )
    assert sorted(rows.doc_id) == sorted(sample_docs.index)
    assert list(rows.held_out) == [
        crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert rows.score.between(0, 1).all()
    held_out = rows[rows.held_out]
    assert (held_out.lang_pred == held_out.lang).groupby(
        held_out.lang
    ).mean().min() >= 0.98


def test_fits_on_edge_case_rows_and_predicts_from_full_text(spark, odd_docs):
    model = fit_language_model(odd_docs, PIECES)
    assert model.languages == ["en", "fi", "ru"]
    assert model.chances.sum(axis=0) == pytest.approx(1)
    rows = identify_languages(odd_docs, model).collect()
    assert [row.doc_id for row in rows] == [row[0] for row in EDGE_CASE_ROWS]
    assert [i for i, row in enumerate(rows) if row[1:] == ("und", 0)] == [
        0,
        1,
        2,
        6,
        15,
    ]
    assert all(0 <= row.score <= 1 for row in rows)

    mixed_language_text = generate_text(1, 2_000) + generate_text(2, 9_000, "fi")
    test_docs = documents(
        spark,
        [
            mixed_language_text,
            generate_text(3, 8, "ru").upper(),
            "### the ### 1234 $$$",
        ],
    )
    predicted = [
        row.lang_pred for row in identify_languages(test_docs, model).collect()
    ]
    assert predicted == ["fi", "ru", "en"]


def test_tie_resolves_to_first_language(spark):
    docs = documents(spark, ["same words"]).selectExpr(
        "text", "explode(array('b', 'a')) AS lang"
    )
    model = fit_language_model(docs, PIECES)
    row = identify_languages(documents(spark, ["zzz"]), model).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_empty_training_set_predicts_undetermined(spark, no_docs):
    model = fit_language_model(no_docs, PIECES)
    assert identify_languages(no_docs, model).isEmpty()
    assert to_multiset(
        identify_languages(documents(spark, ["text"]), model)
    ) == to_multiset([(0, "und", 0.0)])


def test_fit_rejects_too_many_languages(odd_docs, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(odd_docs, PIECES)
