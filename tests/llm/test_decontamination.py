"""Test decontamination by inserting benchmark passages into synthetic documents."""

import re

import pyarrow.parquet as pq
import pytest

from shoptrail.llm import decontamination, plans
from shoptrail.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import to_multiset
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)


def make_passage(start: int, stop: int) -> str:
    return " ".join(f"q{n}" for n in range(start, stop))


def test_sample_contamination_matches_substring_search(spark, sample, sample_docs):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = sorted(
        (item["item_id"], normalize(item["text"]))
        for item in pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
    )
    matches = sample_docs.text.map(normalize).map(
        lambda text: ",".join(str(item_id) for item_id, item in items if item in text)
    )
    actual = plans.benchmark_leaks(spark, sample).select(
        "doc_id", "contaminated", "items"
    )
    assert matches.any() and to_multiset(actual) == to_multiset(
        (n, bool(ids), ids) for n, ids in matches.items()
    )


@pytest.mark.parametrize("address_bits", [6, 28])
def test_tiling_detects_reordered_and_partial_passages(
    spark, monkeypatch, address_bits
):
    monkeypatch.setattr(decontamination, "_MAX_ADDRESS_BITS", address_bits)
    texts = [
        f"{make_passage(12, 20).upper()}! {generate_text(1, 30)} “{make_passage(0, 5)}”,\n{make_passage(6, 12)}",
        f"x {make_passage(3, 13)}",
        f"{make_passage(0, 9)} " * 5,
        " x ".join(make_passage(n, n + 3) for n in range(0, 18, 3)),
        make_passage(0, 8),
        make_passage(8, 16),
    ]
    benchmark = table(spark, [(7, make_passage(0, 20))], BENCHMARK_SCHEMA)
    rows = sorted(find_contamination(documents(spark, texts), benchmark).collect())
    assert [row.contaminated for row in rows] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert rows[0].matches == [(7, 0.95, [(0, 38, 5), (6, 43, 6), (12, 0, 8)])]
    assert rows[1].matches == [(7, 0.5, [(3, 1, 10)])]


def test_common_phrases_excluded_from_join_still_count_toward_overlap(spark):
    common_phrase = make_passage(0, 8)
    items = [
        (n, f"{common_phrase} {make_passage(100 * n, 100 * n + 16)}")
        for n in range(1, 30)
    ]
    benchmark = table(
        spark, [*items, (99, f"{common_phrase} and little else")], BENCHMARK_SCHEMA
    )
    docs = documents(
        spark,
        [
            common_phrase,
            f"{make_passage(305, 309)} {common_phrase}",
            make_passage(305, 309),
        ],
    )
    rows = sorted(find_contamination(docs, benchmark).collect())
    assert [[match.item_id for match in row.matches] for row in rows] == [
        [99],
        [3, 99],
        [],
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark, odd_docs):
    items = [
        (1, None),
        (2, ""),
        (3, "x"),
        *[(4, LONG_TEXT[-300:])] * 2,
        (None, generate_text(13)),
    ]
    benchmark = with_clashing_columns(
        table(spark, [*items, (5, generate_text(11))], BENCHMARK_SCHEMA)
    )
    actual = find_contamination(odd_docs, benchmark).selectExpr(
        "doc_id", "size(matches)"
    )
    assert to_multiset(actual) == to_multiset(
        (row[0], int(n in (7, 11, 13))) for n, row in enumerate(EDGE_CASE_ROWS)
    )
    clean_rows = [
        row for n, row in enumerate(odd_docs.collect()) if n not in (7, 11, 13)
    ]
    assert to_multiset(drop_contaminated(odd_docs, benchmark)) == to_multiset(
        clean_rows
    )


def test_handles_empty_tables(spark, no_docs):
    assert drop_contaminated(
        no_docs, table(spark, [(1, generate_text(1))], BENCHMARK_SCHEMA)
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [generate_text(1)]), table(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
