"""Tests for every corpus job on an empty corpus and on one with only null or blank texts."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail.llm.__main__ import main
from shoptrail.llm.plans import JOBS
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    PAGES_SCHEMA,
    table,
)


@pytest.mark.parametrize("texts", [[], [None, "", " \n"]], ids=["no rows", "no words"])
def test_every_job_returns_one_row_per_input_row(spark, tmp_path, texts):
    text_rows = list(enumerate(texts))
    tables = {
        "documents": ([(*row, "en", "web") for row in text_rows], DOCUMENTS_SCHEMA),
        "labels": ([(doc_id, doc_id % 2) for doc_id, _ in text_rows], LABELS_SCHEMA),
        "benchmark": (text_rows, BENCHMARK_SCHEMA),
        "pages": (
            [(page_id, "//a.example", html) for page_id, html in text_rows],
            PAGES_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    with ThreadPoolExecutor(max_workers=5) as pool:
        row_counts = pool.map(
            lambda job: len(job(spark, str(tmp_path)).collect()), JOBS
        )
    assert list(row_counts) == [len(texts)] * len(JOBS)


def test_job_runs_from_command_line(spark, sample, sample_docs, tmp_path):
    main(["secret_spans", f"--data={sample}", f"--output={tmp_path}/spans"])
    assert spark.read.parquet(f"{tmp_path}/spans").count() == len(sample_docs)
