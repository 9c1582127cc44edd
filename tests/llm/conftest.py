"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    table,
    with_clashing_columns,
)


@pytest.fixture
def odd_docs(spark):
    """Return documents with nulls, blank and very long texts, duplicate rows and IDs, and extra columns."""
    return with_clashing_columns(table(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA))


@pytest.fixture
def no_docs(spark):
    return table(spark, [], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the path to the sample corpus."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_docs(sample):
    """Return the sample documents joined with their labels, indexed by `doc_id`."""
    docs, labels = (
        pq.read_table(f"{sample}/{name}.parquet").to_pandas().set_index("doc_id")
        for name in ("documents", "labels")
    )
    return docs.join(labels)
