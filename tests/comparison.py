"""Compare Spark results with DuckDB's over the same files."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.plans.sql import load_plan_sql, with_shared_views
from shoptrail.schemas import INPUT_TABLE_SCHEMAS


def connect(location: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table found at `location`."""
    # Some queries enumerate all pairs. Cap spill so they fail on large input before filling the disk.
    connection = duckdb.connect(config={"max_temp_directory_size": "1GB"})
    for name in INPUT_TABLE_SCHEMAS:
        path = Path(location) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def run_query(location: Path | str, query: str) -> list[tuple]:
    """Run a DuckDB query with the shared views available and return its rows."""
    return connect(location).sql(with_shared_views(query)).fetchall()


def _strip_timezones(table: pa.Table) -> pa.Table:
    return pa.table(
        {
            name: (
                column.cast(pa.timestamp("us"))
                if pa.types.is_timestamp(column.type)
                else column
            )
            for name, column in zip(table.column_names, table.columns)
        }
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    actual = _strip_timezones(actual)
    expected = _strip_timezones(expected)
    assert actual.column_names == expected.column_names, actual.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_equal, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, location: str, plan: str) -> None:
    """Assert that `result` matches the output of the plan's SQL over the tables at `location`."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert_same_rows(
        actual, connect(location).sql(load_plan_sql(plan)).to_arrow_table()
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
