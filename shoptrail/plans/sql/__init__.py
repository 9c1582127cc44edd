"""DuckDB reference queries that the tests use to verify plans with exact results.

The queries use the plans' default parameters and expect the input tables as views. They favour
readability over scalability. Views used by multiple queries are in `shared/`.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a reference query."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def load_plan_sql(plan_name: str) -> str:
    """Load a plan's reference query, including the shared views it depends on."""
    return with_shared_views((_FOLDER / f"{plan_name}.sql").read_text(encoding="utf-8"))


def with_shared_views(query: str) -> str:
    """Prepend CTEs for the shared views that a query references, directly or transitively."""
    views = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _FOLDER.glob("shared/*.sql")
    }
    required_views: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if token in views and token not in required_views:
                resolve_dependencies(views[token])
                required_views[token] = views[token]

    resolve_dependencies(query)
    if not required_views:
        return query
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in required_views.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"
