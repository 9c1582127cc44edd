"""Look up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptrail.plans import (
    ads,
    catalog,
    cohorts,
    logs,
    models,
    sessions,
    storage,
    streams,
    users,
)

_MODULES = (cohorts, sessions, catalog, users, ads, logs, storage, streams, models)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
