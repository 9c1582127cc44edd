"""Clickstream, cohort and ad-click analytics for a web shop, on Apache Spark."""

from shoptrail.runtime import build_session, configure
from shoptrail.shop import Shop
from shoptrail.tasks import InvalidTask, Task

__all__ = ["InvalidTask", "Shop", "Task", "build_session", "configure"]
