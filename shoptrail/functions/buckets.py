"""Histogram buckets for session duration and depth."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

TOTAL_COUNTER = "session_count"

# Bucket labels with their inclusive bounds: seconds for visit_length, actions for step_length.
# None means no upper bound. Zero-second sessions do not fall into any duration bucket.
BUCKETS = {
    "visit_length": (
        ("1s_3s", 1, 3),
        ("4s_6s", 4, 6),
        ("7s_9s", 7, 9),
        ("10s_30s", 10, 30),
        ("30s_60s", 31, 60),
        ("1m_3m", 61, 180),
        ("3m_10m", 181, 600),
        ("10m_30m", 601, 1800),
        ("30m", 1801, None),
    ),
    "step_length": (
        ("1_3", 1, 3),
        ("4_6", 4, 6),
        ("7_9", 7, 9),
        ("10_30", 10, 30),
        ("30_60", 31, 60),
        ("60", 61, None),
    ),
}


def _bucket_conditions(metric: str) -> dict[str, str]:
    return {
        label: (
            f"{metric} >= {low}"
            if high is None
            else f"{metric} BETWEEN {low} AND {high}"
        )
        for label, low, high in BUCKETS[metric]
    }


def bucket_label(metric: str) -> Column:
    """Return the bucket label for a session's `visit_length` or `step_length`."""
    cases = " ".join(
        f"WHEN {condition} THEN '{label}'"
        for label, condition in _bucket_conditions(metric).items()
    )
    return expr(f"CASE {cases} END")


def counter_conditions() -> dict[str, str]:
    """Return the SQL predicate for each of the 16 session counters."""
    return {
        TOTAL_COUNTER: "true",
        **_bucket_conditions("visit_length"),
        **_bucket_conditions("step_length"),
    }
