"""Detect anomalous sessions to exclude bots from cohort reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from shoptrail.analytics.actions import IS_CLICK, IS_ORDER, IS_PAYMENT, IS_SEARCH
from shoptrail.analytics.sessions import summarize_sessions
from shoptrail.operators.joins import filter_by_key
from shoptrail.runtime import materialize

DEFAULT_THRESHOLD = 3.5

# Feature name -> (SQL expression, minimum scale). The minimum applies to near-constant features.
_FEATURES = {
    "steps": ("ln(step_length)", 0.25),
    "duration": ("log1p(visit_length)", 0.25),
    "pace": ("log1p(try_divide(visit_length, step_length - 1))", 0.25),
    "searches": ("searches / step_length", 0.1),
    "clicks": ("clicks / step_length", 0.1),
    "purchases": ("purchases / step_length", 0.1),
}
# Interquartile range (IQR) of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Pace and mix scores get half weight at this step count, since short sessions are noisy.
_MIN_RELIABLE_STEPS = 10


def score_sessions(
    actions: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute an anomaly score for each session from robust z-scores.

    `length_score` measures excess steps or duration, `pace_score` the seconds between actions and
    `mix_score` the proportions of searches, clicks and purchases. `score` combines the three, and
    `is_anomalous` flags scores above `threshold`. The baseline uses medians and quartiles across
    sessions, so a bot cannot skew it no matter how many rows it logs.
    """
    sessions = materialize(
        summarize_sessions(
            actions,
            expr(f"count_if({IS_SEARCH}) AS searches"),
            expr(f"count_if({IS_CLICK}) AS clicks"),
            expr(f"count_if({IS_ORDER} OR {IS_PAYMENT}) AS purchases"),
        ).withColumns({name: expr(formula) for name, (formula, _) in _FEATURES.items()})
    )
    z_scores = {}
    for name, quartiles in zip(
        _FEATURES, sessions.approxQuantile([*_FEATURES], [0.25, 0.5, 0.75], 1e-4)
    ):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / _NORMAL_IQR, _FEATURES[name][1])
        z_scores[name] = coalesce((col(name) - median) / scale, lit(0.0))
    reliability = f"step_length / (step_length + {_MIN_RELIABLE_STEPS})"
    return (
        sessions.withColumns(z_scores)
        .selectExpr(
            "session_id",
            "user_id",
            "visit_length",
            "step_length",
            "greatest(steps, duration, 0) AS length_score",
            f"abs(pace) * {reliability} AS pace_score",
            f"hypot(searches, hypot(clicks, purchases)) * {reliability} AS mix_score",
        )
        .withColumn("score", expr("hypot(length_score, hypot(pace_score, mix_score))"))
        .withColumn("is_anomalous", col("score") > threshold)
    )


def drop_anomalous_sessions(
    actions: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter out actions from anomalous sessions, as a preprocessing step for any report."""
    scores = score_sessions(actions, threshold)
    anomalous_ids = scores.filter("is_anomalous").select("session_id")
    session_sizes = scores.select("session_id", "step_length")
    return filter_by_key(actions, anomalous_ids, keep=False, sizes=session_sizes)
