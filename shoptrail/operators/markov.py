"""Absorption probabilities for a Markov chain built from observed transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from shoptrail.operators.joins import lookup_join
from shoptrail.runtime import materialize, release_materialized

_MAX_SQUARINGS = 64


def absorption_probabilities(
    transitions: DataFrame, tolerance: float = 1e-13
) -> DataFrame:
    """Return each `source` state's transition count (`moves`) and win probability (`chance`).

    `transitions` has `source`, `target`, `wins` and a count, `moves`. A null `target` is an
    absorbing state, and `wins` marks whether it is a win. The number of steps is unbounded. Every
    state must be able to reach an absorbing state, which holds for finite sessions.

    The transition matrix is repeatedly squared, doubling the steps it covers, until the unabsorbed
    probability mass is below `tolerance`. Its size depends on the number of states, not on traffic
    volume. A state that cannot reach a win never gets a winning row, so its `chance` is exactly 0.
    """
    counts = materialize(
        transitions.groupBy("source", "target", "wins").agg(
            F.sum("moves").alias("share")
        )
    )
    matrix = _normalize_transitions(counts)
    for _ in range(_MAX_SQUARINGS):
        (unabsorbed_mass,) = (
            matrix.filter("target IS NOT NULL").agg(F.sum("share")).first()
        )
        if (unabsorbed_mass or 0) < tolerance:
            states = counts.groupBy("source").agg(F.sum("share").alias("moves"))
            win_probabilities = matrix.filter("wins").selectExpr(
                "source", "share AS chance"
            )
            return states.join(win_probabilities, "source", "left").fillna(
                0.0, ["chance"]
            )
        previous_matrix = matrix
        matrix = _normalize_transitions(_square_transition_matrix(matrix))
        release_materialized(previous_matrix)
    raise ValueError("some states cannot reach an end")


def _square_transition_matrix(matrix: DataFrame) -> DataFrame:
    next_transitions = matrix.toDF("target", "next_target", "next_wins", "next_share")
    return (
        lookup_join(matrix, next_transitions, "target", "left")
        .groupBy("source", "next_target", coalesce("next_wins", "wins"))
        .agg(expr("sum(share * coalesce(next_share, 1))"))
        .toDF(*matrix.columns)
    )


def _normalize_transitions(weights: DataFrame) -> DataFrame:
    # Self-loops do not affect the outcome, so drop them and renormalize the other transitions.
    # This also keeps rounding errors from doubling with every squaring.
    probability = expr("share / sum(share) OVER (PARTITION BY source)")
    return materialize(
        weights.filter("NOT target <=> source").withColumn("share", probability)
    )
