"""Predict purchase propensity from the first minute of a session."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shoptrail.analytics.actions import IS_CLICK, IS_ORDER, IS_PAYMENT, IS_SEARCH
from shoptrail.operators.joins import lookup_join
from shoptrail.runtime import materialize

OBSERVATION_WINDOW_SECONDS = 60

_COUNT_FEATURES = (
    "steps",
    "seconds",
    "searches",
    "clicks",
    "orders",
    "paid_before",
    "unpaid_before",
)


def summarize_session_starts(actions: DataFrame) -> DataFrame:
    """Aggregate each session's observation window and label whether the session ever `paid`.

    Sessions that pay within the window are dropped, as their outcome is already known. The user id
    comes from the window only, since a later login would leak that the session continued.
    """
    conditions = {
        "searches": IS_SEARCH,
        "clicks": IS_CLICK,
        "orders": IS_ORDER,
        "payments": IS_PAYMENT,
    }
    visits = materialize(
        actions.groupBy("session_id", "action_time", "page_id").agg(
            expr("min(user_id) AS user_id"),
            expr("count(*) AS steps"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ),
        )
    )
    outcomes = visits.groupBy("session_id").agg(
        expr("min(action_time) AS start_time"), expr("sum(payments) > 0 AS paid")
    )
    return (
        lookup_join(visits, outcomes, "session_id")
        .withColumn(
            "elapsed", expr("unix_seconds(action_time) - unix_seconds(start_time)")
        )
        .filter(f"elapsed < {OBSERVATION_WINDOW_SECONDS}")
        .groupBy("session_id", "start_time", "paid")
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in ("steps", *conditions)),
            expr("min(user_id) AS user_id"),
            expr("max(elapsed) AS seconds"),
            expr("collect_set(concat('page ', page_id)) AS pages"),
            expr("min(struct(elapsed, page_id)).page_id AS first_page"),
            expr("max(struct(elapsed, page_id)).page_id AS last_page"),
        )
        .filter("payments = 0")
    )


def build_features(actions: DataFrame, profiles: DataFrame, cutoff: date) -> DataFrame:
    """Build per-session features, flagging sessions that start before `cutoff` as `is_training`.

    To avoid target leakage, a user's payment history uses only training sessions and excludes the
    current session.
    """
    sessions = materialize(
        summarize_session_starts(actions).withColumn(
            "is_training", col("start_time") < cutoff
        )
    )
    payment_history = (
        sessions.filter("is_training")
        .groupBy("user_id")
        .agg(
            expr("count_if(paid) AS paid_total"),
            expr("count_if(NOT paid) AS unpaid_total"),
        )
    )
    users = payment_history.join(
        profiles.select("user_id", "age", "sex"), "user_id", "full"
    )
    categorical_features_sql = """array_compact(array(
        concat('first ', first_page), concat('last ', last_page),
        concat('decade ', age DIV 10), concat('sex ', sex), if(user_id IS NULL, 'anonymous', NULL)
    ))"""
    return (
        lookup_join(sessions, users, "user_id", "left")
        .selectExpr(
            "*",
            "coalesce(paid_total - int(is_training AND paid), 0) AS paid_before",
            "coalesce(unpaid_total - int(is_training AND NOT paid), 0) AS unpaid_before",
        )
        .selectExpr(
            "session_id",
            "is_training",
            "paid",
            "double(paid) AS label",
            f"concat(pages, {categorical_features_sql}) AS traits",
            *(f"log1p({name}) AS {name}" for name in _COUNT_FEATURES),
        )
    )


def train(train_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on `build_features` output and save it to a new path."""
    stages = [
        HashingTF(inputCol="traits", outputCol="hashed", numFeatures=4096, binary=True),
        VectorAssembler(inputCols=[*_COUNT_FEATURES, "hashed"], outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.01, maxIter=30, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(train_df).save(model_path)


def score(sessions: DataFrame, model_path: str) -> DataFrame:
    """Predict the payment probability of each `build_features` row using the saved model."""
    scored = PipelineModel.load(model_path).transform(sessions)
    return scored.select(
        "session_id", "paid", vector_to_array("probability")[1].alias("score")
    )


def predict_purchases(
    actions: DataFrame, profiles: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on sessions that start before `cutoff` and score the remaining sessions.

    If there is no training data, no model is saved and every session scores 0.5.
    """
    features = materialize(build_features(actions, profiles, cutoff))
    train_df = features.filter("is_training")
    test_df = features.filter("NOT is_training")
    if train_df.isEmpty():
        return test_df.selectExpr("session_id", "paid", "0.5D AS score")
    train(train_df, model_path)
    return score(test_df, model_path)
