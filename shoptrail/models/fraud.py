"""Ad click fraud classifier that uses the blacklist as labels."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_distinct, expr, log1p

from shoptrail.analytics.ads import flag_blacklisted
from shoptrail.analytics.fraud import compute_click_peaks
from shoptrail.operators.joins import union_all
from shoptrail.runtime import run_in_parallel, materialize


def build_click_features(clicks: DataFrame) -> DataFrame:
    """Build per-user `features`: volume, peak rate, distinct ads/cities/days, night click share."""
    user_stats = clicks.groupBy("user_id").agg(
        count_distinct("ad_id").alias("ads"),
        count_distinct("city").alias("cities"),
        count_distinct("click_date").alias("days"),
        expr("count_if(hour(click_time) < 6) / count(*) AS night_share"),
    )
    log_counts = [
        log1p(name) for name in ("total_clicks", "peak_clicks", "ads", "cities", "days")
    ]
    features = array_to_vector(array(*log_counts, "night_share")).alias("features")
    return user_stats.join(compute_click_peaks(clicks), "user_id").select(
        "user_id", features
    )


def score_users(clicks: DataFrame, blacklist: DataFrame, folds: int = 3) -> DataFrame:
    """Score each user with clicks by how closely their behaviour resembles blacklisted users'.

    Users are assigned to folds by id and scored out-of-fold, so a user's own label never leaks
    into their score. A fold scores 0 if the other folds contain no training data.
    """
    users = materialize(
        flag_blacklisted(build_click_features(clicks), blacklist).selectExpr(
            "*",
            f"int(pmod(user_id, {folds:d})) AS fold",
            "double(is_blacklisted) AS label",
        )
    )

    def score_fold(fold: int) -> DataFrame:
        test_df = users.filter(f"fold = {fold}")
        train_df = users.filter(f"fold != {fold}")
        if train_df.isEmpty():
            return test_df.selectExpr(
                "user_id", "fold", "is_blacklisted", "0D AS score"
            )
        probability = vector_to_array("probability")[1].alias("score")
        model = LogisticRegression(family="binomial", regParam=0.005, tol=1e-4).fit(
            train_df
        )
        return model.transform(test_df).select(
            "user_id", "fold", "is_blacklisted", probability
        )

    return union_all(
        run_in_parallel(
            users.sparkSession, (partial(score_fold, n) for n in range(folds))
        )
    )
