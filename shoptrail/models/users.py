"""User models: behavioural segmentation and age prediction."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_distinct, expr, lit, log1p

from shoptrail.analytics.actions import IS_CLICK, ACTION_TYPE_CONDITIONS
from shoptrail.analytics.users import filter_signed_in
from shoptrail.runtime import run_in_parallel, materialize

YOUNGEST, OLDEST = 1, 100

# L2 penalty that shrinks age predictions toward the mean, weakening as the training set grows.
_AGE_RIDGE_PENALTY = 1500


def segment_users(
    actions: DataFrame, k: int = 5, num_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Return each user's session and action counts, with a k-means `segment` based on them.

    Counts are log1p-transformed and standardized so that neither bots nor the most frequent action
    type dominate the clustering. The lowest-cost model of `num_runs` runs is used.
    """
    users = materialize(
        filter_signed_in(actions)
        .groupBy("user_id")
        .agg(
            count_distinct("session_id").alias("sessions"),
            *(
                expr(f"count_if({condition}) AS {name}_count")
                for name, condition in ACTION_TYPE_CONDITIONS.items()
            ),
        )
    )
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    count_cols = users.columns[1:]
    stats = users.selectExpr(
        *(f"(avg(log1p({c})), stddev_pop(log1p({c})))" for c in count_cols)
    )
    scaled_cols = [
        (log1p(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(count_cols, stats.first())
    ]
    features = array_to_vector(array(*scaled_cols))
    # Most users share their five counts with others, so deduplicate points and weight by frequency.
    points = materialize(
        users.groupBy(*count_cols).count().withColumn("features", features)
    )
    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    params = {"solver": "row", "maxIter": 50, "tol": 0.01, "predictionCol": "segment"}
    estimators = [
        KMeans(k=k, seed=seed + n, weightCol="count", **params) for n in range(num_runs)
    ]
    models = run_in_parallel(
        users.sparkSession, (partial(estimator.fit, points) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(users.withColumn("features", features)).drop("features")


def predict_ages(
    actions: DataFrame, profiles: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Predict each user's age from their clicked categories using ridge regression.

    Returns users with clicks who either have no valid age or whose id is a multiple of
    `hold_out_every`. The latter are held out of training to measure prediction error.
    """
    valid_age_sql = f"if(age BETWEEN {YOUNGEST} AND {OLDEST}, age, NULL) AS age"
    # Repeat each category floor(log2(clicks)) + 1 times to keep every user's array short.
    category_tokens_sql = (
        "array_repeat(string(click_category_id), int(log2(count)) + 1)"
    )
    users = materialize(
        filter_signed_in(actions)
        .filter(IS_CLICK)
        .groupBy("user_id", "click_category_id")
        .count()
        .groupBy("user_id")
        .agg(expr(f"flatten(collect_list({category_tokens_sql})) AS tastes"))
        .join(profiles.selectExpr("user_id", valid_age_sql), "user_id")
    )
    is_training = expr(f"age IS NOT NULL AND user_id % {hold_out_every:d} != 0")
    train_count = users.filter(is_training).count()
    if train_count == 0:
        return users.selectExpr("user_id", "age", "double(NULL) AS predicted_age")

    vectorizer = CountVectorizer(
        inputCol="tastes", outputCol="weights", vocabSize=2**31 - 1
    )
    vectorizer_model = vectorizer.fit(users.filter(is_training))
    users = Normalizer(inputCol="weights", outputCol="features").transform(
        vectorizer_model.transform(users)
    )
    estimator = LinearRegression(
        labelCol="age", regParam=_AGE_RIDGE_PENALTY / train_count
    )
    model = estimator.fit(users.filter(is_training))
    return model.transform(users.filter(~is_training)).selectExpr(
        "user_id",
        "age",
        f"least(greatest(prediction, {YOUNGEST}), {OLDEST}) AS predicted_age",
    )
