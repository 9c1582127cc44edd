"""Classify search keywords into categories by their terms, to generalize to unseen queries."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr, sha2, unhex

from shoptrail.analytics.keywords import attribute_clicks_to_searches
from shoptrail.operators.joins import lookup_join
from shoptrail.runtime import materialize

# Pseudocount added to each term's session total to down-weight rare terms.
_SMOOTHING = 10


def _explode_terms(df: DataFrame) -> DataFrame:
    """Explode `search_keyword` into terms: a full-text hash, words and Han character bigrams."""
    normalized_sql = "lower(trim(search_keyword))"
    terms_sql = rf"""array_distinct(concat(
        array(concat('=', sha2({normalized_sql}, 256))),
        regexp_extract_all({normalized_sql}, r'[\p{{L}}\p{{M}}]+', 0),
        regexp_extract_all({normalized_sql}, r'(?=(\p{{IsHan}}{{2}}))', 1)
    ))"""
    return df.selectExpr("*", f"explode({terms_sql}) AS term")


def fit_term_weights(clicks: DataFrame) -> DataFrame:
    """Compute each term's weight (`vote`) per category as a smoothed share of its sessions."""
    smoothed_total = F.sum("sessions").over(Window.partitionBy("term")) + _SMOOTHING
    session_counts = clicks.groupBy("search_keyword", "category_id").agg(
        count_distinct("session_id").alias("sessions")
    )
    return (
        _explode_terms(session_counts)
        .groupBy("term", "category_id")
        .agg(F.sum("sessions").alias("sessions"))
        .select("term", "category_id", (col("sessions") / smoothed_total).alias("vote"))
    )


def classify_keywords(keywords: DataFrame, term_weights: DataFrame) -> DataFrame:
    """Assign each distinct keyword its highest-scoring category, or null if no term is known."""
    # Key terms by a hash of the keyword to avoid copying a long keyword once per word.
    keywords = materialize(
        keywords.withColumn("digest", unhex(sha2("search_keyword", 256)))
    )
    best_categories = (
        lookup_join(
            _explode_terms(keywords).select("digest", "term"), term_weights, "term"
        )
        .groupBy("digest", "category_id")
        # Sum as decimals so that floating-point addition order cannot affect ties.
        .agg(expr("sum(CAST(vote AS DECIMAL(8, 7))) AS votes"))
        .groupBy("digest")
        .agg(expr("min(struct(-votes, category_id)).category_id AS category_id"))
    )
    return keywords.join(best_categories, "digest", "left").drop("digest")


def predict_categories(actions: DataFrame, cutoff: date) -> DataFrame:
    """Train on clicks before `cutoff` and classify the keywords of the remaining clicks.

    Keywords with no known terms fall back to the category with the most post-search clicks.
    """
    clicks = materialize(attribute_clicks_to_searches(actions))
    is_training = col("action_time") < cutoff
    train_df = clicks.filter(is_training)
    fallback_category = (
        train_df.groupBy("category_id")
        .agg(F.sum("clicks").alias("clicks"))
        .agg(expr("min(struct(-clicks, category_id)).category_id"))
        .scalar()
    )
    test_keywords = (
        clicks.filter(~is_training)
        .groupBy("search_keyword")
        .agg(F.sum("clicks").alias("test_clicks"))
    )
    predictions = classify_keywords(test_keywords, fit_term_weights(train_df))
    return predictions.withColumn(
        "category_id", coalesce("category_id", fallback_category)
    )
