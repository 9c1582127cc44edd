"""Recommend products that a user has not clicked, ordered or paid for yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from shoptrail.analytics.actions import explode_interactions
from shoptrail.analytics.products import get_primary_categories
from shoptrail.analytics.users import filter_signed_in
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import with_row_number, top_k_per_group
from shoptrail.runtime import materialize

SCHEMA = "user_id BIGINT, rank_no INT, product_id BIGINT, score DOUBLE"

# Each product is ranked overall and within its category, if any. -1 is never a real category id.
_OVERALL_CATEGORY_ID = -1
_RANKING_KEYS_SQL = f"explode(if(category_id IS NULL, array({_OVERALL_CATEGORY_ID}), array({_OVERALL_CATEGORY_ID}, category_id)))"
_POSITIONS_PER_BLOCK = 1024


def recommend(actions: DataFrame, k: int = 10, prior_weight: int = 20) -> DataFrame:
    """Return the top `k` unseen products that each user is most likely to interact with next.

    The model assumes a user picks a category, then a product in proportion to its popularity
    (distinct users). `score` is the product's share of category popularity times the user's product
    count in that category, plus `prior_weight` times its share of overall popularity. The second
    term handles cold-start users.

    Users are never scored against the full catalog. The best candidates are the most popular unseen
    products in each of the user's categories and, outside those, the most popular overall. The top
    of each ranking is therefore enough to find the exact top `k`.
    """
    actions = filter_signed_in(actions)
    interactions = materialize(
        explode_interactions(actions, "product")
        .select("user_id", "product_id")
        .distinct()
    )
    rankings = materialize(
        _build_popularity_rankings(interactions, get_primary_categories(actions))
    )
    ranking_stats = rankings.groupBy("chart").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.sum("fans").alias("all_fans"),
    )
    user_category_counts = (
        lookup_join(interactions, rankings, "product_id")
        .groupBy("user_id", "chart")
        .agg(count("*").alias("touched"))
    )
    top_positions = _explode_top_positions(
        lookup_join(user_category_counts, ranking_stats, "chart"), k
    )
    category_affinity = expr(
        f"if(chart = {_OVERALL_CATEGORY_ID}, 0, touched / all_fans)"
    )
    global_prior = prior_weight / interactions.agg(count("*")).scalar()
    keys = ["user_id", "product_id"]
    candidates = (
        lookup_join(top_positions, rankings.drop("chart"), "place")
        .withColumn("score", col("fans") * (category_affinity + global_prior))
        .groupBy(*keys)
        .agg(F.max("score").alias("score"))
        .join(interactions, keys, "left_anti")
    )
    return top_k_per_group(
        candidates, ["user_id"], [desc("score"), "product_id"], k
    ).select("user_id", "rank_no", "product_id", "score")


def _build_popularity_rankings(
    interactions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Rank products by descending user count, giving each ranking a contiguous `place` range."""
    popularity = (
        interactions.groupBy("product_id")
        .agg(count("*").alias("fans"))
        .join(categories, "product_id")
        .selectExpr(f"{_RANKING_KEYS_SQL} AS chart", "product_id", "fans")
    )
    return with_row_number(popularity, ["chart", desc("fans"), "product_id"], "place")


def _explode_top_positions(user_category_counts: DataFrame, k: int) -> DataFrame:
    """Explode enough top positions (`place`) of each ranking to cover `k` unseen products.

    Positions are exploded in blocks because a bot's range can span the entire catalog.
    """
    return (
        user_category_counts.withColumn(
            "last", expr(f"least(last, first + touched + {k - 1:d})")
        )
        .selectExpr(
            "*", f"explode(sequence(first, last, {_POSITIONS_PER_BLOCK})) AS block"
        )
        .hint("rebalance")
        .selectExpr(
            "*",
            f"explode(sequence(block, least(block + {_POSITIONS_PER_BLOCK - 1}, last))) AS place",
        )
    )
