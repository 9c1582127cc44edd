"""Product similarity and community detection based on user behaviour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
)

from shoptrail.analytics.patterns import build_click_sequences
from shoptrail.analytics.products import get_product_clicks, get_primary_categories
from shoptrail.operators.graphs import symmetrize_edges, detect_communities
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.runtime import materialize

# Default number of subsequent clicks in the same session that each click is paired with.
CONTEXT_WINDOW = 3


def _build_neighbour_edges(df: DataFrame, neighbours_sql: str) -> DataFrame:
    """Build undirected edges between `product_id` and each product in the `neighbours_sql` array.

    `weight` is the co-occurrence count and `sessions` is the distinct session count.
    """
    return (
        df.selectExpr("session_id", "product_id", f"explode({neighbours_sql}) AS other")
        .filter("other != product_id")
        .groupBy(
            expr("least(product_id, other) AS source"),
            expr("greatest(product_id, other) AS target"),
        )
        .agg(count("*").alias("weight"), count_distinct("session_id").alias("sessions"))
    )


def build_co_click_edges(
    actions: DataFrame, window_size: int = CONTEXT_WINDOW
) -> DataFrame:
    """Build edges between products clicked at most `window_size` clicks apart in a session."""
    next_cols = ", ".join(f"next_{n}" for n in range(1, window_size + 1))
    return _build_neighbour_edges(
        build_click_sequences(actions, window_size), f"array({next_cols})"
    )


def build_order_edges(actions: DataFrame) -> DataFrame:
    """Link each product in an order to an order node, identified by a hash of the product set.

    This needs only one edge per product, regardless of the length or ordering of the list.
    """
    return (
        actions.groupBy(
            expr("sort_array(array_distinct(order_product_ids)) AS products")
        )
        .count()
        .filter("size(products) > 1")
        .selectExpr("explode(products)", "xxhash64(products)", "count")
        .toDF("source", "target", "weight")
    )


def find_similar_products(
    actions: DataFrame,
    k: int = 5,
    min_sessions: int = 10,
    window_size: int = CONTEXT_WINDOW,
) -> DataFrame:
    """Find the top `k` similar products among those clicked in at least `min_sessions` sessions.

    The score is a cosine similarity based on the sessions in which two products are clicked close
    together, discounted for low support. Products with too few neighbours are backfilled with the
    most popular products, at score 0.
    """
    eligible = materialize(
        get_product_clicks(actions)
        .groupBy("product_id")
        .agg(count_distinct("session_id").alias("sessions"))
        .filter(col("sessions") >= min_sessions)
    )
    edges = build_co_click_edges(actions, window_size)
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges, eligible.toDF(endpoint, f"{endpoint}_sessions"), endpoint
        )
    cosine = "sessions / sqrt(double(source_sessions) * target_sessions)"
    scored = edges.selectExpr(
        "source", "target", f"{cosine} * sessions / (sessions + 2) AS score"
    )

    popular_products = eligible.orderBy(desc("sessions"), "product_id").limit(k + 1)
    fallback_edges = eligible.select(
        col("product_id").alias("source"),
        popular_products.agg(collect_list("product_id")).scalar().alias("favourites"),
    ).selectExpr("source", "explode(favourites) AS target", "0D AS score")
    candidates = (
        symmetrize_edges(scored)
        .unionByName(fallback_edges.filter("source != target"))
        .groupBy("source", "target")
        .agg(F.max("score").alias("score"))
    )
    return top_k_per_group(
        candidates, ["source"], [desc("score"), "target"], k
    ).selectExpr(
        "source AS product_id", "rank_no", "target AS similar_product_id", "score"
    )


def detect_product_communities(
    actions: DataFrame, window_size: int = CONTEXT_WINDOW
) -> DataFrame:
    """Cluster clicked and ordered products into communities, without using their categories.

    Products are linked when ordered together or clicked at most `window_size` clicks apart. A
    community's id is its smallest product id. To help validate the taxonomy, each row includes the
    product's primary category, its community's most frequent category, and whether they match.
    """
    edges = (
        build_co_click_edges(actions, window_size)
        .drop("sessions")
        .union(build_order_edges(actions))
    )
    members = materialize(
        get_primary_categories(actions)
        .join(
            detect_communities(edges).toDF("product_id", "label"), "product_id", "left"
        )
        .withColumn("label", coalesce("label", "product_id"))
    )
    top_category_sql = (
        "min(struct(-count, category_id)) FILTER (WHERE category_id IS NOT NULL)"
    )
    community_stats = (
        members.groupBy("label", "category_id")
        .agg(count("*").alias("count"), F.min("product_id").alias("smallest"))
        .groupBy("label")
        .agg(
            F.min("smallest").alias("community_id"),
            F.sum("count").alias("community_size"),
            expr(f"({top_category_sql}).category_id AS community_category_id"),
        )
    )
    return lookup_join(members, community_stats, "label").selectExpr(
        "product_id",
        "community_id",
        "community_size",
        "category_id",
        "community_category_id",
        "category_id = community_category_id AS fits_category",
    )
