"""Product catalog and product click, order and payment analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, unix_seconds

from shoptrail.analytics.actions import (
    interaction_count_aggregates,
    explode_interactions,
)
from shoptrail.functions.parsing import parse_json_int
from shoptrail.functions.times import DAY_SECONDS
from shoptrail.operators.ranking import latest_per_key, top_k_per_group
from shoptrail.operators.sequences import forward_fill
from shoptrail.runtime import materialize


def get_latest_products(product_loads: DataFrame) -> DataFrame:
    """Return each product's latest name and its status parsed from JSON (null if unparseable)."""
    return latest_per_key(product_loads, "product_id").select(
        "product_id",
        "product_name",
        parse_json_int("extend_info", "product_status").alias("product_status"),
    )


def get_product_clicks(actions: DataFrame) -> DataFrame:
    """Return actions with a non-null `click_product_id`, renamed to `product_id`."""
    clicks = actions.filter("click_product_id IS NOT NULL")
    return clicks.withColumnRenamed("click_product_id", "product_id")


def get_primary_categories(actions: DataFrame) -> DataFrame:
    """Return each referenced product with its most frequent click category, or null if none."""
    top_category_expr = (
        "min(struct(-count, category_id)) FILTER (WHERE category_id IS NOT NULL)"
    )
    return (
        explode_interactions(actions, "product")
        .groupBy(
            "product_id",
            expr("if(kind = 'click', click_category_id, NULL) AS category_id"),
        )
        .count()
        .groupBy("product_id")
        .agg(expr(f"({top_category_expr}).category_id AS category_id"))
    )


def get_top_products_per_city(
    actions: DataFrame, products: DataFrame, k: int = 3
) -> DataFrame:
    """Return the `k` most clicked products per request city, including any not in the catalog."""
    click_counts = (
        get_product_clicks(actions)
        .filter("city_id IS NOT NULL")
        .groupBy("city_id", "product_id")
        .agg(count("*").alias("click_count"))
    )
    top_products = top_k_per_group(
        click_counts, ["city_id"], [desc("click_count"), "product_id"], k
    )
    return top_products.join(products, "product_id", "left").select(
        "city_id",
        "rank_no",
        "product_id",
        "click_count",
        "product_name",
        "product_status",
    )


def compute_product_performance(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute interaction counts, buyers and last payment per catalog product, active or not."""
    count_columns = ["click_count", "order_count", "pay_count", "buyers"]
    activity = (
        explode_interactions(actions, "product")
        .groupBy("product_id")
        .agg(
            *interaction_count_aggregates(),
            expr("count(DISTINCT if(kind = 'pay', user_id, NULL)) AS buyers"),
            expr("max(if(kind = 'pay', action_time, NULL)) AS last_paid_at"),
        )
    )
    catalog = products.select("product_id", "product_status")
    return catalog.join(activity, "product_id", "left").fillna(0, count_columns)


def find_hot_products(actions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return products that receive at least `min_share` of all product clicks, with their `clicks`.

    Counts are exact. With map-side aggregation, one scan and a small shuffle are cheaper than
    building a frequency sketch and scanning again to find the heavy hitters.
    """
    click_counts = materialize(
        get_product_clicks(actions)
        .groupBy("product_id")
        .agg(count("*").alias("clicks"))
    )
    total_clicks = click_counts.agg(F.sum("clicks")).scalar()
    return click_counts.filter(col("clicks") / total_clicks >= min_share)


def find_unpaid_orders(
    actions: DataFrame, deadline_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Return ordered items that the user did not pay for by the deadline, in any session.

    `paid_at` is the user's first payment for the product at or after the order. It is computed by
    backward-filling payment times for each user and product.
    """
    keys = ["user_id", "product_id"]
    orders_and_payments = actions.filter(
        "user_id IS NOT NULL AND (order_product_ids IS NOT NULL OR pay_product_ids IS NOT NULL)"
    )
    timeline = materialize(
        explode_interactions(orders_and_payments, "product")
        .filter("kind != 'click'")
        .groupBy(*keys, "action_time")
        .agg(
            expr("bool_or(kind = 'order') AS ordered"),
            expr("max(if(kind = 'pay', action_time, NULL)) AS payment"),
        )
    )
    reverse_time_key = -unix_seconds("action_time")
    payment_delay_expr = "unix_seconds(paid_at) - unix_seconds(action_time)"
    return (
        forward_fill(
            timeline, keys, reverse_time_key, DAY_SECONDS, "payment", "paid_at"
        )
        .filter(
            f"ordered AND (paid_at IS NULL OR {payment_delay_expr} > {deadline_seconds:d})"
        )
        .selectExpr("user_id", "action_time AS order_time", "product_id", "paid_at")
    )
