"""Audience size estimation using compact theta sketches that can be stored and merged.

A theta sketch keeps the 2 ** `precision` smallest hashes of a set. It is exact up to that size,
has a relative error near 2 ** (-precision / 2) beyond it, supports intersections, and depends
only on the set itself, so estimates are unaffected by duplicate rows or partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    least,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    to_date,
    unix_date,
)

from shoptrail.analytics.actions import IS_CLICK
from shoptrail.runtime import materialize

_CATEGORY_BLOCKS = 8


def _estimate_cardinality(sketch: Column | str) -> Column:
    return theta_sketch_estimate(sketch)


def estimate_category_reach(actions: DataFrame, precision: int = 12) -> DataFrame:
    """Compute exact clicks and approximate distinct users and sessions per day and category."""
    return (
        actions.filter(IS_CLICK)
        .groupBy(
            to_date("action_time").alias("event_date"),
            col("click_category_id").alias("category_id"),
        )
        .agg(
            count("*").alias("click_count"),
            _estimate_cardinality(theta_sketch_agg("user_id", precision)).alias(
                "approx_users"
            ),
            _estimate_cardinality(theta_sketch_agg("session_id", precision)).alias(
                "approx_sessions"
            ),
        )
    )


def build_daily_audience_sketches(clicks: DataFrame, precision: int = 12) -> DataFrame:
    """Build one `audience` sketch of bounded size per ad and date."""
    sketch = theta_sketch_agg("user_id", precision).alias("audience")
    return clicks.groupBy("ad_id", "click_date").agg(sketch)


def merge_ad_audiences(audiences: DataFrame, precision: int = 12) -> DataFrame:
    """Merge sketches for the same ad and date, e.g. to add late clicks to a stored sketch."""
    merged_sketch = theta_union_agg("audience", precision).alias("audience")
    return audiences.groupBy("ad_id", "click_date").agg(merged_sketch)


def estimate_rolling_ad_reach(audiences: DataFrame, precision: int = 12) -> DataFrame:
    """Estimate each ad's daily, rolling 7-day and cumulative reach using only daily sketches."""
    window = Window.partitionBy("ad_id").orderBy(unix_date("click_date"))
    merged_sketch = theta_union_agg("audience", precision)
    return audiences.select(
        "ad_id",
        "click_date",
        _estimate_cardinality("audience").alias("users_1d"),
        _estimate_cardinality(merged_sketch.over(window.rangeBetween(-6, 0))).alias(
            "users_7d"
        ),
        _estimate_cardinality(merged_sketch.over(window)).alias("users_to_date"),
    )


def estimate_category_audience_overlap(
    actions: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate the union and intersection sizes of the click audiences of each category pair.

    The log is aggregated to one sketch per category, and the sketches are self-joined in blocks.
    Join cost therefore scales with the output size, not with traffic or categories per user.
    """
    audiences = materialize(
        actions.filter(f"{IS_CLICK} AND user_id IS NOT NULL")
        .groupBy(col("click_category_id").alias("category"))
        .agg(theta_sketch_agg("user_id", precision).alias("audience"))
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return audiences.selectExpr(
            f"category AS category_{suffix}",
            f"audience AS audience_{suffix}",
            f"pmod(hash(category), {_CATEGORY_BLOCKS}) AS block_{suffix}",
            f"explode(sequence(0, {_CATEGORY_BLOCKS - 1})) AS block_{other_suffix}",
        ).repartition(_CATEGORY_BLOCKS, "block_a", "block_b")

    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a"), ["block_a", "block_b"]
    )
    union_size = _estimate_cardinality(
        theta_union("audience_a", "audience_b", precision)
    )
    intersection_size = _estimate_cardinality(
        theta_intersection("audience_a", "audience_b")
    )
    return pairs.filter("category_a < category_b").select(
        "category_a",
        "category_b",
        union_size.alias("approx_either"),
        least(intersection_size, union_size).alias("approx_both"),
    )
