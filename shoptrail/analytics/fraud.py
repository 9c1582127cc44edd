"""Click fraud detection: click bursts and rings of coordinated accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, unix_millis

from shoptrail.analytics.ads import (
    CLICK_FIELDS,
    flag_blacklisted,
    get_blacklisted_users,
)
from shoptrail.operators.graphs import connected_components, shortest_path_lengths
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.overlaps import overlap_graph
from shoptrail.runtime import materialize

_WINDOWS_PER_BUCKET = 10


def compute_click_peaks(clicks: DataFrame, window_ms: int = 60_000) -> DataFrame:
    """Compute each user's peak distinct clicks within `window_ms`, peak start and total clicks.

    Time buckets are counted independently to spread a hot user across many tasks. Clicks at the
    start of a bucket are replicated to the previous bucket, whose last windows overlap them.
    """
    bucket_ms = window_ms * _WINDOWS_PER_BUCKET
    click_counts = (
        clicks.select(*CLICK_FIELDS)
        .distinct()
        .groupBy("user_id", unix_millis("click_time").alias("ms"))
        .agg(count("*").alias("clicks"))
        .withColumn("home", expr(f"ms DIV {bucket_ms}"))
    )
    buckets_expr = (
        f"if(ms % {bucket_ms} < {window_ms}, array(home, home - 1), array(home))"
    )
    bucket_window = Window.partitionBy("user_id", "slice").orderBy("ms")

    def running_total(offset: int):
        return F.sum("clicks").over(
            bucket_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    # Subtracting running totals is O(1) per row, whereas a sliding frame is recomputed for each row.
    window_clicks = running_total(window_ms - 1) - running_total(0) + col("clicks")
    return (
        click_counts.withColumn("slice", explode(expr(buckets_expr)))
        .withColumn("in_span", window_clicks)
        .filter("slice = home")
        .groupBy("user_id")
        .agg(
            F.max("in_span").alias("peak_clicks"),
            expr("timestamp_millis(min(struct(-in_span, ms)).ms) AS peak_start"),
            F.sum("clicks").alias("total_clicks"),
        )
    )


def detect_click_bursts(
    clicks: DataFrame, blacklist: DataFrame, min_peak: int = 10
) -> DataFrame:
    """Return users with at least `min_peak` clicks in a minute, flagging those already blacklisted."""
    return flag_blacklisted(
        compute_click_peaks(clicks).filter(col("peak_clicks") >= min_peak), blacklist
    )


def get_click_slots(clicks: DataFrame) -> DataFrame:
    """Return distinct `user_id` and `slot` pairs, where a slot is an ad id and an epoch second."""
    slot_expr = "struct(ad_id, unix_seconds(click_time) AS second) AS slot"
    return clicks.selectExpr("user_id", slot_expr).distinct()


def detect_click_rings(
    clicks: DataFrame, blacklist: DataFrame, min_slots: int = 3
) -> DataFrame:
    """Find rings of accounts linked by at least `min_slots` shared slots (same ad, same second).

    `hops` is the shortest distance to a blacklisted account, or null if the ring has none. Accounts
    in a large click farm connect through one hub node for their shared slots instead of pairwise.
    """
    memberships = get_click_slots(clicks).selectExpr(
        "user_id AS member", "slot AS group_key", "1L AS weight"
    )
    edges = materialize(overlap_graph(memberships, min_slots))
    accounts = materialize(connected_components(edges).filter("node >= 0"))
    rings = accounts.groupBy("component").agg(
        F.min("node").alias("ring_id"), count("*").alias("ring_size")
    )
    seeds = get_blacklisted_users(blacklist).toDF("node").filter("node >= 0")
    return (
        lookup_join(accounts, rings, "component")
        .join(shortest_path_lengths(edges, seeds), "node", "left")
        .selectExpr(
            "node AS user_id", "ring_id", "ring_size", "int(hops DIV 2) AS hops"
        )
    )
