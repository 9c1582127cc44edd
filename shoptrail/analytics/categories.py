"""Product category reports: overall and cohort rankings, daily trends and conversion funnels."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    row_number,
)

from shoptrail.analytics.actions import (
    IS_CLICK,
    interaction_count_aggregates,
    explode_interactions,
)
from shoptrail.analytics.cohorts import (
    count_cohort_category_actions,
    count_session_category_actions,
)
from shoptrail.analytics.sessions import with_profiles
from shoptrail.operators.ranking import with_row_number, top_k_overall, top_k_per_group
from shoptrail.runtime import materialize
from shoptrail.tasks import Task

COUNT_COLUMNS = ("click_count", "order_count", "pay_count")
RANKING_COLUMNS = ("rank_no", "category_id", *COUNT_COLUMNS)


def popularity_order() -> list[Column]:
    """Return the category sort order: clicks, orders and payments descending, then id ascending."""
    return [*map(desc, COUNT_COLUMNS), asc("category_id")]


def count_category_actions(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count click, order and payment interactions per category in a single pass."""
    return (
        explode_interactions(actions, "category")
        .groupBy(*keys, "category_id")
        .agg(*interaction_count_aggregates())
    )


def count_category_actions_of_type(actions: DataFrame, kind: str) -> DataFrame:
    """Compute `<kind>_count` for each category with at least one interaction of that type."""
    interactions = explode_interactions(actions, "category").filter(col("kind") == kind)
    return interactions.groupBy("category_id").agg(count("*").alias(f"{kind}_count"))


def sum_category_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Roll up finer-grained counts, such as per-session counts, by `keys` and category."""
    sums = [expr(f"sum({name}) AS {name}") for name in COUNT_COLUMNS]
    return counts.groupBy(*keys, "category_id").agg(*sums)


def rank_categories(counts: DataFrame) -> DataFrame:
    """Rank all categories by popularity."""
    ranked = with_row_number(counts, popularity_order())
    return ranked.withColumn("rank_no", col("rank_no").cast("int")).select(
        *RANKING_COLUMNS
    )


def select_top_categories(
    counts: DataFrame, keys: Sequence[str] = (), k: int = 10
) -> DataFrame:
    """Return the top `k` categories by popularity, overall or grouped by `keys`."""
    if keys:
        return top_k_per_group(counts, keys, popularity_order(), k).select(
            *keys, *RANKING_COLUMNS
        )
    return top_k_overall(counts, popularity_order(), k).select(*RANKING_COLUMNS)


def get_top_categories(
    actions: DataFrame, profiles: DataFrame, task: Task, k: int = 10
) -> DataFrame:
    """Return the top `k` categories for a task's cohort."""
    return select_top_categories(
        sum_category_counts(count_cohort_category_actions(actions, profiles, task)), k=k
    )


def get_top_categories_per_task(cohorts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` categories per task from `build_task_cohorts` output with `categories`."""
    counts = cohorts.selectExpr("task_id", "inline(categories)")
    return select_top_categories(
        sum_category_counts(counts, ["task_id"]), ["task_id"], k
    )


def get_top_sessions_of_top_categories(
    actions: DataFrame, profiles: DataFrame, task: Task, k: int = 10
) -> DataFrame:
    """Return the top `k` sessions by click count for each of a cohort's top `k` categories."""
    counts = materialize(
        count_cohort_category_actions(actions, profiles, task).select(
            "session_id", "category_id", *COUNT_COLUMNS
        )
    )
    top_categories = select_top_categories(sum_category_counts(counts), k=k).selectExpr(
        "rank_no AS category_rank", "category_id"
    )
    session_clicks = counts.filter("click_count > 0").join(
        broadcast(top_categories), "category_id"
    )
    order_by = [desc("click_count"), "session_id"]
    return top_k_per_group(
        session_clicks, ["category_id"], order_by, k, "session_rank"
    ).select(
        "category_rank", "category_id", "session_rank", "session_id", "click_count"
    )


def get_top_categories_per_segment(
    actions: DataFrame, profiles: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` categories per sex and ten-year age band of the session's user."""
    segment_keys = ["sex", "age_band"]
    counts = with_profiles(
        count_session_category_actions(actions),
        profiles.filter("sex != '' AND age >= 0"),
    ).withColumn("age_band", expr("age - age % 10"))
    return select_top_categories(
        sum_category_counts(counts, segment_keys), segment_keys, k
    )


def count_daily_clicks(
    actions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count clicks per category and `event_date`, zero-filling missing dates in the range."""
    start_sql = f"DATE '{start_date}'"
    end_sql = f"DATE '{end_date}'"
    daily_count_maps = (
        actions.filter(IS_CLICK)
        .selectExpr(
            "click_category_id AS category_id", "to_date(action_time) AS event_date"
        )
        .filter(f"event_date BETWEEN {start_sql} AND {end_sql}")
        .groupBy("category_id", "event_date")
        .count()
        .groupBy("category_id")
        .agg(
            expr("map_from_entries(collect_list(struct(event_date, count))) AS by_day")
        )
    )
    return daily_count_maps.selectExpr(
        "*", f"explode(sequence({start_sql}, {end_sql})) AS event_date"
    ).selectExpr(
        "category_id", "event_date", "coalesce(by_day[event_date], 0) AS click_count"
    )


def compute_daily_trend(
    actions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each category's daily clicks, 7-day rolling sum, week-over-week change and rank."""
    category_window = Window.partitionBy("category_id").orderBy("event_date")
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("click_count"), "category_id"
    )
    return count_daily_clicks(actions, start_date, end_date).withColumns(
        {
            "clicks_7d": F.sum("click_count").over(category_window.rowsBetween(-6, 0)),
            "change_7d": col("click_count")
            - lag("click_count", 7).over(category_window),
            "rank_no": row_number().over(rank_window),
        }
    )


def compute_conversion_funnel(actions: DataFrame) -> DataFrame:
    """Compute session counts and conversion rates for each category's click-order-pay funnel.

    Events with equal timestamps count as in order. A session completes the funnel if and only if
    one of its orders falls between its first click and its last payment, so no sort is needed.
    """
    keys = ["session_id", "category_id"]
    events = materialize(
        explode_interactions(actions, "category")
        .groupBy(*keys, expr("if(kind = 'order', action_time, NULL) AS order_time"))
        .agg(
            expr("min(action_time) FILTER (WHERE kind = 'click') AS first_click"),
            expr("max(action_time) FILTER (WHERE kind = 'pay') AS last_payment"),
        )
    )
    time_bounds = events.filter("first_click IS NOT NULL").drop("order_time")
    orders = events.filter("order_time IS NOT NULL").select(*keys, "order_time")
    funnel_flags = (
        time_bounds.join(orders, keys, "left")
        .groupBy(*keys)
        .agg(
            expr("bool_or(order_time >= first_click) AS ordered"),
            expr("bool_or(order_time BETWEEN first_click AND last_payment) AS paid"),
        )
    )
    return (
        funnel_flags.groupBy("category_id")
        .agg(
            count("*").alias("clicked_sessions"),
            count_if("ordered").alias("ordered_sessions"),
            count_if("paid").alias("paid_sessions"),
        )
        .selectExpr(
            "*",
            "ordered_sessions / clicked_sessions AS order_rate",
            "try_divide(paid_sessions, ordered_sessions) AS pay_rate",
        )
    )
