"""Select the sessions that match a task's filters.

Sessions are built from the actions in the task's date range. The cohort consists of those whose
user has a profile and that pass every filter. Keyword and category conditions are evaluated per
action and aggregated into match flags, so a session's values are never collected into a list.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, expr, inline, lit, when

from shoptrail.analytics.actions import (
    interaction_count_aggregates,
    explode_interactions,
)
from shoptrail.analytics.sessions import (
    VISIT_LENGTH_EXPR,
    summary_merge_aggregates,
    summarize_sessions,
    with_profiles,
)
from shoptrail.operators.joins import filter_by_key, lookup_join
from shoptrail.runtime import materialize
from shoptrail.tasks import Task


def _date_range_condition(start_date: date, end_date: date) -> str:
    return f"action_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"


def filter_by_date_range(actions: DataFrame, task: Task) -> DataFrame:
    """Filter actions to the task's date range, truncating sessions that cross a boundary."""
    return actions.filter(_date_range_condition(task.start_date, task.end_date))


def _action_conditions(task: Task, suffix: str = "") -> dict[str, Column]:
    """Return conditions by flag name. Each must match at least one action of a cohort session."""
    filter_values = {
        "search_keyword": task.keywords,
        "click_category_id": task.category_ids,
    }
    return {
        f"_has_{column}{suffix}": col(column).isin(*values)
        for column, values in filter_values.items()
        if values
    }


def _any_match_aggregates(conditions: Mapping[str, Column]) -> list[Column]:
    return [bool_or(cond).alias(name) for name, cond in conditions.items()]


def profile_filter(task: Task) -> Column:
    """Build the task's user profile predicate. The age filter applies only if both bounds are set."""
    conditions = []
    if task.start_age is not None and task.end_age is not None:
        conditions.append(expr(f"age BETWEEN {task.start_age:d} AND {task.end_age:d}"))
    if task.sex:
        conditions.append(col("sex") == task.sex)
    if task.professionals:
        conditions.append(col("professional").isin(*task.professionals))
    if task.cities:
        conditions.append(col("city").isin(*task.cities))
    return reduce(and_, conditions, lit(True))


def _cohort_condition(task: Task, conditions: Mapping[str, Column]) -> Column:
    """Check cohort membership from a session's profile and match flags. Null is a non-match."""
    return reduce(and_, map(col, conditions), profile_filter(task))


def _summarize_with_match_flags(actions: DataFrame, task: Task) -> DataFrame:
    return summarize_sessions(
        filter_by_date_range(actions, task),
        *_any_match_aggregates(_action_conditions(task)),
    )


def _filter_to_cohort(flagged: DataFrame, profiles: DataFrame, task: Task) -> DataFrame:
    conditions = _action_conditions(task)
    return (
        with_profiles(flagged, profiles)
        .filter(_cohort_condition(task, conditions))
        .drop(*conditions)
    )


def get_cohort_sessions(
    actions: DataFrame, profiles: DataFrame, task: Task
) -> DataFrame:
    """Return the cohort's session summaries, joined with user profiles."""
    return _filter_to_cohort(_summarize_with_match_flags(actions, task), profiles, task)


def get_cohort_actions(
    actions: DataFrame, profiles: DataFrame, task: Task
) -> DataFrame:
    """Return all in-range actions of the cohort's sessions, not only those matching a filter."""
    sessions = materialize(_summarize_with_match_flags(actions, task))
    cohort_session_ids = materialize(
        _filter_to_cohort(sessions, profiles, task).select("session_id")
    )
    session_sizes = sessions.select("session_id", "step_length")
    return filter_by_key(
        filter_by_date_range(actions, task), cohort_session_ids, sizes=session_sizes
    )


def count_session_category_actions(
    actions: DataFrame, conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count clicks, orders and payments per session and category, and add the session's user.

    To use a single scan, actions without a category are kept until the session's user and match
    flags for `conditions` are computed, over a window with at most one row per category.
    """
    conditions = conditions or {}
    counts = (
        explode_interactions(actions, "category", keep_all_actions=True)
        .groupBy("session_id", "category_id")
        .agg(
            *interaction_count_aggregates(),
            expr("min(user_id) AS user_id"),
            *_any_match_aggregates(conditions),
        )
    )
    session_window = Window.partitionBy("session_id")
    session_cols = {name: bool_or(name).over(session_window) for name in conditions}
    session_cols["user_id"] = F.min("user_id").over(session_window)
    return counts.withColumns(session_cols).filter("category_id IS NOT NULL")


def count_cohort_category_actions(
    actions: DataFrame, profiles: DataFrame, task: Task
) -> DataFrame:
    """Return `count_session_category_actions` for the cohort's sessions."""
    counts = count_session_category_actions(
        filter_by_date_range(actions, task), _action_conditions(task)
    )
    return _filter_to_cohort(counts, profiles, task)


def get_date_range(tasks: Mapping[str, Task]) -> tuple[date, date]:
    """Return the date range covering all tasks, or an empty range if there are none."""
    return (
        min((task.start_date for task in tasks.values()), default=date.max),
        max((task.end_date for task in tasks.values()), default=date.min),
    )


def build_task_cohorts(
    actions: DataFrame,
    profiles: DataFrame,
    tasks: Mapping[str, Task],
    include_categories: bool = False,
) -> DataFrame:
    """Build the cohorts of several tasks in one scan, with one summary per `task_id` and session.

    The log is pre-aggregated by session and day, then merged once per distinct date range (kept as
    `first_day` and `last_day`) before each task's filters are applied. With `include_categories`,
    each session also has a `categories` array of its counts per day and category.
    """
    task_conditions = {
        task_id: _action_conditions(task, str(i))
        for i, (task_id, task) in enumerate(tasks.items())
    }
    all_conditions = {
        name: cond
        for conditions in task_conditions.values()
        for name, cond in conditions.items()
    }
    extra_cols = ["categories"] if include_categories else []
    merge_aggs = [
        *summary_merge_aggregates(),
        *(bool_or(name).alias(name) for name in all_conditions),
    ]
    daily_summaries = _summarize_session_days(
        actions, all_conditions, include_categories
    )
    if include_categories:
        counts_expr = "nvl2(category_id, struct(category_id, click_count, order_count, pay_count), NULL)"
        daily_summaries = daily_summaries.groupBy("session_id", "action_date").agg(
            *merge_aggs, expr(f"collect_list({counts_expr}) AS categories")
        )
        merge_aggs.append(expr("flatten(collect_list(categories)) AS categories"))
    date_ranges = {
        f"(DATE '{task.start_date}', DATE '{task.end_date}')" for task in tasks.values()
    }
    range_array = expr(f"array({', '.join(sorted(date_ranges))})")
    sessions = (
        daily_summaries.select(
            "*",
            inline(range_array.cast("array<struct<first_day: date, last_day: date>>")),
        )
        .filter("action_date BETWEEN first_day AND last_day")
        .groupBy("session_id", "first_day", "last_day")
        .agg(*merge_aggs)
    )
    matching_task_ids = [
        when(
            expr(
                f"first_day = DATE '{task.start_date}' AND last_day = DATE '{task.end_date}'"
            )
            & _cohort_condition(task, task_conditions[task_id]),
            task_id,
        )
        for task_id, task in tasks.items()
    ]
    return (
        with_profiles(sessions, profiles)
        .withColumn("task_id", explode(array(*matching_task_ids).cast("array<string>")))
        .filter("task_id IS NOT NULL")
        .selectExpr(
            "task_id",
            "first_day",
            "last_day",
            "session_id",
            "start_time",
            VISIT_LENGTH_EXPR,
            "step_length",
            *extra_cols,
        )
    )


def _summarize_session_days(
    actions: DataFrame, conditions: Mapping[str, Column], by_category: bool
) -> DataFrame:
    """Compute summaries and match flags per session and day, partitioned by session."""
    df = actions
    keys = ["session_id", "action_date"]
    count_aggs = [expr("count(*) AS step_length")]
    if by_category:
        df = explode_interactions(actions, "category", keep_all_actions=True)
        keys = [*keys, "category_id"]
        count_aggs = [
            expr("count_if(nvl(kind = 'click', true)) AS step_length"),
            *interaction_count_aggregates(),
        ]
    summaries = df.groupBy(*keys).agg(
        expr("min(user_id) AS user_id"),
        expr("min(action_time) AS start_time"),
        expr("max(action_time) AS end_time"),
        *count_aggs,
        *_any_match_aggregates(conditions),
    )
    return summaries.repartition("session_id")


def join_cohorts(df: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Join rows to cohorts on `session_id`, once per task whose range includes `action_date`."""
    joined = lookup_join(df, cohorts, "session_id")
    return joined.filter("action_date BETWEEN first_day AND last_day")
