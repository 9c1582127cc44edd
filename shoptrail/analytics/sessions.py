"""Session summaries and length reports. A session is the set of actions sharing a session id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    isnotnull,
    lag,
    lit,
    percentile_approx,
    to_date,
    unix_seconds,
)

from shoptrail.analytics.actions import IS_PAYMENT
from shoptrail.functions.buckets import BUCKETS, bucket_label, counter_conditions
from shoptrail.functions.parsing import join_with_commas
from shoptrail.functions.times import HOUR_SECONDS, time_bucket
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.sequences import as_of_join, running_total
from shoptrail.runtime import materialize

PROFILE_COLUMNS = ("age", "professional", "sex", "city")
VISIT_LENGTH_EXPR = "unix_seconds(end_time) - unix_seconds(start_time) AS visit_length"


def summarize_sessions(actions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each session's user, start and end time, duration in seconds, steps and `extra_aggs`.

    The user is the minimum non-null id. All metrics are partially aggregated before the shuffle,
    so a session of any size shuffles one row per input task.
    """
    sessions = actions.groupBy("session_id").agg(
        expr("min(user_id) AS user_id"),
        expr("min(action_time) AS start_time"),
        expr("max(action_time) AS end_time"),
        expr("count(*) AS step_length"),
        *extra_aggs,
    )
    return sessions.selectExpr(
        *sessions.columns[:4], VISIT_LENGTH_EXPR, *sessions.columns[4:]
    )


def summary_merge_aggregates() -> list[Column]:
    """Return aggregates that merge partial session summaries into a complete summary."""
    return [
        expr("min(user_id) AS user_id"),
        expr("min(start_time) AS start_time"),
        expr("max(end_time) AS end_time"),
        expr("sum(step_length) AS step_length"),
    ]


def interest_aggregates() -> list[Column]:
    """Return aggregates for a session's distinct keywords and clicked categories as sorted strings.

    Each list is deduplicated but still collected into a single value per session. Use these for
    exports, and apply filters to individual actions instead.
    """
    return [
        join_with_commas(expr("sort_array(collect_set(search_keyword))")).alias(
            "search_keywords"
        ),
        join_with_commas(expr("sort_array(collect_set(click_category_id))")).alias(
            "click_category_ids"
        ),
    ]


def has_payment() -> Column:
    """Return a `paid` aggregate that is true if any action is a payment."""
    return expr(f"bool_or({IS_PAYMENT}) AS paid")


def count_session_values(actions: DataFrame, column: str) -> DataFrame:
    """Return the action count and earliest time per session and non-null value of `column`."""
    return (
        actions.filter(isnotnull(column))
        .groupBy("session_id", column)
        .agg(count("*").alias("actions"), F.min("action_time").alias("first_time"))
    )


def with_profiles(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the user's cohort attributes. Rows whose user has no profile are dropped."""
    return lookup_join(df, profiles.select("user_id", *PROFILE_COLUMNS), "user_id")


def with_profiles_as_of(sessions: DataFrame, user_loads: DataFrame) -> DataFrame:
    """Add the user's profile as of the session start time, or nulls if none existed yet."""
    profile_versions = user_loads.select(
        "user_id", "loaded_at", *PROFILE_COLUMNS
    ).distinct()
    return as_of_join(sessions, profile_versions, "user_id", "start_time", "loaded_at")


def counter_aggregates() -> list[Column]:
    """Return the 16 session counters as aggregates, also usable with `DataFrame.observe`."""
    return [
        expr(f"count_if({condition}) AS `{name}`")
        for name, condition in counter_conditions().items()
    ]


def unpivot_counters(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot the `counter_aggregates` columns into (`counter`, `sessions`) rows."""
    pairs = [f"'{name}', coalesce(`{name}`, 0)" for name in counter_conditions()]
    stack_expr = f"stack({len(pairs)}, {', '.join(pairs)}) AS (counter, sessions)"
    return totals.selectExpr(*keys, stack_expr)


def compute_session_counters(sessions: DataFrame) -> DataFrame:
    """Count sessions in total and per duration and step bucket (16 rows, including zeros)."""
    return unpivot_counters(sessions.agg(*counter_aggregates()))


def compute_length_histogram(sessions: DataFrame, metric: str) -> DataFrame:
    """Count sessions per non-empty bucket of `visit_length` or `step_length`."""
    buckets = sessions.groupBy(bucket_label(metric).alias("bucket"))
    return buckets.agg(count("*").alias("session_count")).filter("bucket IS NOT NULL")


def compute_daily_histograms(sessions: DataFrame) -> DataFrame:
    """Count sessions per start date and non-empty bucket, with their share of the daily total."""
    bucketed = sessions.select(
        to_date("start_time").alias("start_date"),
        *(bucket_label(metric).alias(metric) for metric in BUCKETS),
    ).unpivot("start_date", list(BUCKETS), "metric", "bucket")
    daily_total = F.sum("session_count").over(
        Window.partitionBy("start_date", "metric")
    )
    return (
        bucketed.groupBy("start_date", "metric", "bucket")
        .agg(count("*").alias("session_count"))
        .withColumn("ratio", col("session_count") / daily_total)
        .filter("bucket IS NOT NULL")
    )


def compute_daily_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 of duration and step count per start date using mergeable sketches.

    Each quantile is an observed value with a rank error of at most about n / `accuracy`.
    """
    lengths = sessions.withColumn("start_date", to_date("start_time")).unpivot(
        "start_date", list(BUCKETS), "metric", "length"
    )
    quantiles = percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (
        lengths.groupBy("start_date", "metric")
        .agg(count("*").alias("sessions"), quantiles.alias("q"))
        .selectExpr(
            "start_date",
            "metric",
            "sessions",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def build_demographic_cube(actions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build a cube of session metrics over sex, profession and city.

    `rolled_up` is the grouping id bitmask (sex = 4, profession = 2, city = 1). Sessions are first
    aggregated per user. Each user belongs to one base cell only, so distinct user counts are
    additive, and only the base cells need to be expanded into the eight grouping sets.
    """
    dimensions = ("sex", "professional", "city")
    user_totals = (
        summarize_sessions(actions, has_payment())
        .groupBy("user_id")
        .agg(
            count("*").alias("sessions"),
            lit(1).alias("user_count"),
            count_if("paid").alias("paying_sessions"),
            F.sum("visit_length").alias("seconds"),
            F.sum("step_length").alias("steps"),
        )
    )
    sum_aggs = [expr(f"sum({name}) AS {name}") for name in user_totals.columns[1:]]
    base_cells = (
        with_profiles(user_totals, profiles).groupBy(*dimensions).agg(*sum_aggs)
    )
    return (
        base_cells.cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *sum_aggs)
        .filter("sessions > 0")
        .selectExpr(
            "rolled_up",
            *dimensions,
            "sessions",
            "user_count",
            "paying_sessions",
            "seconds / sessions AS avg_visit_length",
            "steps / sessions AS avg_step_length",
        )
    )


def compute_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute hourly session starts and the peak concurrency at any of those start times.

    Each session emits +1 at its start and -1 one second after its end. Deltas are aggregated per
    second first, so the running total scales with the time range rather than with traffic.
    """
    deltas = sessions.selectExpr(
        "stack(2, unix_seconds(start_time), 1, unix_seconds(end_time) + 1, -1) AS (second, change)"
    )
    deltas_by_second = materialize(
        deltas.groupBy("second").agg(
            F.sum("change").alias("change"), expr("count_if(change = 1) AS starts")
        )
    )
    concurrency = running_total(
        deltas_by_second, [], col("second"), HOUR_SECONDS, "change", "open"
    )
    return (
        concurrency.filter("starts > 0")
        .groupBy(expr("date_trunc('HOUR', timestamp_seconds(second)) AS hour_start"))
        .agg(
            F.sum("starts").alias("started_sessions"),
            F.max("open").alias("peak_open"),
            expr(
                "timestamp_seconds(max_by(second, struct(open, -second))) AS peak_time"
            ),
        )
    )


def sessionize_by_inactivity(actions: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each known user's actions into numbered visits at gaps longer than `gap_seconds`.

    No such gap fits in a time bucket of that width, so each bucket is reduced to its first and last
    timestamp. With the default gap, the window processes at most 48 rows per user per day.
    """
    time_range_aggs = [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    ]
    partial_summaries = materialize(
        actions.filter("user_id IS NOT NULL")
        .groupBy(
            "user_id",
            time_bucket("action_time", gap_seconds).alias("stretch"),
            "session_id",
        )
        .agg(
            F.min("action_time").alias("start_time"),
            F.max("action_time").alias("end_time"),
            count("*").alias("steps"),
        )
    )
    window = Window.partitionBy("user_id").orderBy("stretch")
    gap = unix_seconds("start_time") - unix_seconds(lag("end_time").over(window))
    visit_numbers = (
        partial_summaries.groupBy("user_id", "stretch")
        .agg(*time_range_aggs)
        .withColumn("begins", coalesce(gap > gap_seconds, lit(True)))
        .select("user_id", "stretch", count_if("begins").over(window).alias("visit_no"))
    )
    return (
        lookup_join(partial_summaries, visit_numbers, ["user_id", "stretch"])
        .groupBy("user_id", col("visit_no").cast("int").alias("visit_no"))
        .agg(
            *time_range_aggs,
            F.sum("steps").alias("step_length"),
            count_distinct("session_id").alias("upstream_sessions"),
        )
    )
