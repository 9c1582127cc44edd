"""Page navigation analytics: transitions, funnels, landing pages and paths.

A visit is an action with a non-null page. Within a session, visits are ordered by time and then by
page. Visits with the same time and page are aggregated into one row with a count before sorting,
so each session hour has at most 3,600 rows per page, regardless of how many rows were logged.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    to_date,
    try_divide,
    when,
)

from shoptrail.analytics.actions import IS_PAYMENT
from shoptrail.analytics.cohorts import join_cohorts
from shoptrail.analytics.sessions import has_payment, summarize_sessions
from shoptrail.functions.times import time_bucket
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.markov import absorption_probabilities
from shoptrail.operators.ranking import top_k_overall
from shoptrail.operators.sequences import lower_median, with_lead_columns
from shoptrail.runtime import materialize
from shoptrail.schemas import literal_dataframe

EXIT_PAGE = -1

_LONG_SESSION_STEPS = 10_000


def _aggregate_page_visits(actions: DataFrame, *extra_keys: str) -> DataFrame:
    return (
        actions.filter("page_id IS NOT NULL")
        .groupBy("session_id", "action_time", "page_id", *extra_keys)
        .agg(count("*").alias("copies"))
    )


def _with_next_visit(
    visits: DataFrame, *tiebreakers: str, **lead_specs: tuple[str, int]
) -> DataFrame:
    order_by = ["action_time", "page_id", *tiebreakers]
    return with_lead_columns(
        visits, "session_id", order_by, time_bucket("action_time"), lead_specs
    )


def compute_page_transitions(actions: DataFrame) -> DataFrame:
    """Compute each page transition's count, share of its source page and mean duration in seconds.

    A session's last visit transitions to `EXIT_PAGE`. Duplicate visits count as self-transitions.
    """
    transitions = (
        _count_transitions(_aggregate_page_visits(actions))
        .selectExpr(
            "page_id AS from_page",
            f"""stack(2,
                coalesce(next_page, {EXIT_PAGE}), moves, seconds,
                page_id, repeats, 0L
            ) AS (to_page, moves, seconds)""",
        )
        .filter("moves > 0")
        .groupBy("from_page", "to_page")
        .agg(F.sum("moves").alias("moves"), F.sum("seconds").alias("seconds"))
    )
    return transitions.selectExpr(
        "from_page",
        "to_page",
        "moves",
        "moves / sum(moves) OVER (PARTITION BY from_page) AS ratio",
        "seconds / moves AS avg_seconds",
    )


def _count_transitions(visits: DataFrame) -> DataFrame:
    """Compute partial sums of `moves`, `seconds` and `repeats` by `page_id` and `next_page`.

    Transitions within a session hour are aggregated directly. Only the hour's last visit retains
    its session id, along with the hour's first visit, to resolve transitions across hours.
    """
    hour_window = "OVER (PARTITION BY session_id, hour ORDER BY action_time, page_id)"
    visit_expr = "struct(page_id, unix_seconds(action_time) AS second)"
    return (
        visits.withColumn("hour", time_bucket("action_time"))
        .selectExpr(
            "*",
            f"lead({visit_expr}) {hour_window} AS next",
            f"first({visit_expr}) {hour_window} AS opening",
        )
        .groupBy(
            "page_id",
            expr("next.page_id AS next_page"),
            expr("if(next IS NULL, struct(session_id, hour, opening), NULL) AS edge"),
        )
        .agg(
            expr("count(*) AS moves"),
            expr("sum(copies - 1) AS repeats"),
            expr(
                "sum(coalesce(next.second, 0) - unix_seconds(action_time)) AS seconds"
            ),
        )
        .selectExpr(
            "*",
            "lead(edge.opening) OVER (PARTITION BY edge.session_id, next_page ORDER BY edge.hour) "
            "AS resumed",
        )
        .selectExpr(
            "page_id",
            "coalesce(next_page, resumed.page_id) AS next_page",
            "moves",
            "repeats",
            "if(edge IS NULL, seconds, seconds + resumed.second) AS seconds",
        )
    )


def compute_flow_conversion(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Compute the direct page-to-page conversion rate for each adjacent pair in `flow`."""
    steps = literal_dataframe(
        actions.sparkSession,
        [(step_no, *pages) for step_no, pages in enumerate(pairwise(flow), 1)],
        "step_no INT, from_page BIGINT, to_page BIGINT",
    )
    transitions = compute_page_transitions(actions).selectExpr(
        "from_page", "to_page AS went_to", "moves"
    )
    return (
        steps.join(transitions, "from_page", "left")
        .groupBy("step_no", "from_page", "to_page")
        .agg(
            expr("coalesce(sum(moves), 0) AS from_visits"),
            expr("coalesce(sum(moves) FILTER (WHERE went_to = to_page), 0) AS moves"),
        )
        .withColumn("conversion_rate", try_divide("moves", "from_visits"))
    )


def compute_flow_funnels(
    actions: DataFrame, cohorts: DataFrame, flows: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Count the cohort sessions reaching each funnel step per task, allowing pages in between."""
    spark = actions.sparkSession
    # One row per task in the batch, so it is small enough to broadcast.
    task_flows = literal_dataframe(
        spark, flows.items(), "task_id STRING, flow ARRAY<BIGINT>"
    )
    in_any_flow = col("page_id").isin(
        sorted({page for flow in flows.values() for page in flow})
    )
    flow_visits = (
        join_cohorts(
            _aggregate_page_visits(actions.filter(in_any_flow), "action_date"), cohorts
        )
        .join(broadcast(task_flows), "task_id")
        .filter("array_contains(flow, page_id)")
    )
    depth_counts = (
        _compute_funnel_depths(flow_visits).groupBy("task_id", "depth").count()
    )
    steps = task_flows.selectExpr("task_id", "posexplode(flow) AS (place, page_id)")
    prev_step_sessions = lag("sessions").over(
        Window.partitionBy("task_id").orderBy("step_no")
    )
    return (
        steps.join(depth_counts, "task_id", "left")
        .groupBy("task_id", expr("place + 1 AS step_no"), "page_id")
        .agg(expr("coalesce(sum(count) FILTER (WHERE depth > place), 0) AS sessions"))
        .withColumn("step_rate", try_divide("sessions", prev_step_sessions))
    )


def _compute_funnel_depths(visits: DataFrame) -> DataFrame:
    """Compute the number of `flow` steps completed per task and session.

    Long sessions are split into hourly chunks and processed in parallel. A chunk's starting depth
    is not known in advance, so it maps every possible starting depth to an ending depth, and the
    mappings are then composed in order. Other sessions are a single chunk starting at depth 0.
    """
    is_long_session = col("step_length") > _LONG_SESSION_STEPS
    chunks = (
        visits.withColumn("piece", when(is_long_session, time_bucket("action_time")))
        .withColumn(
            "pages", expr("array_repeat(page_id, int(least(copies, size(flow))))")
        )
        .groupBy("task_id", "session_id", "flow", "piece")
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(action_time, pages))).pages) AS pages"
            )
        )
    )
    end_depths_expr = """transform(
        sequence(0, if(piece IS NULL, 0, size(flow))),
        start -> aggregate(pages, start, (depth, page) -> depth + int(get(flow, depth) <=> page))
    )"""
    final_depth_expr = """aggregate(
        sort_array(collect_list(struct(piece, outcomes))), 0, (depth, next) -> next.outcomes[depth]
    )"""
    return (
        chunks.withColumn("outcomes", expr(end_depths_expr))
        .groupBy("task_id", "session_id")
        .agg(expr(final_depth_expr).alias("depth"))
    )


def summarize_landing_pages(actions: DataFrame) -> DataFrame:
    """Compute session, bounce and payer counts and median duration by start date and landing page."""
    keys = ["start_date", "landing_page"]
    first_visit_expr = (
        "min(struct(action_time, page_id)) FILTER (WHERE page_id IS NOT NULL)"
    )
    sessions = summarize_sessions(
        actions, has_payment(), expr(f"({first_visit_expr}).page_id AS landing_page")
    )
    counts_by_duration = materialize(
        sessions.filter("landing_page IS NOT NULL")
        .withColumn("start_date", to_date("start_time"))
        .groupBy(*keys, "visit_length")
        .agg(
            count("*").alias("sessions"),
            expr("count_if(step_length = 1) AS bounces"),
            count_if("paid").alias("paying_sessions"),
        )
    )
    totals = counts_by_duration.groupBy(*keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("sessions", "bounces", "paying_sessions")
        )
    )
    medians = lower_median(
        counts_by_duration, keys, "visit_length", "sessions", "median_visit_length"
    )
    return totals.join(medians, keys)


def get_top_paths(actions: DataFrame, length: int = 4, k: int = 100) -> DataFrame:
    """Return the top `k` paths of `length` consecutive pages by session count, ignoring reloads."""
    if length < 2:
        raise ValueError("a path has at least two pages")
    page_changes = _with_next_visit(
        _aggregate_page_visits(actions).drop("copies"), next_page=("page_id", 1)
    ).filter("NOT next_page <=> page_id")
    lead_specs = {f"page_{n}": ("page_id", n) for n in range(1, length)}
    paths = (
        _with_next_visit(page_changes.drop("next_page"), **lead_specs)
        .filter(f"page_{length - 1} IS NOT NULL")
        .groupBy(concat_ws(">", "page_id", *lead_specs).alias("page_path"))
        .agg(
            count_distinct("session_id").alias("sessions"),
            count("*").alias("occurrences"),
        )
    )
    order_by = [desc("sessions"), desc("occurrences"), "page_path"]
    return top_k_overall(paths, order_by, k).select("rank_no", *paths.columns)


def compute_payment_probabilities(actions: DataFrame) -> DataFrame:
    """Compute the probability that a visitor on each page pays before exiting.

    Sessions are truncated at their first payment. Their transitions form an absorbing Markov chain.
    """
    visits = materialize(
        _aggregate_page_visits(actions.withColumn("pays", expr(IS_PAYMENT)), "pays")
    )
    sort_key = "struct(action_time, page_id)"
    first_payments = (
        visits.filter("pays")
        .groupBy("session_id")
        .agg(expr(f"min({sort_key}) AS first_payment"))
    )
    truncated_visits = lookup_join(visits, first_payments, "session_id", "left").filter(
        f"first_payment IS NULL OR {sort_key} <= first_payment"
    )
    transitions = (
        _with_next_visit(
            truncated_visits.drop("first_payment"), "pays", next_page=("page_id", 1)
        )
        .selectExpr(
            "page_id AS source",
            """stack(2,
                if(pays, NULL, next_page), pays, 1L,
                page_id, false, if(pays, 0, copies - 1)
            ) AS (target, wins, moves)""",
        )
        .filter("moves > 0")
    )
    return absorption_probabilities(transitions).toDF(
        "page_id", "moves", "pay_probability"
    )
