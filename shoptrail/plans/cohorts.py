"""Plans that compute cohorts, counters and samples for analysis tasks defined in JSON."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import categories, cohorts, pages, sampling, sessions
from shoptrail.operators.joins import union_all
from shoptrail.plans import defaults
from shoptrail.runtime import scratch_folder
from shoptrail.shop import Shop
from shoptrail.tasks import Task
from shoptrail.warehouse import task_reports

_COHORT_COLUMNS = (
    "session_id",
    "user_id",
    "start_time",
    "visit_length",
    "step_length",
    *sessions.PROFILE_COLUMNS,
)


def _load_inputs(
    spark: SparkSession, location: str, task_json: str
) -> tuple[DataFrame, DataFrame, Task]:
    shop = Shop(spark, location)
    task = Task.from_json(task_json)
    return shop.actions(task.start_date, task.end_date), shop.profiles(), task


def _valid_task_batches(shop: Shop) -> Iterator[dict[str, Task]]:
    """Yield the valid tasks in batches. Always yields at least one batch, which may be empty."""
    batches = (
        batch.valid for batch in task_reports.task_batches(shop.table("analysis_tasks"))
    )
    yield next(batches, {})
    yield from batches


def filter_sessions(
    spark: SparkSession, location: str, task_json: str = defaults.ALL_FILTERS_TASK
) -> DataFrame:
    """Select the sessions that match all of a task's filters, with their user attributes."""
    return cohorts.get_cohort_sessions(
        *_load_inputs(spark, location, task_json)
    ).select(*_COHORT_COLUMNS)


def filter_range(spark: SparkSession, location: str) -> DataFrame:
    """Filter sessions by user age range."""
    return filter_sessions(spark, location, defaults.AGE_TASK)


def filter_in(spark: SparkSession, location: str) -> DataFrame:
    """Filter sessions by lists of user professions and cities."""
    return filter_sessions(spark, location, defaults.CITY_AND_PROFESSION_TASK)


def filter_equal(spark: SparkSession, location: str) -> DataFrame:
    """Filter sessions by user sex."""
    return filter_sessions(spark, location, defaults.MEN_TASK)


def filter_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Select the sessions that search for a listed keyword and click a listed category."""
    return filter_sessions(spark, location, defaults.INTEREST_TASK)


def join_session_user(spark: SparkSession, location: str) -> DataFrame:
    """Join sessions to user profiles, dropping sessions with no matching user."""
    shop = Shop(spark, location)
    summaries = sessions.summarize_sessions(shop.actions())
    return sessions.with_profiles(summaries, shop.profiles()).select(*_COHORT_COLUMNS)


def semi_join_actions(
    spark: SparkSession, location: str, task_json: str = defaults.LAMP_TASK
) -> DataFrame:
    """Return all actions that belong to a cohort's sessions."""
    return cohorts.get_cohort_actions(*_load_inputs(spark, location, task_json)).select(
        "session_id",
        "action_time",
        "user_id",
        "page_id",
        "search_keyword",
        "click_category_id",
        "click_product_id",
    )


def session_stat_counters(
    spark: SparkSession, location: str, task_json: str = defaults.AGE_TASK
) -> DataFrame:
    """Compute a cohort's sixteen session counters: the total and one per length bucket."""
    return sessions.compute_session_counters(
        filter_sessions(spark, location, task_json)
    )


def visit_length_histogram(
    spark: SparkSession, location: str, task_json: str = defaults.AGE_TASK
) -> DataFrame:
    """Count a cohort's sessions per duration bucket, omitting empty buckets."""
    return sessions.compute_length_histogram(
        filter_sessions(spark, location, task_json), "visit_length"
    )


def step_length_histogram(
    spark: SparkSession, location: str, task_json: str = defaults.AGE_TASK
) -> DataFrame:
    """Count a cohort's sessions per step-count bucket, omitting empty buckets."""
    return sessions.compute_length_histogram(
        filter_sessions(spark, location, task_json), "step_length"
    )


def daily_session_histograms(
    spark: SparkSession, location: str, task_json: str = defaults.AGE_TASK
) -> DataFrame:
    """Compute a cohort's duration and step-count histograms for each session start date."""
    return sessions.compute_daily_histograms(
        filter_sessions(spark, location, task_json)
    )


def sessions_per_hour(
    spark: SparkSession, location: str, task_json: str = defaults.AGE_TASK
) -> DataFrame:
    """Count a cohort's sessions by start date and hour."""
    return sampling.sessions_per_hour(filter_sessions(spark, location, task_json))


def hourly_sample_quota(
    spark: SparkSession,
    location: str,
    task_json: str = defaults.AGE_TASK,
    budgets: Sequence[int] = (100, 1000),
) -> DataFrame:
    """Allocate each sampling budget across a cohort's days and hours."""
    return sampling.hourly_quotas(filter_sessions(spark, location, task_json), budgets)


def sample_sessions(
    spark: SparkSession, location: str, store: str | None = None, seed: int = 0
) -> DataFrame:
    """Append session samples for the sale day and the month to `session_extract`."""
    shop = Shop(spark, location)
    store = store or scratch_folder(spark, "results")
    sample_requests = {
        "day": (Task.from_json(defaults.SALE_DAY_TASK), 100),
        "month": (Task.from_json(defaults.AGE_TASK), 1000),
    }
    return task_reports.store_samples(shop, sample_requests, store, seed)


def top_categories(
    spark: SparkSession,
    location: str,
    task_json: str = defaults.AGE_TASK,
    store: str | None = None,
    task_id: str | None = "task-1",
) -> DataFrame:
    """Write the top ten categories of a task's cohort to `top10_category`."""
    store = store or scratch_folder(spark, "results")
    return task_reports.store_top_categories(
        Shop(spark, location), task_json, store, task_id
    )


def top_category_sessions(
    spark: SparkSession, location: str, task_json: str = defaults.AGE_TASK
) -> DataFrame:
    """Return the top ten sessions by clicks for each of a cohort's top categories."""
    return categories.get_top_sessions_of_top_categories(
        *_load_inputs(spark, location, task_json)
    )


def category_full_counts(
    spark: SparkSession, location: str, task_json: str = defaults.AGE_TASK
) -> DataFrame:
    """Count a cohort's clicks, orders and payments per category."""
    return categories.sum_category_counts(
        cohorts.count_cohort_category_actions(*_load_inputs(spark, location, task_json))
    )


def sort_categories(
    spark: SparkSession, location: str, task_json: str = defaults.AGE_TASK
) -> DataFrame:
    """Rank every category that a cohort interacted with, without a top-N limit."""
    return categories.rank_categories(category_full_counts(spark, location, task_json))


def session_analysis_tasks(
    spark: SparkSession, location: str, store: str | None = None
) -> DataFrame:
    """Validate and run every requested task, storing its counters, sample and top categories."""
    shop = Shop(spark, location)
    store = store or scratch_folder(spark, "results")
    return task_reports.run_tasks(shop, shop.table("analysis_tasks"), store).drop(
        "reason"
    )


def task_top_categories(spark: SparkSession, location: str) -> DataFrame:
    """Find the top ten categories for every valid task, scanning the log once per batch."""
    shop = Shop(spark, location)

    def get_batch_top_categories(tasks: dict[str, Task]) -> DataFrame:
        _, cohort_sessions = task_reports.select_cohorts(
            shop, tasks, with_categories=True
        )
        return categories.get_top_categories_per_task(cohort_sessions)

    return union_all(map(get_batch_top_categories, _valid_task_batches(shop)))


def task_page_flows(spark: SparkSession, location: str) -> DataFrame:
    """Count how many sessions in each task's cohort reach each step of its target page flow."""
    shop = Shop(spark, location)

    def compute_batch_funnels(tasks: dict[str, Task]) -> DataFrame:
        tasks = {task_id: task for task_id, task in tasks.items() if task.page_flow}
        flows = {task_id: task.page_flow for task_id, task in tasks.items()}
        return pages.compute_flow_funnels(
            *task_reports.select_cohorts(shop, tasks), flows
        )

    return union_all(map(compute_batch_funnels, _valid_task_batches(shop)))
