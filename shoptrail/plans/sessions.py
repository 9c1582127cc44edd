"""Plans that analyze length, timing and page navigation across all sessions."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import keywords, pages, patterns, sessions
from shoptrail.plans import defaults
from shoptrail.shop import Shop
from shoptrail.tasks import Task


def session_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each session's user, timestamps, lengths, keywords and clicked categories."""
    return sessions.summarize_sessions(
        Shop(spark, location).actions(), *sessions.interest_aggregates()
    )


def session_keywords(spark: SparkSession, location: str) -> DataFrame:
    """List each session's distinct search keywords, one per row."""
    return sessions.count_session_values(
        Shop(spark, location).actions(), "search_keyword"
    )


def session_click_categories(spark: SparkSession, location: str) -> DataFrame:
    """List each session's distinct clicked categories, one per row."""
    return sessions.count_session_values(
        Shop(spark, location).actions(), "click_category_id"
    )


def session_profile_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Join each session to its user profile as of the session start, ignoring later loads."""
    shop = Shop(spark, location)
    session_starts = sessions.summarize_sessions(shop.actions()).select(
        "session_id", "user_id", "start_time"
    )
    return sessions.with_profiles_as_of(session_starts, shop.table("user_info")).select(
        *session_starts.columns, "loaded_at", "age", "professional", "city", "sex"
    )


def session_demographic_cube(spark: SparkSession, location: str) -> DataFrame:
    """Build a cube of session metrics by sex, profession and city for dashboards."""
    shop = Shop(spark, location)
    return sessions.build_demographic_cube(shop.actions(), shop.profiles())


def approx_session_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of session duration (seconds) and step count."""
    return sessions.compute_daily_quantiles(
        sessions.summarize_sessions(Shop(spark, location).actions())
    )


def concurrent_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Compute peak concurrent sessions per hour for capacity planning."""
    return sessions.compute_peak_concurrency(
        sessions.summarize_sessions(Shop(spark, location).actions())
    )


def inactivity_sessions(
    spark: SparkSession, location: str, pause_seconds: int = 1800
) -> DataFrame:
    """Sessionize actions by inactivity gap for comparison with the logged session IDs."""
    return sessions.sessionize_by_inactivity(
        Shop(spark, location).actions(), pause_seconds
    )


def daily_top_keywords(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten search keywords per day."""
    return keywords.get_daily_top_keywords(Shop(spark, location).actions())


def search_suggestions(spark: SparkSession, location: str) -> DataFrame:
    """Build autocomplete suggestions from the top five keywords for each prefix."""
    return keywords.build_search_suggestions(Shop(spark, location).actions())


def keyword_click_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Attribute clicks to the preceding search and summarize them by keyword and category."""
    return keywords.summarize_keyword_attribution(Shop(spark, location).actions())


def page_flow_conversion(
    spark: SparkSession, location: str, task_json: str = defaults.CHECKOUT_FLOW_TASK
) -> DataFrame:
    """Compute per-step conversion for a task's page flow, over all visitors in its date range."""
    task = Task.from_json(task_json)
    actions = Shop(spark, location).actions(task.start_date, task.end_date)
    return pages.compute_flow_conversion(actions, task.page_flow)


def page_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate page-to-page transitions, including exits."""
    return pages.compute_page_transitions(Shop(spark, location).actions())


def landing_page_report(spark: SparkSession, location: str) -> DataFrame:
    """Report bounced and paying sessions per landing page and day."""
    return pages.summarize_landing_pages(Shop(spark, location).actions())


def top_page_paths(spark: SparkSession, location: str) -> DataFrame:
    """Return the 100 most common paths of four consecutive pages."""
    return pages.get_top_paths(Shop(spark, location).actions())


def page_payment_probability(spark: SparkSession, location: str) -> DataFrame:
    """Compute the probability that a random walk from each page reaches payment before exiting."""
    return pages.compute_payment_probabilities(Shop(spark, location).actions())


def frequent_paths_to_payment(spark: SparkSession, location: str) -> DataFrame:
    """Mine the page sequences that precede payment in at least 20% of paying sessions."""
    return patterns.mine_frequent_paths_to_payment(Shop(spark, location).actions())
