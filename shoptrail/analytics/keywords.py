"""Search keyword rankings, autocomplete suggestions and search-to-click attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, unix_seconds

from shoptrail.analytics.actions import IS_CLICK, IS_SEARCH
from shoptrail.functions.times import HOUR_SECONDS
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.operators.sequences import forward_fill
from shoptrail.runtime import materialize

_NORMALIZED_KEYWORD_EXPR = "lower(trim(search_keyword)) AS keyword"


def get_daily_top_keywords(actions: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top `k` keywords by session count, after trimming and lowercasing."""
    counts = (
        actions.selectExpr(
            "to_date(action_time) AS event_date", _NORMALIZED_KEYWORD_EXPR, "session_id"
        )
        .filter("keyword != ''")
        .groupBy("event_date", "keyword")
        .agg(
            count_distinct("session_id").alias("sessions"), count("*").alias("searches")
        )
    )
    order_by = [desc("sessions"), desc("searches"), "keyword"]
    return top_k_per_group(counts, ["event_date"], order_by, k).select(
        "event_date", "rank_no", "keyword", "sessions", "searches"
    )


def build_search_suggestions(
    actions: DataFrame, k: int = 5, min_sessions: int = 3
) -> DataFrame:
    """Return the top `k` keywords by session count for each keyword prefix.

    Keywords are trimmed and lowercased, and must appear in at least `min_sessions` sessions.
    Single-letter prefixes are heavily skewed, but each group is limited to `k` before the shuffle.
    """
    frequent_keywords = (
        actions.selectExpr(_NORMALIZED_KEYWORD_EXPR, "session_id")
        .filter("keyword != ''")
        .groupBy("keyword")
        .agg(count_distinct("session_id").alias("sessions"))
        .filter(col("sessions") >= min_sessions)
    )
    prefix_lengths = frequent_keywords.selectExpr(
        "*", "explode(sequence(1, length(keyword))) AS typed"
    )
    prefixes = prefix_lengths.selectExpr(
        "left(keyword, typed) AS typed_text", "keyword", "sessions"
    )
    ranked = top_k_per_group(prefixes, ["typed_text"], [desc("sessions"), "keyword"], k)
    return ranked.select("typed_text", "rank_no", "keyword", "sessions")


def attribute_clicks_to_searches(actions: DataFrame) -> DataFrame:
    """Attribute each click to its session's latest search keyword at or before the click.

    Returns one row per session, timestamp and category, with a `clicks` count. Ties within a second
    are broken by the lexicographically greatest keyword. Clicks with no prior search are dropped.
    """
    events = materialize(
        actions.filter(f"{IS_SEARCH} OR {IS_CLICK}")
        .groupBy(
            "session_id", "action_time", col("click_category_id").alias("category_id")
        )
        .agg(count("*").alias("clicks"), F.max("search_keyword").alias("searched"))
    )
    epoch_seconds = unix_seconds("action_time")
    return (
        forward_fill(
            events,
            ["session_id"],
            epoch_seconds,
            HOUR_SECONDS,
            "searched",
            "search_keyword",
        )
        .filter("category_id IS NOT NULL AND search_keyword IS NOT NULL")
        .drop("searched")
    )


def summarize_keyword_attribution(actions: DataFrame) -> DataFrame:
    """Count attributed clicks and distinct sessions per keyword and category."""
    return (
        attribute_clicks_to_searches(actions)
        .groupBy("search_keyword", "category_id")
        .agg(
            F.sum("clicks").alias("click_count"),
            count_distinct("session_id").alias("sessions"),
        )
    )
