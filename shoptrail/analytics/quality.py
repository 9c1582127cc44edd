"""Data quality checks for the logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from shoptrail.analytics.actions import (
    has_session_id,
    has_valid_id_lists,
    explode_interactions,
)
from shoptrail.analytics.ads import parse_click_messages
from shoptrail.functions.parsing import parse_date, parse_time
from shoptrail.operators.sequences import lower_median
from shoptrail.runtime import materialize


def compute_action_log_quality(raw_actions: DataFrame) -> DataFrame:
    """Count valid, malformed, anonymous, late and duplicate rows per log date.

    The checks are independent. Rows with a malformed date are reported under a null date.
    """
    distinct_rows = (
        raw_actions.groupBy(*raw_actions.columns)
        .agg(count("*").alias("copies"))
        .select(
            "copies",
            "user_id",
            parse_date("action_date").alias("action_date"),
            parse_time("action_time").alias("action_time"),
            has_session_id().alias("has_session"),
            has_valid_id_lists().alias("sound_lists"),
        )
    )
    has_date_and_time = "action_date IS NOT NULL AND action_time IS NOT NULL"
    checks = {
        "total_rows": "true",
        "valid_rows": f"{has_date_and_time} AND has_session AND sound_lists",
        "bad_time_rows": "action_time IS NULL",
        "no_session_rows": "NOT has_session",
        "bad_list_rows": "NOT sound_lists",
        "no_user_rows": "coalesce(user_id, -1) = -1",
        "late_rows": "action_date > to_date(action_time)",
    }
    return distinct_rows.groupBy("action_date").agg(
        *(
            expr(f"sum(if({condition}, copies, 0)) AS {name}")
            for name, condition in checks.items()
        ),
        expr("sum(copies - 1) AS repeated_rows"),
    )


def find_orphan_ids(
    actions: DataFrame, user_loads: DataFrame, product_loads: DataFrame
) -> DataFrame:
    """Return logged user and product ids missing from every load, which inner joins would drop."""
    # Count the user only on the click row, which `keep_all_actions` emits once for every action.
    user_id_expr = "if(kind IN ('order', 'pay'), NULL, user_id)"
    referenced_ids = (
        explode_interactions(actions, "product", keep_all_actions=True)
        .selectExpr(
            f"stack(2, 'user', {user_id_expr}, 'product', product_id) AS (kind, unknown_id)",
            "session_id",
            "action_time",
        )
        .filter("unknown_id IS NOT NULL")
        .groupBy("kind", "unknown_id")
        .agg(
            count("*").alias("mentions"),
            count_distinct("session_id").alias("sessions"),
            F.min("action_time").alias("first_seen"),
            F.max("action_time").alias("last_seen"),
        )
    )
    loaded_ids = user_loads.selectExpr("'user' AS kind", "user_id AS unknown_id").union(
        product_loads.selectExpr("'product'", "product_id")
    )
    return referenced_ids.join(
        loaded_ids.distinct(), ["kind", "unknown_id"], "left_anti"
    )


def compute_ad_delivery_health(
    messages: DataFrame, late_threshold_ms: int = 60_000
) -> DataFrame:
    """Count malformed, duplicate and late messages per arrival hour, with median and maximum lag.

    Every valid message is either its payload's first arrival or a duplicate, so duplicates are
    counted by subtraction, which avoids sorting the messages for each payload.
    """
    hour_column = "received_hour"
    parsed = parse_click_messages(messages).selectExpr(
        "payload",
        "is_valid",
        f"date_trunc('HOUR', received_at) AS {hour_column}",
        "unix_millis(received_at) - unix_millis(click_time) AS lag",
    )
    lag_counts = materialize(
        parsed.groupBy(hour_column, "lag").agg(count("*").alias("messages"))
    )
    totals = lag_counts.groupBy(hour_column).agg(
        expr("sum(messages) AS messages"),
        expr("sum(if(lag IS NULL, messages, 0)) AS invalid_messages"),
        expr(f"sum(if(lag > {late_threshold_ms:d}, messages, 0)) AS late_clicks"),
        expr("max(lag) AS max_lag_ms"),
    )
    first_arrivals = (
        parsed.filter("is_valid")
        .groupBy("payload")
        .agg(F.min(hour_column).alias(hour_column))
        .groupBy(hour_column)
        .agg(count("*").alias("first_arrivals"))
    )
    medians = lower_median(
        lag_counts.dropna(), [hour_column], "lag", "messages", "median_lag_ms"
    )
    return (
        totals.join(first_arrivals, hour_column, "left")
        .join(medians, hour_column, "left")
        .selectExpr(
            hour_column,
            "messages",
            "invalid_messages",
            "messages - invalid_messages - coalesce(first_arrivals, 0) AS resent_clicks",
            "late_clicks",
            "median_lag_ms",
            "max_lag_ms",
        )
    )
