"""User analytics: profile history, activity, retention and linked accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    lead,
    least,
    lit,
    product,
    row_number,
    struct,
    to_date,
)

from shoptrail.analytics.actions import IS_PAYMENT
from shoptrail.analytics.sessions import has_payment
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import rank_by_count
from shoptrail.runtime import materialize


def filter_signed_in(actions: DataFrame) -> DataFrame:
    """Return the actions with a non-null `user_id`."""
    return actions.filter("user_id IS NOT NULL")


def build_profile_history(user_loads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's age, profession, city and sex.

    Each load contains one version of a user, so after deduplication each window partition has
    one row per load.
    """
    attributes = ("age", "professional", "city", "sex")
    user_window = Window.partitionBy("user_id").orderBy("loaded_at")
    profile = struct(*attributes)
    return (
        user_loads.select("user_id", "loaded_at", *attributes)
        .distinct()
        .withColumn("unchanged", profile.eqNullSafe(lag(profile).over(user_window)))
        .filter("NOT unchanged")
        .select(
            "user_id",
            row_number().over(user_window).alias("version_no"),
            *attributes,
            col("loaded_at").alias("valid_from"),
            lead("loaded_at").over(user_window).alias("valid_to"),
        )
    )


def build_activity_profiles(actions: DataFrame) -> DataFrame:
    """Compute each user's activity totals, top category, and rank and decile by items paid for."""
    partial_aggregates = materialize(
        filter_signed_in(actions)
        .withColumn("day", to_date("action_time"))
        .groupBy("user_id", "session_id", "day", "click_category_id")
        .agg(
            count("*").alias("actions"),
            F.max("action_time").alias("last_seen"),
            expr("sum(coalesce(array_size(pay_product_ids), 0)) AS items_paid"),
        )
    )
    totals = partial_aggregates.groupBy("user_id").agg(
        count_distinct("session_id").alias("sessions"),
        count_distinct("day").alias("active_days"),
        F.max("last_seen").alias("last_seen"),
        F.sum("items_paid").alias("items_paid"),
    )
    top_categories = (
        partial_aggregates.filter("click_category_id IS NOT NULL")
        .groupBy("user_id", col("click_category_id").alias("category_id"))
        .agg(F.sum("actions").alias("clicks"))
        .groupBy("user_id")
        .agg(expr("min(struct(-clicks, category_id)).category_id AS top_category_id"))
    )
    ranked = rank_by_count(totals, "items_paid", "buyer_rank", "users")
    return ranked.join(top_categories, "user_id", "left").selectExpr(
        *totals.columns,
        "top_category_id",
        "buyer_rank",
        "int(1 + 10 * (buyer_rank - 1) DIV users) AS buyer_decile",
    )


def compute_weekly_retention(actions: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts by first active week. Weeks start on Monday."""
    user_weeks = (
        filter_signed_in(actions)
        .selectExpr("user_id", "trunc(to_date(action_time), 'WEEK') AS week")
        .distinct()
        .withColumn("first_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    # Every user is active in their first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("first_week"))
    return (
        user_weeks.groupBy(
            "first_week", expr("int(datediff(week, first_week) DIV 7) AS week_no")
        )
        .agg(count("*").alias("active_users"))
        .withColumn("retention", col("active_users") / cohort_size)
    )


def count_daily_active_users(actions: DataFrame) -> DataFrame:
    """Return exact daily counts of active, new, paying and rolling seven-day active users.

    Each active day is exploded into up to seven dates, stopping before the user's next active
    day. A user appears at most once per date, so the rolling metric needs no distinct count.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    user_days = (
        filter_signed_in(actions)
        .groupBy("user_id", to_date("action_time").alias("day"))
        .agg(has_payment())
        .withColumns(
            {
                "is_first": lag("day").over(user_window).isNull(),
                "covers": least(datediff(lead("day").over(user_window), "day"), lit(7)),
            }
        )
    )
    return (
        user_days.selectExpr("*", "explode(sequence(0, covers - 1)) AS later")
        .groupBy(expr("date_add(day, later) AS event_date"))
        .agg(
            expr("count_if(later = 0) AS active_users"),
            expr("count_if(later = 0 AND is_first) AS new_users"),
            expr("count_if(later = 0 AND paid) AS paying_users"),
            expr("count(*) AS active_users_7d"),
        )
        .filter("active_users > 0")
    )


def compute_repeat_purchase_curve(actions: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier repeat purchase rate by days since the first payment.

    A repeat purchase is a payment on a second date. Buyers without one are right-censored at
    the last action date in the dataset and count as at risk until then. The windows process one
    row per date or wait duration.
    """
    buyer_expr = f"if({IS_PAYMENT}, user_id, NULL) AS buyer"
    buyer_days = materialize(
        actions.selectExpr(buyer_expr, "to_date(action_time) AS day").distinct()
    )
    buyer_window = Window.partitionBy("buyer").orderBy("day")
    second_day = lead("day").over(buyer_window)
    last_day = buyer_days.agg(F.max("day")).scalar()
    counts_by_wait = (
        buyer_days.filter("buyer IS NOT NULL")
        .withColumns(
            {"second_day": second_day, "place": row_number().over(buyer_window)}
        )
        .filter("place = 1")
        .withColumn("wait_days", datediff(coalesce("second_day", last_day), "day"))
        .groupBy("wait_days")
        .agg(count("*").alias("buyers"), count("second_day").alias("returned_buyers"))
    )
    survival_probability = product(expr("1 - returned_buyers / at_risk"))
    return counts_by_wait.selectExpr(
        "wait_days",
        "sum(buyers) OVER (ORDER BY wait_days DESC) AS at_risk",
        "returned_buyers",
        "buyers - returned_buyers AS censored_buyers",
    ).withColumn(
        "repeat_rate", 1 - survival_probability.over(Window.orderBy("wait_days"))
    )


def find_linked_accounts(actions: DataFrame) -> DataFrame:
    """Assign each account to its connected component in the graph of shared sessions.

    Linking each account to the session's minimum `user_id` yields the same components as linking
    all pairs, with only one edge per account in the session.
    """
    logins = materialize(
        filter_signed_in(actions).select("session_id", "user_id").distinct()
    )
    shared_sessions = (
        logins.groupBy("session_id")
        .agg(F.min("user_id").alias("target"), count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    edges = lookup_join(logins, shared_sessions, "session_id").selectExpr(
        "user_id AS source", "target"
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    return (
        logins.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(component, user_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )
