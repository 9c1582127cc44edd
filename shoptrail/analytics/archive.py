"""Text exports and imports: packed session lines and member listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, expr, format_string, isnull

from shoptrail.analytics.sessions import (
    interest_aggregates,
    summarize_sessions,
    with_profiles,
)
from shoptrail.functions import packed
from shoptrail.functions.parsing import (
    join_with_commas,
    parse_id_list,
    parse_number,
    parse_time,
)
from shoptrail.functions.times import format_timestamp
from shoptrail.operators.sequences import SLICE_COLUMN, with_range_slices

# Maps each key of a packed session line to its column, in serialization order.
SESSION_KEYS = {
    "sessionid": "session_id",
    "searchwords": "search_keywords",
    "clickCategoryIds": "click_category_ids",
    "visitLength": "visit_length",
    "stepLength": "step_length",
    "startTime": "start_time",
    "age": "age",
    "professional": "professional",
    "sex": "sex",
    "city": "city",
}

# Maps each key of a packed category count line to its column, in serialization order.
CATEGORY_KEYS = {
    "categoryid": "category_id",
    "clickCount": "click_count",
    "orderCount": "order_count",
    "payCount": "pay_count",
}

# Format and separator for the entries of a member listing.
MEMBER_FORMAT = "addr: %s name: %s age: %s"
MEMBER_SEPARATOR = "; "


def decode_sessions(lines: DataFrame) -> DataFrame:
    """Replace the `packed` column with its ten parsed fields, nulling malformed ones individually."""
    passthrough_cols = [name for name in lines.columns if name != "packed"]
    raw_fields = lines.withColumn("_pieces", packed.split_fields("packed")).select(
        *passthrough_cols,
        *(
            packed.get_field_value("_pieces", key).alias(name)
            for key, name in SESSION_KEYS.items()
        ),
    )
    return raw_fields.withColumns(
        {
            "click_category_ids": join_with_commas(parse_id_list("click_category_ids")),
            "visit_length": parse_number("visit_length"),
            "step_length": parse_number("step_length"),
            "start_time": parse_time("start_time"),
            "age": parse_number("age", "INT"),
        }
    )


def encode_sessions(actions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Serialize each session whose user has a profile to a packed line.

    The format has no escaping, so a session with `|` or a line break in a value is rejected.
    """
    sessions = with_profiles(
        summarize_sessions(actions, *interest_aggregates()), profiles
    )
    line = packed.pack_fields({key: col(name) for key, name in SESSION_KEYS.items()})
    return (
        sessions.withColumn("start_time", format_timestamp("start_time"))
        .select("session_id", line.alias("packed"))
        .withColumn("is_rejected", isnull("packed"))
    )


def encode_category_counts(counts: DataFrame) -> DataFrame:
    """Serialize each category's click, order and payment counts to a packed line."""
    line = packed.pack_fields({key: col(name) for key, name in CATEGORY_KEYS.items()})
    return counts.select("category_id", line.alias("packed"))


def rewrite_field(
    lines: DataFrame, key: str, value: str, delimiter: str = packed.DELIMITER
) -> DataFrame:
    """Update one field in the `packed` column, preserving the rest, and add `is_changed`."""
    rewritten = packed.replace_field_value("packed", key, value, delimiter)
    return lines.withColumns(
        {"packed": rewritten, "is_changed": ~rewritten.eqNullSafe(col("packed"))}
    )


def paginate_city_members(profiles: DataFrame) -> DataFrame:
    """Return each city's sorted member listing, split into pages ordered by `page`.

    Pages are range-partitioned evenly across all users, so a skewed city is sorted and concatenated
    by many tasks. Use this when a city's full listing would be too large for a single value.
    """
    member_counts = (
        profiles.select(
            "city",
            format_string(MEMBER_FORMAT, "city", "full_name", "age").alias("member"),
        )
        .groupBy("city", "member")
        .agg(count("*").alias("copies"))
    )
    members_expr = (
        "flatten(sort_array(collect_list(array_repeat(member, int(copies)))))"
    )
    return (
        with_range_slices(member_counts, ["city", "member"])
        .groupBy("city", col(SLICE_COLUMN).alias("page"))
        .agg(
            F.sum("copies").alias("member_count"),
            array_join(expr(members_expr), MEMBER_SEPARATOR).alias("members"),
        )
    )


def list_members_by_city(profiles: DataFrame) -> DataFrame:
    """Return each city's full member listing in one row by concatenating its pages in order."""
    pages = expr("sort_array(collect_list(struct(page, members))).members")
    return (
        paginate_city_members(profiles)
        .groupBy("city")
        .agg(
            F.sum("member_count").alias("member_count"),
            array_join(pages, MEMBER_SEPARATOR).alias("members"),
        )
    )
