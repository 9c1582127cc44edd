"""Clean the raw action log and explode its category and product ids."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, unix_millis

from shoptrail.functions.parsing import (
    is_id_list,
    parse_date,
    parse_id_list,
    parse_time,
    split_id_list,
)
from shoptrail.functions.times import hour_key, format_timestamp

ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)

# Sentinel that marks a missing value in each log column, in addition to null.
_NULL_SENTINELS = {
    "user_id": "-1",
    "session_id": "''",
    "page_id": "-1",
    "search_keyword": "''",
    "click_category_id": "-1",
    "click_product_id": "-1",
    "city_id": "-1",
}

# Predicates that classify a parsed action. An action can match several types or none.
IS_SEARCH = "search_keyword IS NOT NULL"
IS_CLICK = "click_category_id IS NOT NULL"
IS_ORDER = "order_category_ids IS NOT NULL"
IS_PAYMENT = "pay_category_ids IS NOT NULL"
ACTION_TYPE_CONDITIONS = {
    "search": IS_SEARCH,
    "click": IS_CLICK,
    "order": IS_ORDER,
    "pay": IS_PAYMENT,
}


def _sentinels_to_null() -> dict[str, Column]:
    return {
        name: expr(f"nullif({name}, {sentinel})")
        for name, sentinel in _NULL_SENTINELS.items()
    }


def has_session_id() -> Column:
    """Check that a raw row has a non-empty session id."""
    return expr("session_id IS NOT NULL AND session_id != ''")


def has_valid_id_lists() -> Column:
    """Check that all four id lists of a raw row are well formed."""
    return reduce(and_, map(is_id_list, ID_LIST_COLUMNS))


def is_valid() -> Column:
    """Check that a raw row has a session id and a valid date, time and id lists. Never null."""
    has_valid_datetime = (
        parse_date("action_date").isNotNull() & parse_time("action_time").isNotNull()
    )
    return has_session_id() & has_valid_datetime & has_valid_id_lists()


def normalize_actions(raw_actions: DataFrame) -> DataFrame:
    """Parse all raw rows and add `is_valid`. Only missing and malformed values become null."""
    return raw_actions.withColumns(
        {
            **_sentinels_to_null(),
            **{name: parse_id_list(name) for name in ID_LIST_COLUMNS},
            "action_date": parse_date("action_date"),
            "action_time": parse_time("action_time"),
            "is_valid": is_valid(),
        }
    )


def get_valid_actions(raw_actions: DataFrame) -> DataFrame:
    """Return the valid rows, cast to their target types."""
    return cast_actions(raw_actions.filter(is_valid()))


def cast_actions(valid_actions: DataFrame) -> DataFrame:
    """Cast raw rows that passed `is_valid` to their target types, without revalidating them."""
    return valid_actions.withColumns(
        {
            **_sentinels_to_null(),
            **{name: split_id_list(name) for name in ID_LIST_COLUMNS},
            "action_date": expr("try_cast(action_date AS DATE)"),
            "action_time": expr("try_cast(action_time AS TIMESTAMP)"),
        }
    )


def get_rejected_actions(raw_actions: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unchanged."""
    return raw_actions.filter(~is_valid())


def explode_action_types(
    actions: DataFrame, kinds: Sequence[str] = tuple(ACTION_TYPE_CONDITIONS)
) -> DataFrame:
    """Return one row per action and matching type in `kinds`, with the type in `kind`."""
    kind_exprs = ", ".join(
        f"CASE WHEN {ACTION_TYPE_CONDITIONS[kind]} THEN '{kind}' END" for kind in kinds
    )
    return actions.selectExpr("*", f"explode(array({kind_exprs})) AS kind").filter(
        "kind IS NOT NULL"
    )


def explode_interactions(
    actions: DataFrame, entity: str, keep_all_actions: bool = False
) -> DataFrame:
    """Explode each action into one row per `category` or `product` clicked, ordered or paid for.

    Adds `<entity>_id` and `kind` (`click`, `order` or `pay`); duplicate ids in a list each produce
    a row. With `keep_all_actions`, an action without a click also produces one row in which both
    are null, so that session-level aggregates can be computed in the same pass.
    """
    id_col = f"{entity}_id"
    order_ids, pay_ids = (
        f"coalesce({kind}_{id_col}s, array())" for kind in ("order", "pay")
    )
    exploded = actions.selectExpr(
        "*",
        f"size({order_ids}) AS _orders",
        f"concat(array(click_{id_col}), {order_ids}, {pay_ids}) AS _ids",
    ).selectExpr("*", f"posexplode(_ids) AS (_place, {id_col})")
    if not keep_all_actions:
        exploded = exploded.filter(f"{id_col} IS NOT NULL")
    kind_expr = (
        f"CASE WHEN {id_col} IS NULL THEN NULL WHEN _place = 0 THEN 'click' "
        "WHEN _place <= _orders THEN 'order' ELSE 'pay' END AS kind"
    )
    return exploded.selectExpr(*actions.columns, id_col, kind_expr)


def interaction_count_aggregates() -> list[Column]:
    """Return `click_count`, `order_count` and `pay_count` aggregates for `explode_interactions`."""
    return [
        expr(f"count_if(kind = '{k}') AS {k}_count") for k in ("click", "order", "pay")
    ]


def union_event_logs(actions: DataFrame, ad_clicks: DataFrame) -> DataFrame:
    """Union both logs, with each timestamp as epoch milliseconds, a string and an hour key."""
    events = actions.selectExpr(
        "'action' AS log_name", "user_id", "action_time AS time"
    ).union(ad_clicks.selectExpr("'ad'", "user_id", "click_time"))
    return events.select(
        "log_name",
        "user_id",
        unix_millis("time").alias("epoch_ms"),
        format_timestamp("time").alias("time_text"),
        hour_key("time").alias("date_hour"),
    )
