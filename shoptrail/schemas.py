"""Declared schemas of the shop's input tables."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

RAW_ACTIONS_SCHEMA = (
    "action_date STRING, user_id BIGINT, session_id STRING, page_id BIGINT, action_time STRING, "
    "search_keyword STRING, click_category_id BIGINT, click_product_id BIGINT, "
    "order_category_ids STRING, order_product_ids STRING, "
    "pay_category_ids STRING, pay_product_ids STRING, city_id BIGINT"
)
TYPED_ACTIONS_SCHEMA = (
    "action_date DATE, user_id BIGINT, session_id STRING, page_id BIGINT, action_time TIMESTAMP, "
    "search_keyword STRING, click_category_id BIGINT, click_product_id BIGINT, "
    "order_category_ids ARRAY<BIGINT>, order_product_ids ARRAY<BIGINT>, "
    "pay_category_ids ARRAY<BIGINT>, pay_product_ids ARRAY<BIGINT>, city_id BIGINT"
)
USERS_SCHEMA = (
    "user_id BIGINT, username STRING, full_name STRING, age INT, professional STRING, "
    "city STRING, sex STRING, loaded_at TIMESTAMP"
)
PRODUCTS_SCHEMA = (
    "product_id BIGINT, product_name STRING, extend_info STRING, loaded_at TIMESTAMP"
)
AD_MESSAGES_SCHEMA = "message_id BIGINT, received_at TIMESTAMP, payload STRING"
AD_CLICKS_SCHEMA = (
    "click_time TIMESTAMP, province BIGINT, city BIGINT, user_id BIGINT, ad_id BIGINT"
)
CLICK_COUNTS_SCHEMA = (
    "click_date DATE, user_id BIGINT, ad_id BIGINT, click_count BIGINT"
)
BLACKLIST_SCHEMA = "userid BIGINT"

INPUT_TABLE_SCHEMAS = {
    "user_visit_action": RAW_ACTIONS_SCHEMA,
    "user_info": USERS_SCHEMA,
    "product_info": PRODUCTS_SCHEMA,
    "ad_click_log": AD_MESSAGES_SCHEMA,
    "ad_click_outbox": AD_CLICKS_SCHEMA,
    "ad_blacklist": BLACKLIST_SCHEMA,
    "ad_blacklist_requests": "userid BIGINT, requested_at TIMESTAMP",
    "packed_sessions": "line_id BIGINT, packed STRING",
    "analysis_tasks": "task_id STRING, task_param STRING",
}

# Types that can be cast losslessly to each declared type. TIMESTAMP_NTZ is interpreted as UTC.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "timestamp": ("timestamp_ntz",),
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def enforce_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the declared columns in order, raising if any is missing or incompatible."""
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    actual = dict(df.dtypes)
    errors = [
        f"{name} should be {dtype} but is {actual.get(name, 'missing')}"
        for name, dtype in expected.items()
        if actual.get(name) not in (dtype, *_COMPATIBLE_TYPES.get(dtype, ()))
    ]
    if errors:
        raise SchemaMismatch("; ".join(errors))
    if df.dtypes == list(expected.items()):
        return df
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) {name}" for name, dtype in expected.items())
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of numbers and strings from one literal, avoiding Python workers."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    values = from_json(lit(rows_json), f"ARRAY<STRUCT<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(values))
