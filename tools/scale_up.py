"""Write a larger or skewed copy of a data folder.

    python -m tools.scale_up SOURCE TARGET COPIES [SKEW]

Each copy gets distinct user, session and product IDs. SKEW selects the values that a third of
the rows will share:
- `keys`: one user, session, city and ad;
- `account`: one user across many sessions, one ad across many users, and one home city;
- `second`: one timestamp;
- `items`: one product, category and keyword, and one ad at a single timestamp;
- `copies`: identical content (duplicate records).
"""

import sys
from pathlib import Path

import duckdb

ID_OFFSET_SQL = "copy * 1000000000000"


def offset_id_sql(column: str) -> str:
    return f"if({column} < 0, {column}, {column} + {ID_OFFSET_SQL}) AS {column}"


def offset_id_list_sql(column: str) -> str:
    id_sql = f"coalesce((try_cast(i AS BIGINT) + {ID_OFFSET_SQL})::VARCHAR, i)"
    id_list_sql = f"list_transform(split({column}, ','), lambda i: {id_sql})"
    return f"array_to_string({id_list_sql}, ',') AS {column}"


def replace_payload_fields_sql(replacements: dict[int, str]) -> str:
    when_clauses = " ".join(
        f"WHEN {position} THEN {value}" for position, value in replacements.items()
    )
    fields_sql = f"list_transform(split(payload, ' '), lambda f, n: CASE n {when_clauses} ELSE f END)"
    return f"array_to_string({fields_sql}, ' ')"


COPY_EXPRESSIONS = {
    "user_visit_action": [
        offset_id_sql("user_id"),
        offset_id_sql("click_product_id"),
        offset_id_list_sql("order_product_ids"),
        offset_id_list_sql("pay_product_ids"),
        "if(session_id = '', '', md5(session_id || copy)) AS session_id",
    ],
    "user_info": [offset_id_sql("user_id")],
    "product_info": [offset_id_sql("product_id")],
    "ad_click_log": [
        offset_id_sql("message_id"),
        replace_payload_fields_sql(
            {4: f"coalesce((try_cast(f AS BIGINT) + {ID_OFFSET_SQL})::VARCHAR, f)"}
        )
        + " AS payload",
    ],
    "ad_click_outbox": [offset_id_sql("user_id")],
    "ad_blacklist": [offset_id_sql("userid")],
    "ad_blacklist_requests": [offset_id_sql("userid")],
    "packed_sessions": [offset_id_sql("line_id")],
}

HOT_USER_SQL = "(SELECT min(user_id) FROM user_info WHERE age = 30)"
SKEW_PROFILES = {
    "keys": {
        "user_visit_action": {
            "user_id": HOT_USER_SQL,
            "session_id": "md5('hot')",
            "city_id": "1",
        },
        "ad_click_log": {"payload": replace_payload_fields_sql({4: "'7'", 5: "'1'"})},
    },
    "account": {
        "user_visit_action": {"user_id": HOT_USER_SQL, "session_id": "md5(session_id)"},
        "ad_click_log": {"payload": replace_payload_fields_sql({5: "'1'"})},
        "user_info": {
            "city": "'Yugiwick'",
            "loaded_at": "loaded_at + INTERVAL 1 SECOND",
        },
    },
    "second": {
        "user_visit_action": {
            "action_date": "'2025-03-12'",
            "action_time": "'2025-03-12 12:0:0'",
        },
        "ad_click_log": {"received_at": "TIMESTAMPTZ '2025-03-12 12:00:00+00'"},
    },
    "items": {
        "user_visit_action": {
            "click_product_id": "7",
            "click_category_id": "0",
            "search_keyword": "'lamp'",
            "order_product_ids": "order_product_ids || ',7'",
        },
        "ad_click_log": {
            "payload": replace_payload_fields_sql({1: "'1741780800123'", 5: "'1'"})
        },
    },
    "copies": {
        "user_visit_action": {
            "action_date": "'2025-03-12'",
            "user_id": HOT_USER_SQL,
            "session_id": "md5('hot')",
            "page_id": "3",
            "action_time": "'2025-03-12 12:0:0'",
            "search_keyword": "'lamp'",
            "click_category_id": "0",
            "click_product_id": "7",
            "order_category_ids": "'0,1'",
            "order_product_ids": "'7,8'",
            "pay_category_ids": "'0'",
            "pay_product_ids": "'7'",
            "city_id": "1",
        },
        "ad_click_log": {"payload": "'1741780800123 1 1 7 1'"},
    },
}


def main(source: str, target: str, num_copies: str, skew_profile: str = "") -> None:
    Path(target).mkdir(parents=True)
    connection = duckdb.connect()
    connection.read_parquet(f"{source}/user_info.parquet").create_view("user_info")
    for table in [*COPY_EXPRESSIONS, "analysis_tasks"]:
        query = f"SELECT * FROM '{source}/{table}.parquet'"
        if table in COPY_EXPRESSIONS:
            skew_exprs = [
                f"if(hash(copy, place) % 3 = 0, {value}, {column}) AS {column}"
                for column, value in SKEW_PROFILES.get(skew_profile, {})
                .get(table, {})
                .items()
            ]
            query = f"""
                SELECT * EXCLUDE (copy, place) {f"REPLACE ({', '.join(skew_exprs)})" if skew_exprs else ""}
                FROM (
                    SELECT * REPLACE ({", ".join(COPY_EXPRESSIONS[table])})
                    FROM (SELECT *, row_number() OVER () AS place FROM ({query})),
                        range({int(num_copies)}) AS copies(copy)
                )
                ORDER BY copy, place"""
        connection.execute(f"COPY ({query}) TO '{target}/{table}.parquet'")


if __name__ == "__main__":
    main(*sys.argv[1:])
