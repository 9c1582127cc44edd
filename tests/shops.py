"""Small synthetic shop datasets for tests, including intentionally malformed rows."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoptrail.schemas import INPUT_TABLE_SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

START = datetime(2025, 3, 3, tzinfo=UTC)
MAX_BIGINT = 2**63 - 1
USER_IDS = [0, -2, MAX_BIGINT, *range(5_000_000_000, 5_000_000_057)]
PRODUCT_IDS = [0, MAX_BIGINT, *range(7_000_000_000, 7_000_000_058)]
CATEGORY_IDS = [0, 37, 74, 2, 10, 9, 100, 101, 102, 103, 104, MAX_BIGINT]
KEYWORDS = [
    *(
        "lamp",
        "Lamp",
        " lamp ",
        "small lamp",
        "台灯",
        "kettle",
        "café table",
        "café table",
    ),
    *(
        "a,b",
        "a|b",
        "a=b",
        "two\nlines",
        "\tlamp",
        "  ",
        "ΟΔΟΣ",
        "İ",
        "～",
        "\U0001f600",
        "it's",
    ),
]
BAD_DATES = [
    None,
    "",
    "2025-3-04",
    "2025-02-30",
    "2025-03-04 ",
    "2025-03-04\n",
    "0000-01-01",
]
BAD_TIMES = [
    *(
        None,
        "",
        "2025-03-04",
        "2025-03-04T1:2:3",
        "2025-03-04 24:0:0",
        "2025-03-04 1:2:60",
    ),
    *(
        "2025-03-04 1:2:3.5",
        "2025-03-04 1:2:3\n",
        "2025-2-30 1:2:3",
        "２０２５-03-04 1:2:3",
    ),
]
BAD_ID_LISTS = [
    "1,x",
    "1, 2",
    "-1",
    "+1",
    "1;2",
    "1\n",
    "１",
    str(MAX_BIGINT + 1),
    "1," + "9" * 30,
]


def write_shop_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(exist_ok=True)
    for name, ddl in INPUT_TABLE_SCHEMAS.items():
        columns = [column.split() for column in ddl.split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_action(session_id: str | None, time: str, **columns) -> dict:
    """Build a raw action row. The date defaults to 2025-03-05 if `time` does not include one."""
    time = time if " " in time else f"2025-03-05 {time}"
    return {
        "action_date": time[:10],
        "session_id": session_id,
        "action_time": time,
        **columns,
    }


def make_user(user_id: int, day: int = 0, **columns) -> dict:
    """Build a user record with `loaded_at` set to `day` days after `START`."""
    return {"user_id": user_id, "loaded_at": START + timedelta(days=day), **columns}


def make_ad_click_payload(
    time: datetime, user_id: int, ad_id: int = 1, location_id: int = 1
) -> str:
    """Build a space-delimited ad click payload, using `location_id` for province and city."""
    epoch_ms = (time - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)
    return f"{epoch_ms} {location_id} {location_id} {user_id} {ad_id}"


def write_edge_case_shop_tables(output_dir: Path, seed: int = 1) -> str:
    """Write tables with many ties, boundary times, extreme IDs, hot keys and malformed values."""
    rng = random.Random(seed)
    return write_shop_tables(
        output_dir,
        user_visit_action=_add_duplicates(rng, _generate_actions(rng)),
        user_info=_add_duplicates(rng, _generate_users(rng)),
        product_info=_add_duplicates(rng, _generate_products(rng)),
        ad_click_log=_generate_messages(rng),
        ad_click_outbox=_add_duplicates(rng, _generate_outbox_rows(rng)),
        ad_blacklist=[
            {"userid": user_id}
            for user_id in (USER_IDS[3], USER_IDS[3], USER_IDS[20], None, 77)
        ],
        ad_blacklist_requests=[
            {
                "userid": rng.choice([None, *USER_IDS[:12]]),
                "requested_at": START + timedelta(days=day),
            }
            for day in (0, 6, 7, 7, 13, 14, 20, 21, 22, 40)
        ],
        packed_sessions=_generate_packed_lines(rng),
        analysis_tasks=_tasks(),
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 6)
    rng.shuffle(rows)
    return rows


def _random_boundary_time(rng: random.Random) -> datetime:
    """Return a timestamp on or near a half-hour boundary, often also a day or week boundary."""
    day = rng.choice([-70, 0, 1, 2, 7, 8, 9, 9, 10, 14, 20, 21, 22, 26, 27, 28])
    boundary_seconds = rng.choice([0, 0, 1800, 3600, 43200])
    return START + timedelta(day, boundary_seconds + rng.choice([-2, -1, 0, 1]))


def _random_id_list(rng: random.Random, ids: list[int]) -> str:
    items = [
        rng.choice(["", "", "0" * 20]) + str(i)
        for i in rng.choices(ids, k=rng.randint(0, 6))
    ]
    return rng.choice(["{}", "{}", ",{},"]).format(rng.choice([",", ",,"]).join(items))


def _generate_action(
    rng: random.Random, session_id: str, user_id: int | None, time: datetime
) -> dict:
    def value_or_missing(probability: float, value, *sentinels):
        return value if rng.random() < probability else rng.choice([None, *sentinels])

    padded_time = f"{time:%Y-%m-%d %H:%M:%S}"
    product_ids = (
        PRODUCT_IDS
        if session_id == "robot"
        else PRODUCT_IDS[(user_id or 0) % 5 * 4 :][:10]
    )
    row = {
        "action_date": f"{time + timedelta(rng.choice([0] * 12 + [-1, 1, 9])):%Y-%m-%d}",
        "user_id": value_or_missing(
            0.9, rng.choice(USER_IDS) if rng.random() < 0.01 else user_id, -1
        ),
        "session_id": session_id,
        "page_id": value_or_missing(
            0.93, rng.choice([0, 1, 1, 3, 3, 4, 5, 10, -2]), -1
        ),
        "action_time": rng.choice(
            [padded_time, "{}-{}-{} {}:{}:{}".format(*time.timetuple())]
        ),
        "search_keyword": value_or_missing(
            0.25, rng.choice(KEYWORDS[:1] * 5 + KEYWORDS), ""
        ),
        "click_category_id": value_or_missing(0.5, rng.choice([-2, *CATEGORY_IDS]), -1),
        "click_product_id": value_or_missing(0.5, rng.choice(product_ids), -1),
        "order_category_ids": value_or_missing(
            0.12, _random_id_list(rng, CATEGORY_IDS), ""
        ),
        "order_product_ids": value_or_missing(
            0.12, _random_id_list(rng, product_ids), ","
        ),
        "pay_category_ids": value_or_missing(
            0.08, _random_id_list(rng, [900, *CATEGORY_IDS])
        ),
        "pay_product_ids": value_or_missing(0.1, _random_id_list(rng, product_ids)),
        "city_id": value_or_missing(0.9, rng.randrange(4), -1),
    }
    if rng.random() < 0.05:
        invalid_values = {
            "action_date": BAD_DATES,
            "action_time": BAD_TIMES,
            "session_id": [None, ""],
        }
        column = rng.choice(
            [
                *invalid_values,
                *invalid_values,
                *(name for name in row if name.endswith("_ids")),
            ]
        )
        row[column] = rng.choice(invalid_values.get(column, BAD_ID_LISTS))
    return row


def _generate_actions(rng: random.Random) -> list[dict]:
    rows = []
    for session_index in range(350):
        user_id = rng.choice([None, *USER_IDS])
        time = _random_boundary_time(rng)
        gap_seconds = rng.choice(
            [[0, 1], [0, 1, 3, 10, 30, 60], [0, 1, 1799, 1800, 1801, 86400]]
        )
        for _ in range(rng.choice([1, 1, 2, 3, 4, 6, 7, 9, 10, 30])):
            rows.append(_generate_action(rng, f"s{session_index}", user_id, time))
            time += timedelta(seconds=rng.choice(gap_seconds))
    for _ in range(len(rows) // 2):
        time = _random_boundary_time(rng) + timedelta(
            seconds=rng.choice([0, rng.randrange(20_000)])
        )
        rows.append(_generate_action(rng, "robot", USER_IDS[5], time))
    for row in rng.sample(rows, 5):
        row["order_product_ids"] = ",".join(map(str, rng.sample(PRODUCT_IDS, 45)))
    return rows


def _generate_users(rng: random.Random) -> list[dict]:
    return [
        make_user(
            user_id,
            day,
            username=f"user{day}",
            full_name=rng.choice([None, "", "Ash", "Ash", "～", "\U0001f600", "100%s"]),
            age=rng.choice([None, -1, 0, 19, 20, 20, 30, 30, 30, 50, 50, 51, 125]),
            professional=rng.choice(
                [None, "", "Clerk", "a,b", "a|b", *["clerk", "student"] * 5]
            ),
            city=rng.choice(
                [None, "", "null", "Yugiwick ", *["Yugiwick", "Sneflibrück"] * 5]
            ),
            sex=rng.choice([None, "", "Male", "female", "female", *["male"] * 6]),
        )
        for user_id in USER_IDS[:-5]
        for day in rng.sample([-1, 0, 7, 9, 14, 17, 26], rng.randint(1, 4))
    ] + [
        make_user(1, day, age=age) for day, age in enumerate([None, None, 30, 30, None])
    ]


def _generate_products(rng: random.Random) -> list[dict]:
    status_values = [
        "0",
        "1",
        "-7",
        "1.0",
        "1e0",
        '"1"',
        "null",
        "true",
        "[1]",
        "01",
        str(2**31),
    ]
    payloads = [f'{{"product_status": {value}}}' for value in status_values]
    payloads += [
        f'{{"product_status": 1{suffix}'
        for suffix in ("", ",}", "} x", "}}", "}]", ', "a": NaN}')
    ]
    payloads += [None, "", "{}", "{'product_status': 1}", '{"Product_status": 1}']
    payloads += [
        '{"a": {"product_status": 1}}',
        '[{"product_status": 1}]',
        '{"product_status"\n:5} ',
    ]
    return [
        {
            "product_id": product_id,
            "product_name": rng.choice([None, f"item {day}"]),
            "extend_info": payloads[(index + day) % len(payloads)],
            "loaded_at": START + timedelta(days=day),
        }
        for index, product_id in enumerate([1, 2, *PRODUCT_IDS[3:]])
        for day in (0, 14)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    clicks = []
    for _ in range(900):
        time = _random_boundary_time(rng) + timedelta(
            milliseconds=rng.choice([-1, 0, 0, 1, 999])
        )
        clicks.append((time, rng.choice(USER_IDS), rng.randrange(8)))
    for user_id in USER_IDS[2:9]:
        interval = timedelta(milliseconds=rng.choice([0, 1, 5000, 6000, 6666, 6667]))
        start = _random_boundary_time(rng) - 5 * interval
        clicks += [
            (start + n * interval, user_id, 1) for n in range(rng.choice([35, 36, 80]))
        ]
    for user_pair in zip(
        USER_IDS[20:30] + USER_IDS[40:43], USER_IDS[21:31] + USER_IDS[41:44]
    ):
        for ad_id in range(3):
            time = START + timedelta(seconds=rng.randrange(2_000_000))
            clicks += [(time, user_id, ad_id) for user_id in user_pair]
    clicks += [(START + timedelta(days=4), user_id, 1) for user_id in USER_IDS]
    clicks += rng.choices(clicks, k=150)

    malformed_templates = [
        None,
        "",
        "{} ",
        " {}",
        "{} 1",
        "{}\n",
        "1{}",
        "{}" + "9" * 19,
        "1 2 3 4 5",
        "{}４",
    ]
    rows = []
    for message_id, (time, user_id, ad_id) in zip(
        rng.sample(range(10**6), len(clicks)), clicks
    ):
        payload = make_ad_click_payload(time, user_id, ad_id, user_id % 2)
        if rng.random() < 0.03:
            template = rng.choice(malformed_templates)
            payload = template and template.format(payload)
        elif rng.random() < 0.05:
            payload = payload.replace(" ", " " + "0" * 20)
        lag = rng.choice(
            [-5, 0, 0, 0.0005, 60, 60.0009, 60.001, 4200, 4200.000001, 900_000]
        )
        rows.append(
            {
                "message_id": message_id,
                "received_at": time + timedelta(0, lag),
                "payload": payload,
            }
        )
    return rows


def _generate_outbox_rows(rng: random.Random) -> list[dict]:
    boundaries = [
        datetime.fromtimestamp(seconds, UTC) for seconds in (0, 10**9, 10**10)
    ]
    times = [
        boundary + timedelta(microseconds=n)
        for boundary in [START, *boundaries]
        for n in (-1, 0, 1999)
    ]
    ids = [None, -1, *[0, 3, MAX_BIGINT] * 6]
    return [
        {"click_time": rng.choice([None, *times])}
        | {name: rng.choice(ids) for name in ("province", "city", "user_id", "ad_id")}
        for _ in range(150)
    ]


def _generate_packed_lines(rng: random.Random) -> list[dict]:
    numbers = [
        "0",
        "1",
        "020",
        "30",
        "31",
        "50",
        "61",
        "1801",
        "-3",
        " 4",
        str(2**31),
        "9" * 20,
    ]
    values_by_key = {
        "clickCategoryIds": ["1,01,2", ",", ",7,", *BAD_ID_LISTS],
        "startTime": ["2025-3-4 7:5:9", *filter(None, BAD_TIMES)],
        **dict.fromkeys(["visitLength", "stepLength", "age"], numbers),
        **dict.fromkeys(
            [
                "sessionid",
                "searchwords",
                "professional",
                "sex",
                "city",
                "City",
                "homecity",
            ],
            ["x", "x=y", "=", "null", "withheld", "two\nlines", "$1\\"],
        ),
    }

    def random_field() -> str:
        key = rng.choice(list(values_by_key))
        return rng.choice(
            ["", key, f"{key}=", *[f"{key}={rng.choice(values_by_key[key])}"] * 6]
        )

    lines = [None, "", "|", "city", "city\n", "city=withheld|city=x"]
    lines += [
        "|".join(random_field() for _ in range(rng.randrange(25))) for _ in range(400)
    ]
    return [{"line_id": line_id, "packed": line} for line_id, line in enumerate(lines)]


def _tasks() -> list[dict]:
    overrides = [
        {},
        {},
        {"startAge": "20", "endAge": 50, "targetPageFlow": "0,1,,3,3,4"},
        {
            "startAge": 30,
            "endAge": None,
            "sex": "male",
            "targetPageFlow": [1, "1", 1, 77, 0],
        },
        {
            "startAge": 0,
            "endAge": MAX_BIGINT,
            "startDate": "2025-03-12",
            "endDate": "2025-03-12",
        },
        {
            "professionals": ["a,b", "clerk"],
            "cities": "Yugiwick ,Sneflibrück,",
            "sex": [],
        },
        {"keywords": ["a,b", "it's", "two\nlines", "\\"], "endDate": "2025-03-17"},
        {
            "keywords": "lamp,台灯",
            "categoryIds": [0, str(MAX_BIGINT)],
            "targetPageFlow": "3",
        },
        {"keywords": ",", "categoryIds": [""], "other": 1.5, "startDate": "0001-01-01"},
        {"keywords": "amp", "targetPageFlow": "0,1"},
        {"startDate": "2025-03-30", "endDate": "2025-03-01", "targetPageFlow": "0,1"},
        *({"endDate": value} for value in BAD_DATES if value != "0000-01-01"),
        *({"startAge": value} for value in ("x", -1, 1.5, True, " 1", MAX_BIGINT + 1)),
        *({"categoryIds": value} for value in ("1,x", [[1]], {"a": 1})),
        {"sex": 1},
        {"cities": [1]},
    ]
    base_params = {"startDate": "2025-03-04", "endDate": "2025-03-29"}
    payloads = [json.dumps(base_params | override) for override in overrides] + [
        None,
        "",
        "[]",
        '{"startDate": "',
    ]
    return [
        {"task_id": f"task '{n}'", "task_param": payload}
        for n, payload in enumerate(payloads)
    ]
