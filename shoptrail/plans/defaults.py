"""Default tasks and dates for the plans."""

import json
from datetime import date

# The four-week reporting period, and the Mondays that start weeks two, three and four.
FIRST_DAY = date(2025, 3, 3)
LAST_DAY = date(2025, 3, 30)
WEEK_START_DATES = (date(2025, 3, 10), date(2025, 3, 17), date(2025, 3, 24))
SECOND_HALF_START = WEEK_START_DATES[1]
LAST_WEEK_START = WEEK_START_DATES[2]
USER_LOAD_SPLIT_DATES = (date(2025, 3, 10), date(2025, 3, 20))

AGE_RANGE = {"startAge": 20, "endAge": 50}
PROFESSIONS = ["clerk", "student", "engineer", "teacher", "retailer"]
CITIES = [
    "Yugiwick",
    "Briwoholm",
    "Dravelmere",
    "Groqua Quay",
    "Sneflibrück",
    "Flikemere",
]
KEYWORDS = ["lamp", "kettle", "台灯", "café table"]
CATEGORY_IDS = [0, 37, 74]


def task_json(**overrides) -> str:
    """Build task JSON from the default reporting dates and any added or overridden parameters."""
    return json.dumps({"startDate": "2025-03-04", "endDate": "2025-03-29", **overrides})


AGE_TASK = task_json(**AGE_RANGE)
SALE_DAY_TASK = task_json(startDate="2025-03-12", endDate="2025-03-12", **AGE_RANGE)
CITY_AND_PROFESSION_TASK = task_json(professionals=PROFESSIONS, cities=CITIES)
MEN_TASK = task_json(sex="male")
INTEREST_TASK = task_json(keywords=KEYWORDS, categoryIds=CATEGORY_IDS)
LAMP_TASK = task_json(keywords=["lamp", "台灯"], **AGE_RANGE)
ALL_FILTERS_TASK = task_json(
    professionals=PROFESSIONS,
    cities=CITIES,
    sex="male",
    keywords=KEYWORDS,
    categoryIds=CATEGORY_IDS,
    **AGE_RANGE,
)
CHECKOUT_FLOW_TASK = task_json(targetPageFlow=[0, 1, 3, 4, 5, 6, 7])
