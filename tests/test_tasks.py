"""Test parsing and validation of task JSON."""

import json
from datetime import date

import pytest

from shoptrail import InvalidTask, Task

DATE_PARAMS = {"startDate": "2025-03-04", "endDate": "2025-03-29"}
BASE_TASK = Task(date(2025, 3, 4), date(2025, 3, 29))


def read(**parameters) -> Task:
    return Task.from_json(json.dumps(DATE_PARAMS | parameters))


@pytest.mark.parametrize("unset", [None, "", []])
def test_empty_values_are_treated_as_unset(unset):
    keys = [
        "startAge",
        "endAge",
        "sex",
        "cities",
        "keywords",
        "categoryIds",
        "targetPageFlow",
    ]
    assert read(**dict.fromkeys(keys, unset), unknown=1.5) == BASE_TASK


def test_parses_lists_and_numbers_from_strings_or_native_json_types():
    task = read(startAge="020", cities=",a, b,", categoryIds="0,37")
    assert task == read(startAge=20, cities=["a", "", " b"], categoryIds=[0, "37"])
    assert (task.start_age, task.cities, task.category_ids) == (
        20,
        ("a", " b"),
        (0, 37),
    )


def test_array_items_are_not_split_and_zero_is_preserved():
    task = read(keywords=["a,b"], startAge=0)
    assert (task.keywords, task.start_age) == (("a,b",), 0)


def test_reversed_dates_are_valid():
    assert read(endDate="2025-03-01").end_date == date(2025, 3, 1)


@pytest.mark.parametrize(
    ("key", "value"),
    [
        *(
            ("endDate", value)
            for value in (None, "2025-3-4", "2025-02-30", "2025-03-04\n", 2025)
        ),
        *(
            ("startAge", value)
            for value in ("twenty", -1, 20.0, True, "２０", 2**63, [20])
        ),
        *(("categoryIds", value) for value in ("37,lamps", 37, [[37]], "37, 38")),
        *(("sex", value) for value in (1, ["male"], "\ud800")),
        ("cities", [1]),
    ],
)
def test_validation_error_includes_parameter_name(key, value):
    with pytest.raises(InvalidTask, match=key):
        read(**{key: value})


@pytest.mark.parametrize("text", [None, "", "[]", '{"startDate": "', '{"a": NaN}'])
def test_rejects_malformed_or_non_object_json(text):
    with pytest.raises(InvalidTask):
        Task.from_json(text)
