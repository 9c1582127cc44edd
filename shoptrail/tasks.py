"""Analysis task parameters: a date range, cohort filters and a target page flow."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date


class InvalidTask(ValueError):
    """Raised when a task's JSON fails validation. The message gives the reason."""


@dataclass(frozen=True)
class Task:
    """Parameters of an analysis. Ranges are inclusive, and an empty filter matches everything."""

    start_date: date
    end_date: date
    start_age: int | None = None
    end_age: int | None = None
    sex: str | None = None
    professionals: tuple[str, ...] = ()
    cities: tuple[str, ...] = ()
    keywords: tuple[str, ...] = ()
    category_ids: tuple[int, ...] = ()
    page_flow: tuple[int, ...] = ()

    @classmethod
    def from_json(cls, text: str | None) -> "Task":
        """Parse a task from a JSON object, or raise `InvalidTask`.

        `startDate` and `endDate` are required. Numbers may be quoted or unquoted, and lists may be
        arrays or comma-separated strings. Missing keys, nulls, empty strings and empty lists are
        treated as unset. Whitespace is not trimmed, and unknown keys are ignored.
        """
        parameters = _parse_parameters(text)
        for key in ("startDate", "endDate"):
            if key not in parameters:
                raise InvalidTask(f"{key} is required")

        def get_scalar(key: str, parser: Callable):
            return parser(key, parameters[key]) if key in parameters else None

        def get_tuple(key: str, parser: Callable) -> tuple:
            return tuple(
                parser(key, item) for item in _parse_list(key, parameters.get(key, []))
            )

        return cls(
            start_date=get_scalar("startDate", _parse_date),
            end_date=get_scalar("endDate", _parse_date),
            start_age=get_scalar("startAge", _parse_int),
            end_age=get_scalar("endAge", _parse_int),
            sex=get_scalar("sex", _parse_text),
            professionals=get_tuple("professionals", _parse_text),
            cities=get_tuple("cities", _parse_text),
            keywords=get_tuple("keywords", _parse_text),
            category_ids=get_tuple("categoryIds", _parse_int),
            page_flow=get_tuple("targetPageFlow", _parse_int),
        )


def _parse_parameters(text: str | None) -> dict:
    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    if text is None:
        raise InvalidTask("the task has no parameters")
    try:
        parameters = json.loads(text, parse_constant=reject_constant)
    except (ValueError, RecursionError) as error:
        raise InvalidTask(f"the parameters are not valid JSON: {error}") from error
    if not isinstance(parameters, dict):
        raise InvalidTask("the parameters are not a JSON object")
    return {
        key: value for key, value in parameters.items() if value not in (None, "", [])
    }


def _parse_list(key: str, value) -> list:
    items = value.split(",") if isinstance(value, str) else value
    if not isinstance(items, list):
        raise InvalidTask(
            f"{key} must be an array or comma-separated text, not {value!r}"
        )
    return [item for item in items if item not in (None, "")]


def _parse_text(key: str, value) -> str:
    # JSON can encode unpaired surrogates, which are invalid Unicode and cannot be sent to Spark.
    if not isinstance(value, str) or re.search(r"[\ud800-\udfff]", value):
        raise InvalidTask(f"{key} must hold text, not {value!r}")
    return value


def _parse_int(key: str, value) -> int:
    match = re.fullmatch(r"0*([0-9]{1,19})", str(value))
    if not match or int(match[1]) >= 2**63:
        raise InvalidTask(f"{key} must hold whole numbers from 0 up, not {value!r}")
    return int(match[1])


def _parse_date(key: str, value) -> date:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(value)):
        raise InvalidTask(f"{key} must be written yyyy-MM-dd, not {value!r}")
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise InvalidTask(f"{key} is not a real date: {value!r}") from error
