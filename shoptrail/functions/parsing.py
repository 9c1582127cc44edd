"""Strict parsers for string columns. Malformed input yields null and never raises.

Each parser takes a column name. Spark's casts accept signs, spaces and partial dates, so a regex
validates the format first and the cast then validates the range. The parsers avoid lambda
expressions so that log scans stay within whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    from_json,
    json_array_length,
    lit,
    when,
)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _bounded_int_pattern(max_value: int) -> str:
    """Build a regex for decimal integers from 0 to `max_value`, allowing leading zeros."""
    digits = str(max_value)
    same_length_below_max = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    alternatives = "|".join(
        [f"[0-9]{{0,{len(digits) - 1}}}+", *same_length_below_max, digits]
    )
    return f"(?=[0-9])0*+(?:{alternatives})(?![0-9])"


_BIGINT_PATTERN = _bounded_int_pattern(2**63 - 1)


def _full_match_condition(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'\A{pattern}\z'"


def _checked_cast(column: str, pattern: str, data_type: str) -> Column:
    return expr(
        f"CASE WHEN {_full_match_condition(column, pattern)} THEN try_cast({column} AS {data_type}) END"
    )


def parse_number(column: str, data_type: str = "BIGINT") -> Column:
    """Parse ASCII digits as an integer of the given type."""
    return _checked_cast(column, "[0-9]+", data_type)


def parse_date(column: str) -> Column:
    """Parse a valid date in strict `yyyy-MM-dd` format."""
    return _checked_cast(column, _DATE_PATTERN, "DATE")


def parse_time(column: str) -> Column:
    """Parse a second-precision timestamp, such as `2025-03-04 7:5:9`. Zero padding is optional."""
    return _checked_cast(column, _TIME_PATTERN, "TIMESTAMP")


def is_id_list(column: str) -> Column:
    """Check that every non-empty comma-separated item is a BIGINT. Null counts as an empty list."""
    # The possessive quantifier keeps no backtracking stack, so lists can be of any length.
    return expr(
        f"{column} IS NULL OR {_full_match_condition(column, f'(?:,|{_BIGINT_PATTERN})*+')}"
    )


def split_id_list(column: str) -> Column:
    """Split a list validated by `is_id_list` into IDs, preserving order. Return null if empty."""
    ids = f"try_cast(array_remove(split({column}, ','), '') AS ARRAY<BIGINT>)"
    return expr(f"CASE WHEN btrim({column}, ',') != '' THEN {ids} END")


def parse_id_list(column: str) -> Column:
    """Parse comma-separated IDs, preserving order. Return null if empty or malformed."""
    return when(is_id_list(column), split_id_list(column))


def is_ad_payload(column: str) -> Column:
    """Check that a string is 13 digits followed by four BIGINTs, separated by single spaces."""
    # Numbers of up to 18 digits always fit in a BIGINT, so typical messages only need the fast check.
    fast_check, full_check = (
        _full_match_condition(column, "[0-9]{13}" + f" {pattern}" * 4)
        for pattern in ("[0-9]{1,18}+", _BIGINT_PATTERN)
    )
    return expr(f"{column} IS NOT NULL AND ({fast_check} OR {full_check})")


def parse_json_int(column: str, key: str) -> Column:
    """Extract a top-level, unquoted INT from a JSON object. Return null if any of it is malformed.

    Spark's JSON parsers stop after the first value and ignore trailing content. Parsing the input
    twice, wrapped in an object and in an array, detects that content.
    """
    wrapped_in_object = concat(lit('{"body":'), column, lit("}"))
    wrapped_in_array = concat(lit("["), column, lit("]"))
    parsed = from_json(
        wrapped_in_object, f"body STRUCT<`{key}`: INT>", _STRICT_JSON_OPTIONS
    )
    return when(json_array_length(wrapped_in_array) == 1, parsed["body"][key])


def join_with_commas(values: Column | str) -> Column:
    """Join an array into a comma-separated string. A null array yields null."""
    values = col(values) if isinstance(values, str) else values
    return array_join(values.cast("array<string>"), ",")
