"""Parse and serialize packed lines: delimited `key=value` fields with no escaping."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

DELIMITER = "|"


def _escape_regex(text: str) -> str:
    """Escape `text` for use as a literal in a Java regex."""
    return "".join(c if c.isalnum() or not c.isascii() else f"\\{c}" for c in text)


def split_fields(line: Column | str, delimiter: str = DELIMITER) -> Column:
    """Split a line into fields, preserving order and empty fields."""
    if not delimiter:
        raise ValueError("the delimiter cannot be empty")
    return split(line, _escape_regex(delimiter))


def get_field_value(fields: Column | str, key: str) -> Column:
    """Return the first non-empty value for `key`, or null. Values may contain `=`."""
    prefix = f"{key}="
    matches = F.filter(
        fields, lambda field: field.startswith(prefix) & (field != prefix)
    )
    return substr(get(matches, 0), lit(len(prefix) + 1))


def replace_field_value(
    line: Column | str, key: str, value: str, delimiter: str = DELIMITER
) -> Column:
    """Return the line with the first occurrence of `key` set to `value`. A missing key is not added."""
    fields = split_fields(line, delimiter)
    replacement = f"{key}={value}"
    if "=" in key or delimiter in replacement:
        raise ValueError(f"{replacement!r} would not read back as one piece")
    keys = transform(fields, lambda field: substring_index(field, "=", 1))
    position = array_position(keys, key).cast("int")
    updated_fields = concat(
        F.slice(fields, 1, position - 1),
        array(lit(replacement)),
        F.slice(fields, position + 1, size(fields)),
    )
    return coalesce(when(position > 0, array_join(updated_fields, delimiter)), line)


def pack_fields(fields: Mapping[str, Column], delimiter: str = DELIMITER) -> Column:
    """Serialize `fields` into one line, writing nulls as empty strings.

    Return null if a value contains the delimiter or a line break, since it would not round-trip.
    """
    pairs = [concat_ws("", lit(f"{key}="), value) for key, value in fields.items()]
    line = concat_ws(delimiter, *pairs)
    field_count_matches = size(split_fields(line, delimiter)) == len(fields)
    return when(field_count_matches & ~line.rlike(r"[\r\n]"), line)
