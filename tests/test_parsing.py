"""Test the strict parsers against regex-based references on deliberately malformed input."""

import re
from datetime import date
from itertools import combinations, product

import pyarrow as pa

from shoptrail.functions.parsing import parse_date


def reference_parse_date(text: str) -> date | None:
    try:
        return re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII) and date.fromisoformat(
            text
        )
    except ValueError:
        return None


def test_parse_date_matches_reference_on_two_character_mutations(spark):
    texts = {"0000-01-01", "0001-01-01"}
    replacements = ["", *"03-+ T*:\n\x00é"]
    for (i, j), (a, b) in product(
        combinations(range(11), 2), product(replacements, repeat=2)
    ):
        chars = [*"2024-02-29", ""]
        chars[i], chars[j] = a, b
        texts.add("".join(chars))
    df = spark.createDataFrame(pa.table({"text": sorted(texts)}))
    parsed = dict(df.select("text", parse_date("text")).collect())
    assert parsed == {text: reference_parse_date(text) for text in texts}
