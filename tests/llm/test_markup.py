"""Tests for parsing synthetic, deliberately malformed HTML."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.kernels.markup import parse_page

HTML_FRAGMENTS = """< > / = ' " & # x ; 0 9 é <p> </p> <a </a> <h1> <li> <article> </article> <main> <form>
    <script> </script> <!-- --> &#xD800; &#0; class=ad""".split()


@pytest.mark.parametrize(
    ("digits", "character"),
    [
        ("9" * 5_000, "\ufffd"),
        ("0" * 5_000 + "65", "A"),
        ("0" * 5_000, "\ufffd"),
        ("233", "é"),
    ],
    ids=["too large", "padded", "zero", "plain"],
)
def test_decodes_character_reference_of_any_length(digits, character):
    assert parse_page(f"<p>a&#{digits};b</p>").lines == [f"a{character}b"]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "\n"]), max_size=40))
def test_malformed_html_yields_trimmed_valid_utf8_lines(fragments):
    for line in parse_page("".join(fragments)).lines:
        assert line.encode() and line == " ".join(line.split())
