"""Tests for secret scanning. All keys and passwords in this file are fake."""

import random
import re
import string
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np

from shoptrail.llm import plans
from shoptrail.llm.secret_scan import scan_secrets
from tests.comparison import to_multiset
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_FORMATS = [
    ("assign", re.compile(SECRET_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
BASE62 = string.ascii_letters + string.digits
NON_SECRET_TEXT = """internationalization Donaudampfschifffahrtsgesellschaft MAXIMUM_RETRY_COUNT_EXCEEDED
    AbstractSingletonProxyFactoryBean getElementsByTagNameAndAttribute2 release-notes-2024-winter
    org/apache/spark/sql/execution/datasources/v2 ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghij0123456789
    00000000000000000000000000000001 0123456789ABCDEF0123456789ABCDEF a1a1a1a1a1a1a1a1a1a1a1
    123e4567-e89b-12d3-a456-426614174000 TheQuickBrownFoxJumpsOverTheLazyDog""".split()


def find_known_format_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_FORMATS
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_random_spans(spark, texts: list[str]) -> list[list[tuple]]:
    rows = sorted(scan_secrets(documents(spark, texts)).collect())
    return [[span[1:] for span in row.spans if span.kind == "random"] for row in rows]


def test_sample_spans_match_reference_regex_scan(spark, sample, sample_docs):
    rows = plans.secret_spans(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_docs.index)
    for row in rows:
        spans = find_known_format_spans(sample_docs.text[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind, *_ in SECRET_FORMATS
        ]
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == formatted_spans
        )
        assert bool(row.spans) == bool(spans)


def test_detects_known_formats_in_edge_case_rows_and_at_length_boundaries(
    spark, odd_docs, no_docs
):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "=",
        ": '",
        " ",
        "\n",
        "\U0001f600",
        "AKIA",
        "A1" * 4,
    ]
    fragments += ["abc12", "0f" * 6, "token=", '"']
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    texts += [
        "token=token: abcdefgh",
        "a" * 23,
        "a" * 24,
        "AKIA" + "7" * 15,
        "AKIA" + "7" * 30,
    ]
    texts += [f"{LONG_TEXT} secret=hunter22", "é passwd:123456\n" * 5_000]
    docs = odd_docs.unionByName(documents(spark, texts), allowMissingColumns=True)
    actual = [
        (row.doc_id, *(span[:3] for span in row.spans if span.kind != "random"))
        for row in scan_secrets(docs).collect()
    ]
    expected = [
        (doc_id, *find_known_format_spans(text))
        for doc_id, text, *_ in [*EDGE_CASE_ROWS, *enumerate(texts)]
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert scan_secrets(no_docs).isEmpty()


def test_detects_random_keys_in_each_encoding_without_false_positives(spark):
    rng = random.Random(1)
    alphabets = {
        "hex": "0123456789ABCDEF",
        "base32": string.ascii_uppercase + "234567",
        "base36": string.ascii_lowercase + string.digits,
        "base62": BASE62,
    }
    encodings = [name for name in alphabets for _ in range(100)]
    keys = [f"é {''.join(rng.choices(alphabets[name], k=40))}." for name in encodings]
    detected_spans = detect_random_spans(spark, keys + NON_SECRET_TEXT)
    assert sum(
        spans == [(2, 42, name)] for spans, name in zip(detected_spans, encodings)
    ) >= 0.97 * len(keys)
    assert [
        text
        for text, spans in zip(NON_SECRET_TEXT, detected_spans[len(keys) :])
        if spans
    ] == []


def reference_randomness_score(value: str, first_class: str, second_class: str) -> int:
    """Score one string with the randomness tests, computing character-class moments by enumeration."""
    n = len(value)
    k = len(first_class + second_class)
    p_first = len(first_class) / len(first_class + second_class)
    indices = np.array([(first_class + second_class).index(symbol) for symbol in value])
    chi_squared = ((np.bincount(indices, minlength=k) - n / k) ** 2).sum() * k / n
    standardized = (indices - np.arange(k).mean()) / np.arange(k).std()
    state_probs = {(True, 1, 0): p_first, (False, 0, 0): 1 - p_first}
    for _ in range(n - 1):
        prev_probs, state_probs = state_probs, Counter()
        for ((was_first, first_count, repeat_count), prob), is_first in product(
            prev_probs.items(), (True, False)
        ):
            transition_prob = p_first if is_first else 1 - p_first
            state_probs[
                is_first, first_count + is_first, repeat_count + (is_first == was_first)
            ] += (prob * transition_prob)
    outcomes = np.array(list(state_probs))[:, 1:]
    weights = np.array(list(state_probs.values()))
    covariance = np.cov(outcomes.T, aweights=weights, bias=True)
    in_first_class = indices < len(first_class)
    std_devs = np.sqrt(covariance.diagonal())
    z_scores = [
        (chi_squared - (k - 1)) / np.sqrt(2 * (k - 1) * (1 - 1 / n)),
        standardized[1:] @ standardized[:-1] / np.sqrt(n - 1),
        *([in_first_class.sum(), (~np.diff(in_first_class)).sum()] - weights @ outcomes)
        / std_devs,
    ]
    margin = 0.85 * np.sqrt(n) - sum(z_scores) / np.sqrt(
        4 + 2 * covariance[0, 1] / std_devs.prod()
    )
    p_value = 1 / (1 + np.exp(1.5976 * margin + 0.070566 * margin**3))
    return int(-10 * np.log10(p_value)) if max(map(abs, z_scores)) <= 5 else 0


def test_many_identifiers_tighten_fdr_cutoff_only_for_their_length_bucket(spark):
    rng = random.Random(2)
    char_classes = (BASE62[:26], BASE62[26:])
    short_keys, long_keys = (
        ["".join(rng.choices(BASE62, k=length)) for _ in range(60)]
        for length in (20, 32)
    )

    def apply_benjamini_hochberg(keys, n_other_tests):
        p_values = [
            10 ** (-reference_randomness_score(key, *char_classes) / 10) for key in keys
        ]
        step = 0.01 / (len(keys) + n_other_tests)
        cutoff = max(
            p for rank, p in enumerate(sorted(p_values), 1) if p <= rank * step
        )
        return [p <= cutoff for p in p_values]

    identifiers = [f"customerOrderLine{i:04d}" for i in range(3_000)]
    detected = list(
        map(bool, detect_random_spans(spark, short_keys + long_keys + identifiers))
    )
    assert detected == apply_benjamini_hochberg(
        short_keys, len(identifiers)
    ) + apply_benjamini_hochberg(long_keys, 0) + [False] * len(identifiers)
    assert 0 < sum(detected[:60]) < sum(apply_benjamini_hochberg(short_keys, 0))
