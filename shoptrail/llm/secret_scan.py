"""Detect secrets by matching known formats and by testing long strings for randomness.

A candidate is a long run of characters used in keys. Its encoding is the smallest alphabet that
contains all its characters. Three tests compare it with a uniformly random string in that encoding,
and their combined score gives a p-value: the probability that ordinary text of that length would
look as random. Benjamini-Hochberg then sets a corpus-wide threshold per length band, so that long
keys cannot relax the threshold for the many short identifiers. All logic uses SQL expressions.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoptrail.llm.corpus import doc_id, sanitize_text
from shoptrail.llm.expressions import let, prefix_sums, total
from shoptrail.runtime import materialize

# Maps each kind to (regex, capture group to check, minimum length of that group).
KNOWN_FORMATS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?"
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
_DIGITS = string.digits
# Ordered by alphabet size. The runs test counts transitions between an alphabet's two subsets.
_ENCODINGS = (
    ("decimal", _DIGITS[:5], _DIGITS[5:]),
    ("hex", _DIGITS, _LOWER[:6]),
    ("hex", _DIGITS, _UPPER[:6]),
    ("base32", _UPPER, _DIGITS[2:8]),
    ("base36", _LOWER, _DIGITS),
    ("base36", _UPPER, _DIGITS),
    ("base62", _LOWER, _UPPER + _DIGITS),
    ("base64", _LOWER, _UPPER + _DIGITS + "+/"),
    ("base64url", _LOWER, _UPPER + _DIGITS + "-_"),
)
# Single-case words, optionally capitalized or joined by separators, are not treated as encoded.
_WORDLIKE_PATTERN = r"^(?:[A-Z]?[a-z+/_-]+|[A-Z+/_-]+)$"
# 90% of identifiers and paths deviate from randomness by more than this many standard
# deviations times the square root of their length.
_ORDINARY_DEPARTURE = 0.85
# A candidate is rejected as non-random if any single test's absolute z-score exceeds this.
_DECISIVE_THRESHOLD = 5
# Evidence is -10 * log10(p), rounded down and capped here so that its histogram has a fixed size.
_MAX_EVIDENCE = 200


def scan_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return `doc_id` and the secret `spans` for each row, including duplicate and null ids.

    Each span has a `kind` and `start` and `end` offsets in code points, end exclusive. Spans are
    sorted by start, then kind. `KNOWN_FORMATS` spans are full matches, leftmost and non-overlapping
    within a kind. `RANDOM_KIND` spans have at least `min_length` characters and include their
    `encoding`. Texts are not truncated, and null text has no spans. Other columns are ignored.
    """
    if min_length < 3:
        raise ValueError("the tests need at least three characters")
    known_spans = ", ".join(_known_secret_spans_sql(kind) for kind in KNOWN_FORMATS)
    matches = materialize(
        docs.select(doc_id(), sanitize_text()).selectExpr(
            "doc_id",
            f"concat({known_spans}) AS known",
            f"{_candidate_secrets_sql(min_length)} AS candidates",
        )
    )
    random_spans = f"""transform(
        filter(candidates, c -> c.evidence >= {_score_thresholds_sql(matches, false_discovery_rate)}[c.band]),
        c -> {_span_expr("c", RANDOM_KIND, "c.encoding")})"""
    span = "named_struct('kind', s.kind, 'start', s.start, 'end', s.stop, 'encoding', s.encoding)"
    return matches.selectExpr(
        "doc_id",
        f"transform(sort_array(concat(known, {random_spans})), s -> {span}) AS spans",
    )


def _span_expr(match: str, kind: str, encoding: str = "string(NULL)") -> str:
    order = [*KNOWN_FORMATS, RANDOM_KIND].index(kind)
    return f"""named_struct('start', {match}.start, 'order', {order}, 'stop', {match}.stop,
        'kind', '{kind}', 'encoding', {encoding})"""


def _regex_matches_expr(pattern: str) -> str:
    """Build SQL for the `value`, `start` and `stop` of each regex match in `text`.

    Offsets are derived from the lengths of the matches and the gaps between them.
    """
    gaps = f"if(size(found) = 0, array(), slice(split(text, r'{pattern}'), 1, size(found)))"
    return let(
        """zip_with(found, stops, (value, stop) ->
            named_struct('value', value, 'start', stop - length(value), 'stop', stop))""",
        found=f"regexp_extract_all(text, r'{pattern}', 0)",
        stops=prefix_sums(
            f"zip_with({gaps}, found, (gap, hit) -> length(gap) + length(hit))"
        ),
    )


def _known_secret_spans_sql(kind: str) -> str:
    pattern, group, min_length = KNOWN_FORMATS[kind]
    length_filter = (
        f"m -> length(regexp_extract(m.value, r'{pattern}', {group})) >= {min_length}"
    )
    return f"transform(filter({_regex_matches_expr(pattern)}, {length_filter}), m -> {_span_expr('m', kind)})"


def _candidate_secrets_sql(min_length: int) -> str:
    """Build SQL for the candidates in `text` with their `encoding`, length `band` and `evidence`."""
    alphabets = ", ".join(
        f"named_struct('name', '{name}', 'alphabet', '{first}{second}', 'first', {len(first)})"
        for name, first, second in _ENCODINGS
    )
    matches = _regex_matches_expr(rf"(?<![\w+/-])[\w+/-]{{{min_length:d},}}")
    scored_candidate = let(
        f"""named_struct('start', m.start, 'stop', m.stop, 'encoding', encoding.name,
            'band', int(2 * log2(length(m.value))),
            'evidence', if(encoding IS NULL, 0, {_randomness_score_sql("m.value")}))""",
        encoding=f"get(filter(array({alphabets}), e -> btrim(m.value, e.alphabet) = ''), 0)",
    )
    return f"transform(filter({matches}, m -> m.value NOT RLIKE r'{_WORDLIKE_PATTERN}'), m -> {scored_candidate})"


def _randomness_score_sql(value: str) -> str:
    """Build SQL that scores the evidence that `value`, in `encoding`, is not ordinary text.

    Each test gives a z-score that is near 0 for a random string. Ordinary text has non-uniform
    frequencies by symbol and by alphabet subset (chi-squared), long runs within a subset (runs
    test), and similar adjacent symbols (serial correlation). The sum is scaled to unit variance.
    """
    symbol_ids = "sequence(1, length(encoding.alphabet))"
    sum_of_squares = total(
        f"transform({symbol_ids}, s -> power(n - size(array_remove(symbols, s)), 2))"
    )
    pairs = "slice(symbols, 1, size(symbols) - 1), slice(symbols, 2, size(symbols) - 1)"
    transitions = total(
        f"zip_with({pairs}, (a, b) -> int((a <= encoding.first) != (b <= encoding.first)))"
    )
    sum_of_products = total(
        f"zip_with({pairs}, (a, b) -> (a - (k + 1) / 2) * (b - (k + 1) / 2))"
    )
    # The logistic function of this cubic approximates the normal CDF to within 0.0002.
    decibans = (
        "10 * log10(1 + exp(least(1.5976 * margin + 0.070566 * power(margin, 3), 100)))"
    )
    return let(
        f"""if(greatest(abs(uneven), abs(lopsided), abs(clumped), abs(correlated)) > {_DECISIVE_THRESHOLD},
            0, int(least({decibans}, {_MAX_EVIDENCE})))""",
        symbols=f"transform(split({value}, ''), ch -> instr(encoding.alphabet, ch))",
        n="double(size(symbols))",
        k="double(length(encoding.alphabet))",
        part="encoding.first / k",
        change="2 * part * (1 - part)",
        part_spread="sqrt(n * change / 2)",
        run_spread="sqrt((n - 1) * change * (1 - change) + (n - 2) * change * (1 - 2 * change))",
        uneven=f"(k / n * {sum_of_squares} - n - (k - 1)) / sqrt(2 * (k - 1) * (n - 1) / n)",
        lopsided="(size(filter(symbols, s -> s <= encoding.first)) - n * part) / part_spread",
        clumped=f"((n - 1) * change - {transitions}) / run_spread",
        correlated=f"{sum_of_products} / ((k * k - 1) / 12) / sqrt(n - 1)",
        spread="sqrt(4 + 2 * (n - 1) * change * (2 * part - 1) / part_spread / run_spread)",
        departure="(uneven + lopsided + clumped + correlated) / spread",
        margin=f"{_ORDINARY_DEPARTURE}D * sqrt(n) - departure",
    )


def _score_thresholds_sql(matches: DataFrame, fdr: float) -> str:
    """Build a SQL array of the Benjamini-Hochberg evidence thresholds for the 64 length bands."""
    histogram = (
        matches.selectExpr("inline(candidates)").groupBy("band", "evidence").count()
    )
    ranked = histogram.selectExpr(
        "band",
        "evidence",
        "sum(count) OVER (PARTITION BY band ORDER BY evidence DESC) AS discoveries",
        "sum(count) OVER (PARTITION BY band) AS tests",
    )
    significant = ranked.filter(
        expr("power(10, -evidence / 10) * tests / discoveries") <= fdr
    )
    thresholds = dict(significant.groupBy("band").min("evidence").collect())
    return f"array({', '.join(str(thresholds.get(band, _MAX_EVIDENCE + 1)) for band in range(64))})"
