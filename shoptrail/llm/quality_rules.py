"""Reject documents whose character or common-word distribution is atypical for their language.

Each text is reduced to two histograms: one of character classes, and one of its language's most
frequent short words plus a bin for all other words. Both are compared with per-language reference
distributions, computed over the whole corpus, by Jensen-Shannon distance. All logic uses SQL
expressions, and document text is never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, lower

from shoptrail.llm.corpus import broadcast_if_small, doc_id, sanitize_text
from shoptrail.llm.expressions import let, total, split_on_whitespace
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.runtime import materialize

_SYMBOLS = "#*$%&|<>"
# Uppercase, ordinary punctuation, "!?" and symbols. The other bins are whitespace, lowercase or
# uncased letters, numbers and everything else. A number counts once, so long ones are not penalized.
_CHARACTER_CLASSES = (r"\p{Lu}", r".,;:\x22\x27()\-", "!?", _SYMBOLS)
_SHORT_WORDS_EXPR = "filter(words, word -> octet_length(word) <= 5)"
_LANGUAGE_KEY_EXPR = "xxhash64(lang) AS language"
_REPEAT_NGRAM_SIZE = 5
# Each language's row is under 1 KB.
_MAX_BROADCAST_LANGUAGES = 20_000


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. Distances range from 0 to 1.

    Short texts deviate from the reference through sampling noise, so a histogram is only evaluated
    once it reaches `min_judged_chars` or `min_judged_words`, and `noise_allowance` times the
    expected sampling divergence is added to the squared threshold. A language is only evaluated if
    it has at least `min_reference_documents` distinct documents that pass the base rules.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.2
    max_word_distance: float = 0.2
    min_judged_chars: int = 40
    min_judged_words: int = 30
    noise_allowance: float = 1.5
    min_reference_documents: int = 10
    common_words: int = 16


def apply_quality_rules(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Evaluate the rules for each row, including duplicate and null ids; ignore other columns.

    Counts cover the full text, treating null as empty: `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words` (words in a
    repeated 5-gram). `base_failed` flags texts with too few words or too much repetition.
    `char_distance` and `word_distance` are null when their check is skipped. `kept` is true if no
    rule failed; thresholds are inclusive. The word check is skipped when the language is null,
    since the text could be in any language.
    """
    texts = docs.select(
        doc_id(),
        sanitize_text(),
        expr(_LANGUAGE_KEY_EXPR),
        expr("lang IS NOT NULL AS has_language"),
    )
    common_words = broadcast_if_small(
        _find_common_words(texts, rules.common_words), _MAX_BROADCAST_LANGUAGES
    )
    base_failed = f"""n_words < {rules.min_words:d}
        OR 100 * n_repeat_words > {rules.max_repeat_percent:d} * n_words"""
    profiles = materialize(
        texts.join(common_words, "language", "left").selectExpr(
            "doc_id",
            "language",
            "has_language",
            f"inline(array({_text_stats_expr(rules)}))",
        )
    ).withColumn("base_failed", expr(base_failed))
    # Low-quality text biases the initial references, so recompute them from the rows that pass.
    passing_profiles = _evaluate_rules(
        profiles, profiles.filter("NOT base_failed"), rules
    ).filter("kept")
    return _evaluate_rules(profiles, passing_profiles, rules).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        "char_distance",
        "word_distance",
    )


def _find_common_words(texts: DataFrame, n: int) -> DataFrame:
    """Return the `n` most frequent short alphabetic words per language, lowercased."""
    short_words = let(_SHORT_WORDS_EXPR, words=split_on_whitespace("text"))
    # Check for letters inside the aggregate so the optimizer cannot push it below the first count.
    counts = (
        texts.selectExpr("language", f"explode({short_words}) AS spelling")
        .groupBy("language", "spelling")
        .count()
        .groupBy("language", lower("spelling").alias("word"))
        .agg(expr(r"sum(if(spelling RLIKE r'^\p{L}+\z', count, 0)) AS uses"))
        .filter("uses > 0")
    )
    return materialize(
        top_k_per_group(counts, ["language"], [desc("uses"), "word"], n)
        .groupBy("language")
        .agg(expr("sort_array(collect_list(concat(' ', word, ' '))) AS common"))
    )


def _text_stats_expr(rules: QualityThresholds) -> str:
    """Build SQL for a struct of the counts and histograms of `text`."""
    class_counts = ", ".join(
        f"length(regexp_replace(unusual, r'[^{char_class}]+', ''))"
        for char_class in _CHARACTER_CLASSES
    )
    word_frequency = """coalesce(
        (octet_length(spaced) - octet_length(replace(spaced, get(common, k))))
        div octet_length(get(common, k)), 0)"""
    return let(
        f"""named_struct(
            'n_words', bigint(size(words)),
            'word_chars', bigint(word_chars),
            'n_symbols', bigint(element_at(marked, -1)),
            'n_dup_lines', bigint(size(lines) - size(array_distinct(lines))),
            'n_repeat_words', {_repeated_word_count_expr()},
            'char_counts', concat(marked, array(
                length(text) - word_chars,
                word_chars - length(unusual),
                regexp_count(unusual, r'\\d+'),
                length(regexp_replace(unusual, r'\\d+', '')) - {total("marked", "0")})),
            'word_counts', array_append(mentions, size(words) - {total("mentions", "0L")}))""",
        words=split_on_whitespace("text"),
        word_chars="length(concat_ws('', words))",
        lines=r"filter(split(text, r'\n'), line -> line RLIKE r'\S')",
        unusual=r"regexp_replace(text, r'[a-z\s\p{Ll}\p{Lo}\p{M}]+', '')",
        marked=f"array({class_counts})",
        spaced=f"lower(concat(' ', concat_ws('  ', {_SHORT_WORDS_EXPR}), ' '))",
        mentions=f"transform(sequence(0, {rules.common_words - 1:d}), k -> {word_frequency})",
    )


def _repeated_word_count_expr() -> str:
    """Build SQL that counts the `words` covered by a repeated n-gram.

    Hashes identify candidate repeats, and only those n-grams are compared as strings.
    """
    ngram = ", ".join(f"words[place + {k}]" for k in range(_REPEAT_NGRAM_SIZE))
    coverage_expr = let(
        total(
            f"transform(starts, (s, i) -> least({_REPEAT_NGRAM_SIZE}, s - get(starts, i - 1)))",
            "0L",
        ),
        tagged="sort_array(transform(hashes, (h, place) -> shiftleft(bigint(h), 32) + place))",
        suspects="""transform(
            filter(tagged, (t, i) -> shiftright(t ^ get(tagged, i - 1), 32) = 0
                OR shiftright(t ^ get(tagged, i + 1), 32) = 0),
            t -> int(t & 2147483647))""",
        phrases=f"""sort_array(transform(
            suspects, place -> named_struct('said', concat_ws(' ', {ngram}), 'start', place)))""",
        starts="""sort_array(filter(phrases, (p, i) ->
            p.said = get(phrases, i - 1).said OR p.said = get(phrases, i + 1).said).start)""",
    )
    count_expr = let(
        f"if(size(array_distinct(hashes)) = size(hashes), 0L, {coverage_expr})",
        hashes=f"transform(sequence(0, size(words) - {_REPEAT_NGRAM_SIZE}), place -> hash({ngram}))",
    )
    return f"if(size(words) <= {_REPEAT_NGRAM_SIZE}, 0L, {count_expr})"


def _evaluate_rules(
    profiles: DataFrame, reference_profiles: DataFrame, rules: QualityThresholds
) -> DataFrame:
    """Add each profile's distances to the mean histograms of `reference_profiles`, and `kept`."""
    bins = {"char": len(_CHARACTER_CLASSES) + 4, "word": rules.common_words + 1}
    guards = {
        "char": f"char_total >= {max(rules.min_judged_chars, 1):d}",
        "word": f"word_total >= {max(rules.min_judged_words, 1):d} AND has_language",
    }
    thresholds = {"char": rules.max_char_distance, "word": rules.max_word_distance}
    totals = {f"{kind}_total": expr(total(f"{kind}_counts")) for kind in bins}

    def mean_distribution_expr(kind: str) -> str:
        proportions = (
            f"avg(try_divide({kind}_counts[{k}], {kind}_total))"
            for k in range(bins[kind])
        )
        return f"array({', '.join(proportions)}) AS {kind}_reference"

    def distance_expr(kind: str) -> str:
        proportions = f"transform({kind}_counts, n -> n / {kind}_total)"
        divergence = _jensen_shannon(proportions, f"{kind}_reference")
        return f"if({guards[kind]} AND documents > 0, sqrt(greatest({divergence}, 0D)), NULL)"

    def within_threshold_expr(kind: str) -> str:
        sampling_noise = f"try_divide({bins[kind] - 1} / (8 * ln(2)), {kind}_total)"
        threshold = f"sqrt({thresholds[kind] ** 2}D + {rules.noise_allowance}D * {sampling_noise})"
        return f"coalesce({kind}_distance <= {threshold}, true)"

    references = materialize(
        reference_profiles.select("language", "char_counts", "word_counts")
        .distinct()
        .withColumns(totals)
        .groupBy("language")
        .agg(
            count("*").alias("documents"),
            *(expr(mean_distribution_expr(kind)) for kind in bins),
        )
        .filter(col("documents") >= rules.min_reference_documents)
    )
    return (
        profiles.withColumns(totals)
        .join(
            broadcast_if_small(references, _MAX_BROADCAST_LANGUAGES), "language", "left"
        )
        .withColumns({f"{kind}_distance": expr(distance_expr(kind)) for kind in bins})
        .withColumn(
            "kept",
            expr(" AND ".join(["NOT base_failed", *map(within_threshold_expr, bins)])),
        )
    )


def _jensen_shannon(left: str, right: str) -> str:
    """Build SQL for the Jensen-Shannon divergence, in bits, between two probability arrays."""
    term = "if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0)"
    return f"{total(f'zip_with({left}, {right}, (p, q) -> {term})')} / 2"
