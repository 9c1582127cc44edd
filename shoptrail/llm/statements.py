"""DuckDB reference queries that the tests use to verify the exact outputs of the corpus jobs."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out,
        translate(unnest(list_append({_WORDS_SQL}, ' ')),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(n)::BIGINT AS train_tokens, count(*) AS types FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 0.5::DOUBLE) / (train_tokens + 0.5 * (types + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""

TEXT_MEASURES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^ \t-\r]'))
            AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
phrases AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
    FROM placed
),
repeated AS (
    SELECT doc_id, place FROM phrases WHERE len(phrase) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + k) AS n FROM repeated, range(5) AS steps(k) GROUP BY 1
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
