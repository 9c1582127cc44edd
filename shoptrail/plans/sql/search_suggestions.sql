WITH eligible AS (
    SELECT keyword, count(DISTINCT session_id) AS sessions
    FROM folded_searches
    GROUP BY keyword
    HAVING sessions >= 3
)
SELECT left(keyword, typed) AS typed_text,
    row_number() OVER (PARTITION BY typed_text ORDER BY sessions DESC, keyword)::INT AS rank_no,
    keyword, sessions
FROM eligible, unnest(generate_series(1, length(keyword))) AS lengths(typed)
QUALIFY rank_no <= 5
