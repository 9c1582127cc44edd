WITH RECURSIVE logins AS (
    SELECT DISTINCT session_id, user_id FROM valid_actions WHERE user_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_id AS source, b.user_id AS target
    FROM logins a JOIN logins b USING (session_id)
), reached AS (
    SELECT source AS user_id, source AS origin FROM links
    GROUP BY source HAVING source = min(target)
    UNION
    SELECT target, origin FROM reached JOIN links ON source = user_id
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
