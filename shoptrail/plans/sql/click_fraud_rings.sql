WITH RECURSIVE slots AS (
    SELECT DISTINCT user_id, ad_id, epoch_ms(click_time) // 1000 AS at_second FROM valid_clicks
), links AS (
    SELECT a.user_id AS source, b.user_id AS target
    FROM slots a JOIN slots b USING (ad_id, at_second)
    WHERE a.user_id <> b.user_id
    GROUP BY ALL
    HAVING count(*) >= 3
), reached AS (
    SELECT source AS user_id, source AS origin FROM links
    UNION
    SELECT target, origin FROM reached JOIN links ON source = user_id
), rings AS (
    SELECT user_id, min(origin) AS ring_id, count(*) AS ring_size FROM reached GROUP BY user_id
), walks AS (
    SELECT user_id, 0 AS hops, ring_size FROM rings SEMI JOIN ad_blacklist ON user_id = userid
    UNION
    SELECT target, hops + 1, ring_size FROM walks JOIN links ON source = user_id
    WHERE hops < ring_size
)
SELECT rings.*, (SELECT min(hops) FROM walks WHERE walks.user_id = rings.user_id) AS hops
FROM rings
