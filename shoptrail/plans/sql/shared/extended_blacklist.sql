SELECT userid, count(*) AS stored_rows, false AS is_new
FROM ad_blacklist
WHERE userid IS NOT NULL
GROUP BY userid
UNION ALL
SELECT DISTINCT userid, 1, true
FROM ad_blacklist_requests ANTI JOIN ad_blacklist USING (userid)
WHERE userid IS NOT NULL
