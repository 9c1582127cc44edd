SELECT click_date, province,
    row_number() OVER (PARTITION BY click_date, province ORDER BY count(*) DESC, ad_id)::INT
        AS rank_no,
    ad_id, count(*) AS click_count
FROM passing_clicks
GROUP BY click_date, province, ad_id
QUALIFY rank_no <= 3
