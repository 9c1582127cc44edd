SELECT rank_no AS category_rank, category_id,
    row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id)::INT
        AS session_rank,
    session_id, count(*) AS click_count
FROM dated_actions
SEMI JOIN age_cohort USING (session_id)
JOIN cohort_categories ON click_category_id = category_id AND rank_no <= 10
GROUP BY rank_no, category_id, session_id
QUALIFY session_rank <= 10
