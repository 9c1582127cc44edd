-- The valid actions on the usual reporting dates.
SELECT * FROM valid_actions WHERE action_date BETWEEN '2025-03-04' AND '2025-03-29'
