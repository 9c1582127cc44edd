-- The replacements add the two default case rules that this engine's lower() lacks.
SELECT action_time::DATE AS event_date, session_id,
    lower(regexp_replace(
        replace(trim(search_keyword, ' '), 'İ', 'i' || chr(775)),
        '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g')) AS keyword
FROM valid_actions
