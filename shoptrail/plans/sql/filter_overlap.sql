SELECT * EXCLUDE (keywords, categories)
FROM dated_sessions
WHERE list_has_any(keywords, ['lamp', 'kettle', '台灯', 'café table'])
    AND list_has_any(categories, [0, 37, 74])
