SELECT * EXCLUDE (keywords, categories)
FROM age_cohort
WHERE professional IN ('clerk', 'student', 'engineer', 'teacher', 'retailer')
    AND city IN ('Yugiwick', 'Briwoholm', 'Dravelmere', 'Groqua Quay', 'Sneflibrück', 'Flikemere')
    AND sex = 'male'
    AND list_has_any(keywords, ['lamp', 'kettle', '台灯', 'café table'])
    AND list_has_any(categories, [0, 37, 74])
