SELECT * EXCLUDE (keywords, categories) FROM dated_sessions WHERE sex = 'male'
