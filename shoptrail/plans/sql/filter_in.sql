SELECT * EXCLUDE (keywords, categories)
FROM dated_sessions
WHERE professional IN ('clerk', 'student', 'engineer', 'teacher', 'retailer')
    AND city IN ('Yugiwick', 'Briwoholm', 'Dravelmere', 'Groqua Quay', 'Sneflibrück', 'Flikemere')
