SELECT * FROM dated_sessions WHERE age BETWEEN 20 AND 50
