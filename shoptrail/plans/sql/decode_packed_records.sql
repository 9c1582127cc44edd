SELECT * FROM archived_sessions
