"""Column expressions for the shop's text formats, timestamps and session length buckets."""
