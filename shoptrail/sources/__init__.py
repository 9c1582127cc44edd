"""Data sources and sinks: folders, catalogs, databases and message topics."""
