"""Data sources and sinks: feeds, CSV files, the SQL catalog and stored tables."""
