"""Data sources and sinks: declared schemas, the CSV export and table storage."""
