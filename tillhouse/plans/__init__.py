"""Multi-step jobs that write tables: ingestion, full build, incremental load and publishing.

Each job takes a source directory and an optional output directory, commits all its tables
atomically, and resumes where it stopped when rerun on the same input.
"""
