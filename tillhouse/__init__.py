"""A retail sales warehouse on Spark: loads, quality checks, reports, streams and models."""

__version__ = "0.2.0"
