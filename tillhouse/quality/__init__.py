"""Data quality checks for source order lines (pre-load) and the warehouse (post-load)."""
