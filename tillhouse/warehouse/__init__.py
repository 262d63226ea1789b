"""The star schema and the transformations that build it from flat order lines."""
