"""Fact table storage layout: partitioned by order year and sorted by order ID within each file.

This enables partition pruning for queries that filter by year, and lets a batch that looks up its
orders skip row groups outside their ID range.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from tillhouse.operators.history import prune_history
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.schemas import WH_FACT
from tillhouse.sources.store import Load, DataFrameFactory, Snapshot

YEAR_PARTITION_COLUMN = "order_year"


def partition_by_year(lines: DataFrame) -> DataFrame:
    """Add ``YEAR_PARTITION_COLUMN`` and sort within partitions, ready for a partitioned write."""
    return lines.withColumn(
        YEAR_PARTITION_COLUMN, year("order_date")
    ).sortWithinPartitions(YEAR_PARTITION_COLUMN, "order_id")


def year_of(folder: str) -> int | None:
    """Parse the order year from a partition path. None means the folder may contain any year."""
    match = re.search(f"/{YEAR_PARTITION_COLUMN}=(-?[0-9]+)$", folder)
    return int(match[1]) if match else None


def get_partition_folders(snapshot: Snapshot, years: Collection[int]) -> list[str]:
    """Return the fact table folders that may contain rows for the given order years."""
    return [
        folder
        for folder in snapshot.folders("wh_fact")
        if year_of(folder) in (None, *years)
    ]


def add_lines(
    load: Load, lines: DataFrameFactory, instead_of: Collection[str] = ()
) -> DataFrame:
    """Write lines to new year partition folders and return them. Existing files are unchanged."""
    return load.append(
        "wh_fact", lambda: partition_by_year(lines()), YEAR_PARTITION_COLUMN, instead_of
    )


def delete_fact_lines(load: Load, lines_to_delete: DataFrame) -> None:
    """Delete fact rows by ``fact_key``, rewriting only the affected folders."""
    if lines_to_delete.isEmpty():
        return
    delete_keys = {"fact_key": lines_to_delete.select("fact_key")}
    keys_with_paths = load.read("wh_fact").select("fact_key", "_metadata.file_path")
    matched = lookup_join(
        prune_history(keys_with_paths, lines_to_delete, "fact_key"),
        delete_keys,
        "left_semi",
    )
    uris = matched.select("file_path").distinct().collect()
    files = {unquote(urlsplit(uri).path) for (uri,) in uris}
    paths = files | {file.rpartition("/")[0] for file in files}
    paths |= {path.rpartition(f"/{YEAR_PARTITION_COLUMN}=")[0] for path in paths}
    affected_folders = [
        folder
        for folder in load.folders("wh_fact")
        if load.files.without_scheme(folder) in paths
    ]
    if affected_folders:
        add_lines(
            load,
            lambda: lookup_join(
                load.scan(affected_folders, WH_FACT), delete_keys, "left_anti"
            ),
            affected_folders,
        )
