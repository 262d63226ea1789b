"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet folder in place leaves a partial table if the job fails. Instead, a load
writes each table to a new subfolder, then adds one small commit file that lists the current
folders. A table consists of exactly the rows in its folders, and nothing is ever deleted::

    root/wh_fact/00000002-1f0c93ab/      data written by the second load
    root/_commits/00000002.json          the folders of each table after that load
    root/_steps/<load>/wh_fact.json      marker that lets a restart skip a completed step
    root/order_lines.parquet             unversioned table, read if no commit has that name

Tables for external consumers are written by :mod:`tillhouse.sources.published` instead.
"""

from __future__ import annotations

import copy
import hashlib
import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import __version__
from tillhouse.operators.frames import row_counts, create_small_df
from tillhouse.session import scratch_path
from tillhouse.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

DataFrameFactory = Callable[[], DataFrame]


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a short hash that identifies the current state of the given files and folders."""
    signatures = [
        [path, *HadoopFileSystem(spark, path).signature(path)] for path in paths
    ]
    return hashlib.sha256(json.dumps(signatures).encode()).hexdigest()[:16]


class Snapshot:
    """A view of a store's tables as of its latest commit, isolated from later loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, str(root))
        self.root = self.files.absolute(str(root))
        self.version = self._latest_version()
        manifest = (
            self.files.read_json(self._commit_file(self.version))
            if self.version
            else {}
        )
        self.tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.properties: dict[str, Any] = manifest.get("properties", {})

    def has(self, name: str) -> bool:
        return name in self.tables or self.files.exists(f"{self.root}/{name}.parquet")

    def folders(self, name: str) -> list[str]:
        """Return the data paths of a table."""
        if name not in self.tables:
            return [f"{self.root}/{name}.parquet"]
        return [self._locate(folder) for folder in self.tables[name]["folders"]]

    def names(self) -> list[str]:
        """Return all table names, including unversioned tables."""
        unversioned = (
            name for name in self.files.names(self.root) if name.endswith(".parquet")
        )
        return sorted(
            {*self.tables, *(name.removesuffix(".parquet") for name in unversioned)}
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with the given schema, or with all of its columns by default."""
        if schema is None and name in self.tables:
            schema = StructType.fromJson(self.tables[name]["schema"])
        return self.scan(self.folders(name), schema)

    def scan(self, folders: Collection[str], schema: StructType | None) -> DataFrame:
        """Read a subset of a table's folders."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return (
            reader.parquet(*folders)
            if folders
            else create_small_df(self.spark, [], schema)
        )

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return self.scan(self.folders(name) if self.has(name) else [], schema)

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Return the row count of each of the given tables."""
        return row_counts({name: self.read(name) for name in names})

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders left by earlier or interrupted loads.

        They are safe to delete only while no reader or load is active.
        """
        unreferenced = []
        for name, table in self.tables.items():
            referenced = {
                "/".join(folder.split("/")[:2]) for folder in table["folders"]
            }
            existing = (
                f"{name}/{folder}" for folder in self.files.names(f"{self.root}/{name}")
            )
            unreferenced += [
                self._locate(folder) for folder in existing if folder not in referenced
            ]
        return unreferenced

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _locate(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self.root}/{folder}"


class Load(Snapshot):
    """A transactional job run. It reads its own writes; others see them after :meth:`commit`.

    Data is passed as DataFrame factories, so a restart of the same ``job`` on the same ``inputs``
    can skip the steps that the interrupted run completed. ``root`` defaults to a new folder
    under ``spark.checkpoint.dir``. The caller must ensure that a store has only one writer
    at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        job: str,
        inputs: Iterable[str] = (),
    ):
        super().__init__(spark, root or scratch_path(spark, job))
        self.job = job
        self.input_id = fingerprint(spark, inputs)

    def write(
        self, name: str, rows: DataFrameFactory, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return the written data.

        The ``partition_by`` column determines each row's subfolder and is dropped from the schema.
        """
        self.tables[name] = self._step(name, name, rows, partition_by)
        return self.read(name)

    def append(
        self,
        name: str,
        rows: DataFrameFactory,
        partition_by: str | None = None,
        instead_of: Collection[str] = (),
    ) -> DataFrame:
        """Append rows to a table and return them, replacing any folders in ``instead_of``."""
        added = self._step(
            name, f"{name}-rewritten" if instead_of else name, rows, partition_by
        )
        table = self.tables.get(name, {**added, "folders": []})
        retained = [
            folder
            for folder in table["folders"]
            if self._locate(folder) not in instead_of
        ]
        self.tables[name] = {**added, "folders": retained + added["folders"]}
        folders = [self._locate(folder) for folder in added["folders"]]
        return self.scan(folders, StructType.fromJson(added["schema"]))

    def start_from(self, source: Snapshot, name: str, schema: StructType) -> None:
        """Register a table that is not tracked yet, from this store or else from ``source``.

        Its files are referenced in place, not copied.
        """
        if name not in self.tables:
            folders = (self if self.has(name) else source).folders(name)
            manifest_paths = [
                folder.removeprefix(f"{self.root}/") for folder in folders
            ]
            self.tables[name] = {
                "folders": manifest_paths,
                "schema": schema.jsonValue(),
            }

    def empty(self, name: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing one."""
        self.tables[name] = {"folders": [], "schema": schema.jsonValue()}

    def drop(self, *names: str) -> None:
        """Drop tables from the next commit."""
        for name in names:
            self.tables.pop(name, None)

    def frozen(self) -> Snapshot:
        """Return a snapshot of the current tables, isolated from this load's later writes."""
        snapshot = copy.copy(self)
        snapshot.tables = dict(self.tables)
        return snapshot

    def commit(self, **properties: Any) -> None:
        """Commit all pending writes. A load can commit more than once."""
        self.properties = {**self.properties, **properties}
        manifest = {"tables": self.tables, "properties": self.properties}
        self.files.create_json(self._commit_file(self.version + 1), manifest)
        self.version += 1
        log.info("%s committed version %d of %s", self.job, self.version, self.root)

    def abandon(self) -> None:
        """Roll back uncommitted writes so that a restart does not reuse them."""
        committed = Snapshot(self.spark, self.root)
        self.tables, self.properties = committed.tables, committed.properties
        self.commit()

    def _step(
        self, name: str, step: str, rows: DataFrameFactory, partition_by: str | None
    ) -> dict:
        run_id = f"{self.version + 1:08d}-{self.job}-{__version__}-{self.input_id}"
        marker_path = f"{self.root}/_steps/{run_id}/{step}.json"
        if self.files.exists(marker_path):
            log.info("%s keeps %s from a stopped run", self.job, name)
            return self.files.read_json(marker_path)
        df = rows()
        folders = [folder := f"{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"]
        df.write.parquet(self._locate(folder), partitionBy=partition_by)
        if partition_by:
            folders = [
                f"{folder}/{partition}"
                for partition in self.files.names(self._locate(folder))
            ]
            df = df.drop(partition_by)
        metadata = {"folders": folders, "schema": df.schema.jsonValue()}
        self.files.create_json(marker_path, metadata)
        return metadata
