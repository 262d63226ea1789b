"""Plain Parquet tables published at fixed paths for external consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import __version__
from tillhouse.session import scratch_path
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.store import DataFrameFactory


class Publication:
    """An output directory that stores the current rows of each table at ``root/name``.

    Tables are replaced with Spark's overwrite mode, which is not atomic: readers may see a partial
    table until Spark writes ``_SUCCESS``. ``root`` defaults to a new directory under
    ``spark.checkpoint.dir``. ``source_id`` identifies the version of the source data.
    """

    def __init__(self, spark: SparkSession, root: str | None, source_id: str = ""):
        self.spark = spark
        self.root = str(root or scratch_path(spark, "published")).rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self._receipt = f"_made_from_{__version__}_{source_id}"

    def has(self, name: str) -> bool:
        return self.files.exists(f"{self.root}/{name}")

    def is_current(self, name: str) -> bool:
        """Return whether :meth:`ensure` has fully written the table for this source version."""
        return self.has(f"{name}/{self._receipt}")

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return the written data.

        Raises ``FileExistsError`` if the directory contains anything other than a Parquet table.
        """
        path = f"{self.root}/{name}"
        for entry in self.files.names(path):
            if not entry.endswith(".parquet") and not entry.startswith(
                f"{partition_by}="
            ):
                raise FileExistsError(
                    f"{path} holds {entry}, so it is no published table"
                )
        df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
        if not self.files.names(path):
            # Write an empty file so that readers can still infer the schema.
            df.limit(0).write.parquet(path, mode="append")
        return self.spark.read.schema(df.schema).parquet(path)

    def ensure(
        self, name: str, build_df: DataFrameFactory, partition_by: str | None = None
    ) -> DataFrame:
        """Rebuild a table if it is missing or stale, and return it as external readers see it."""
        if not self.is_current(name):
            self.replace(name, build_df(), partition_by)
            self.files.create_json(f"{self.root}/{name}/{self._receipt}", {})
        return self.spark.read.parquet(f"{self.root}/{name}")
