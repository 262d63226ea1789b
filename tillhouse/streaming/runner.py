"""Run a function on each micro-batch of a file stream with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.operators.frames import short_lived_work
from tillhouse.sources.inputs import as_export_lines, export_paths
from tillhouse.sources.schemas import EXPORT_FILE, ORDER_FEED
from tillhouse.sources.store import Load, Snapshot
from tillhouse.warehouse.layout import add_lines

# Compact each table's small folders into one after this many micro-batches, so the folder count
# scales with table size rather than with how long the stream has been running.
BATCHES_PER_MERGE = 50
SMALL_FOLDER_BYTES = 256 * 2**20


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a file stream.

    By default the stream processes all available files and stops. With an ``interval`` such as
    ``"1 minute"`` it polls for new files until it is stopped. Each micro-batch is limited to
    ``max_bytes`` of input, or to ``max_files`` files if that is set.
    """

    interval: str | None = None
    max_bytes: int = 64 * 2**30
    max_files: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        if self.max_files:
            return spark.readStream.option("maxFilesPerTrigger", self.max_files)
        return spark.readStream.option("maxBytesPerTrigger", self.max_bytes)


def read_feed(source: Snapshot, names: Iterable[str], pace: Pace) -> DataFrame:
    """Stream only the given order feed columns, as Spark cannot prune inside ``foreachBatch``."""
    return _read_table(
        source, "order_feed", StructType([ORDER_FEED[name] for name in names]), pace
    )


def read_export_lines(source: Snapshot, pace: Pace) -> DataFrame:
    """Stream CSV export lines from the ``export_file`` table, falling back to the raw files."""
    if source.has("export_file"):
        return _read_table(source, "export_file", EXPORT_FILE, pace)
    return as_export_lines(pace.reader(source.spark).text(*export_paths(source)))


def run_stream(
    stream_df: DataFrame,
    load: Load,
    batch_fn: Callable[[DataFrame, int], None],
    pace: Pace,
) -> None:
    """Call ``batch_fn`` with each micro-batch and its ID, then commit its writes to ``load``.

    On restart, Spark replays the last batch. It is skipped if already committed and processed
    otherwise, so no row is lost or applied twice.
    """
    last_batch_key = f"{load.job}.last_batch"
    load.commit()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > load.properties.get(last_batch_key, -1):
            with short_lived_work(load.spark):
                batch_fn(batch_df, batch_id)
            load.commit(**{last_batch_key: batch_id})
            if (batch_id + 1) % BATCHES_PER_MERGE == 0:
                _compact_small_folders(load)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{load.root}/_streams/{load.job}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _compact_small_folders(load: Load) -> None:
    def is_compactable(table: str, folder: str) -> bool:
        is_in_table_dir = folder.startswith(f"{load.root}/{table}/")
        return is_in_table_dir and load.files.size(folder) < SMALL_FOLDER_BYTES

    for table in list(load.tables):
        small_folders = list(
            takewhile(partial(is_compactable, table), reversed(load.folders(table)))
        )
        if len(small_folders) > 1:
            add = (
                partial(add_lines, load)
                if table == "wh_fact"
                else partial(load.append, table)
            )
            add(
                partial(load.scan, small_folders, load.read(table).schema),
                instead_of=small_folders,
            )
    load.commit()


def _read_table(
    source: Snapshot, table: str, schema: StructType, pace: Pace
) -> DataFrame:
    """Stream the Parquet files of a plain table in the source folder."""
    (path,) = source.folders(table)
    if not source.files.is_folder(path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    return pace.reader(source.spark).schema(schema).parquet(path)
