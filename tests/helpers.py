"""Test helpers for running reference SQL on DuckDB and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillhouse.operators.joins import HOT_KEY_ROWS
from tillhouse.sources.store import Load


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def simulate_large_data(spark: SparkSession):
    """Force large-data code paths: no auto-broadcast, multiple partitions, low hot-key threshold."""
    return settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            HOT_KEY_ROWS: "20",
        },
    )


class Stop(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_at_commit(number: int = 1, happens: bool = False) -> Iterator[None]:
    """Raise ``Stop`` just before a job's n-th commit, or just after it if ``happens`` is true."""
    original_commit = Load.commit
    call_counter = count(1)

    def failing_commit(load: Load, **properties) -> None:
        should_fail = next(call_counter) == number
        if happens or not should_fail:
            original_commit(load, **properties)
        if should_fail:
            raise Stop

    with patch.object(Load, "commit", failing_commit):
        yield


@contextmanager
def watch_writes(stop_at: str | None = None, after: int = 0) -> Iterator[list[str]]:
    """Capture the names of the tables that jobs write; work tables are recorded as ``work``.

    Once ``stop_at`` has been written ``after`` times, its next write raises ``Stop`` after the
    files are written but before the write is recorded.
    """
    original_write = DataFrameWriter.parquet
    written_tables = []

    def write_spy(writer: DataFrameWriter, path: str, **options) -> None:
        original_write(writer, path, **options)
        table = re.sub("(/[0-9]{8})?-[0-9a-f]{8,}$", "", path).rpartition("/")[2]
        if table == stop_at and written_tables.count(table) >= after:
            raise Stop
        written_tables.append(table)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        yield written_tables


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watch_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write, including work tables."""
    original_write = DataFrameWriter.parquet
    plans = []

    def write_spy(writer: DataFrameWriter, path: str, **options) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        yield plans


@contextmanager
def watch_reads(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every ``count`` and ``collect``, with untruncated paths."""
    df_class = type(spark.range(0))
    original_collect, plans = df_class.collect, []

    def collect_spy(df: DataFrame) -> list:
        plans.append(get_physical_plan(df))
        return original_collect(df)

    def count_spy(df: DataFrame) -> int:
        return collect_spy(df.groupBy().count())[0][0]

    with (
        settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}),
        patch.multiple(df_class, collect=collect_spy, count=count_spy),
    ):
        yield plans


def query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(record.values()) for record in collect_dicts(result)]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ignore: Iterable[str] = (),
) -> None:
    """Assert equal column names, types and rows, ignoring order; compare doubles to nine digits."""
    left, right = (
        _normalize_table(result, set(ignore)) for result in (actual, expected)
    )
    assert _column_types(left) == _column_types(right)
    assert left.num_rows == right.num_rows
    columns = sorted(
        left.column_names,
        key=lambda name: (_column_types(left)[name] == "double", name),
    )
    for got, wanted in zip(
        _sorted_rows(left, columns), _sorted_rows(right, columns), strict=True
    ):
        if got != wanted:
            assert all(map(_is_close, got, wanted)), f"{columns}:\n{got}\n{wanted}"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, sql: str, ignore: Iterable[str] = ()
) -> None:
    assert_same_rows(result, query(data_dir, sql), ignore)


def _normalize_table(result: DataFrame | pa.Table, ignore: set[str]) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.drop_columns([name for name in table.column_names if name in ignore])
    for index, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            table = table.set_column(
                index, field.name, table[index].cast(pa.timestamp("us"))
            )
    return table


def _column_types(table: pa.Table) -> dict[str, str]:
    return {
        f.name: "list" if pa.types.is_list(f.type) else str(f.type)
        for f in table.schema
    }


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    rows = zip(*(table[name].to_pylist() for name in columns), strict=True)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
