"""Helpers for creating, combining, sizing and materializing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import StructType

from tillhouse.session import scratch_path
from tillhouse.sources.files import HadoopFileSystem

_temp_paths: ContextVar[list[str]] = ContextVar("short_lived")


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow to avoid Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(values), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its mapping key."""
    return [column.alias(name) for name, column in columns.items()]


def row_counts(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each DataFrame in a single action. Parquet tables need no column reads."""
    counts = (df.agg(lit(name).alias("name"), count("*")) for name, df in dfs.items())
    return dict(union_all(counts).collect())


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, into a table under ``spark.checkpoint.dir``, and read that.

    This cuts the lineage and survives the loss of executors. Unlike a checkpoint, the table is
    compressed, is read by column and has a known size, which decides whether it is broadcast.
    It is removed when the application ends.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "work")
    rows.write.parquet(path)
    HadoopFileSystem(spark, path).remove_on_exit(path)
    _temp_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_work(spark: SparkSession) -> Iterator[None]:
    """Delete this block's :func:`materialize` output when it ends, for long-running jobs."""
    paths: list[str] = []
    token = _temp_paths.set(paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in paths:
            HadoopFileSystem(spark, path).remove_early(path)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for a scan, an overestimate after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Whether ``rows`` stays within ``spark.sql.autoBroadcastJoinThreshold``."""
    limit = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= limit


def max_surrogate_key(rows: DataFrame, key: str) -> Column:
    """Return the maximum surrogate key, or 0 if there is none, as a scalar subquery."""
    return rows.agg(coalesce(F.max(key), lit(0))).scalar()
