"""Helpers for count reports that return a fixed set of rows, even for empty input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if

from tillhouse.operators.frames import alias_columns, create_small_df
from tillhouse.sources.schemas import TEXT, columns


def count_by_condition(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str, count_col: str
) -> DataFrame:
    """Return each condition's name, matching row count and total ``row_count`` in one pass."""
    counts = {name: count_if(condition) for name, condition in conditions.items()}
    totals = df.agg(count("*").alias("row_count"), *alias_columns(counts))
    return totals.unpivot("row_count", list(conditions), label_col, count_col)


def fill_missing_labels(report: DataFrame, **labels: Iterable[str]) -> DataFrame:
    """Add missing label rows to ``report``, with 0 in count columns and null elsewhere.

    Each keyword names a label column and gives its value in each expected row.
    """
    rows = list(zip(*labels.values(), strict=True))
    expected = create_small_df(
        report.sparkSession, rows, columns(**dict.fromkeys(labels, TEXT))
    )
    count_cols = [name for name, data_type in report.dtypes if data_type == "bigint"]
    return expected.join(report, list(labels), "left").fillna(0, count_cols)
