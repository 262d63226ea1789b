"""Exact quartiles for groups of any size.

Spark's ``percentile`` collects every distinct value of a group in one task. This module instead
counts each distinct value, range-partitions the counts, and sorts only the few partitions that
contain a quartile position.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, spark_partition_id, when

from tillhouse.functions.logic import any_of
from tillhouse.operators.frames import materialize, alias_columns

FENCE_FACTOR = Decimal("1.5")
# Maps each output column to its quartile number k, where p = k / 4.
_QUARTILES = {"q1": 1, "q3": 3}


def value_counts(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Count each non-null value per non-null group, returning (group, value, count) rows."""
    non_null = df.filter(col(group_col).isNotNull() & col(value_col).isNotNull())
    counts = non_null.groupBy(group_col, col(value_col).alias("value")).count()
    partitioned = counts.repartitionByRange(group_col, "value")
    return materialize(partitioned.withColumn("_range", spark_partition_id()))


def quartiles(counts: DataFrame, group_col: str) -> DataFrame:
    """Compute ``value_count``, ``q1`` and ``q3`` per group from :func:`value_counts` output.

    A quartile is at position p * (n - 1) of the sorted values, with linear interpolation. Decimal
    values give exact decimal quartiles.
    """
    n = col("value_count")
    positions = {}
    for name, quartile in _QUARTILES.items():
        positions[f"{name}_below"] = shiftright((n - 1) * quartile, 2)
        positions[f"{name}_above"] = shiftright((n - 1) * quartile + 3, 2)

    group_window = Window.partitionBy(group_col)
    ranges = counts.groupBy(group_col, "_range").agg(F.sum("count").alias("_size"))
    ranges = ranges.withColumns(
        {
            "_start": F.sum("_size").over(group_window.orderBy("_range"))
            - col("_size"),
            "value_count": F.sum("_size").over(group_window),
        }
    )
    target_ranges = ranges.filter(
        any_of(
            _in_range(pos, col("_start"), col("_size")) for pos in positions.values()
        )
    )

    range_window = Window.partitionBy(group_col, "_range").orderBy("value")
    value_offsets = counts.join(target_ranges, [group_col, "_range"]).withColumn(
        "_start", col("_start") + F.sum("count").over(range_window) - col("count")
    )
    bound_exprs = {
        name: F.max(when(_in_range(pos, col("_start"), col("count")), col("value")))
        for name, pos in positions.items()
    }
    bounds = value_offsets.groupBy(group_col, "value_count").agg(
        *alias_columns(bound_exprs)
    )
    return bounds.select(
        group_col,
        "value_count",
        *(_interpolate_quartile(name, n) for name in _QUARTILES),
    )


def with_fences(df: DataFrame, factor: Decimal = FENCE_FACTOR) -> DataFrame:
    """Add Tukey fences at ``factor`` interquartile ranges below ``q1`` and above ``q3``."""
    margin = (col("q3") - col("q1")) * lit(factor)
    return df.withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )


def _in_range(position: Column, start: Column, size: Column) -> Column:
    return (position >= start) & (position < start + size)


def _interpolate_quartile(name: str, n: Column) -> Column:
    lower = col(f"{name}_below")
    upper = col(f"{name}_above")
    fraction = ((n - 1) * _QUARTILES[name] % 4).cast("decimal(1,0)") * lit(
        Decimal("0.25")
    )
    return (lower + (upper - lower) * fraction).alias(name)
