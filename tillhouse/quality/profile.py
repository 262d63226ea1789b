"""Column profiling for source order lines: null counts, cardinality, date ranges and key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    isnan,
    lit,
    stack,
    when,
)

from tillhouse.functions.dates import date_column
from tillhouse.quality.tallies import count_by_condition, fill_missing_labels
from tillhouse.sources.schemas import DATE_COLUMNS

BUSINESS_KEYS = ("product_id", "customer_id", "order_id", "row_id")
SKEW_PRONE_COLUMNS = ("customer_id", "product_id", "order_id", "city")


def null_counts(lines: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column. Empty strings do not count as missing."""
    null_conditions = {
        name: _nan_to_null(name, dtype).isNull() for name, dtype in lines.dtypes
    }
    counts = count_by_condition(lines, null_conditions, "column_name", "null_count")
    return counts.select("column_name", "row_count", "null_count")


def column_profile(lines: DataFrame) -> DataFrame:
    """Compute exact non-null, distinct and top-value counts per column, and flag constant columns."""
    profile = (
        _count_value_frequencies(lines, lines.columns)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("value_count"),
            count("*").alias("distinct_count"),
            F.max("count").alias("top_count"),
        )
    )
    full_profile = fill_missing_labels(profile, column_name=lines.columns)
    return full_profile.withColumn("is_constant", col("distinct_count") <= 1)


def key_duplication(lines: DataFrame, keys: Sequence[str] = BUSINESS_KEYS) -> DataFrame:
    """Count the non-null, distinct and duplicated values of each business key."""
    summary = (
        _count_value_frequencies(lines, keys)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("value_count"),
            count("*").alias("distinct_count"),
            count_if(col("count") > 1).alias("repeated_keys"),
        )
    )
    return fill_missing_labels(summary, column_name=keys)


def date_range(lines: DataFrame) -> DataFrame:
    """Return the latest and earliest order and ship dates, ignoring unparseable values."""
    dates = lines.select(
        *(date_column(lines, name).alias(name) for name in DATE_COLUMNS)
    )
    aggregates = {"maximum": F.max, "minimum": F.min}
    return dates.agg(
        *(
            agg(name).alias(f"{prefix}_{name}")
            for name in DATE_COLUMNS
            for prefix, agg in aggregates.items()
        )
    )


def dominant_values(
    lines: DataFrame,
    columns: Sequence[str] = SKEW_PRONE_COLUMNS,
    min_share: float = 0.002,
) -> DataFrame:
    """Find heavy hitters: values in at least ``min_share`` of a column's non-null rows.

    Uses frequent-item sketches in a single pass, without shuffling the raw values. The count error
    is below ``min_share`` / 4 of the rows, so a cutoff of 0.75 * ``min_share`` includes every heavy
    hitter and excludes all values with a share below ``min_share`` / 2.
    """
    max_tracked = round(20 / min_share)
    top_k = round(2 / min_share)
    values = lines.unpivot([], list(columns), "column_name", "value").dropna()
    # Aggregate in two stages so that no single task merges the sketches of all input partitions.
    partial_sketches = values.groupBy(
        "column_name", expr("spark_partition_id() div 256")
    ).agg(
        expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
        count("*").alias("value_count"),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("value_count").alias("value_count"),
    )
    top_values = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    estimates = merged_sketches.select(
        "column_name", top_values.alias("key_value", "estimated_lines"), "value_count"
    )
    return estimates.filter(
        col("estimated_lines") >= col("value_count") * 0.75 * min_share
    )


def _nan_to_null(name: str, dtype: str) -> Column:
    return when(~isnan(name), col(name)) if dtype == "double" else col(name)


def _count_value_frequencies(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each non-missing value in the given columns with one scan and one shuffle.

    Each data type is unpivoted into its own value column to avoid casting numbers to strings.
    """
    dtypes = dict(lines.dtypes)
    distinct_types = sorted({dtypes[name] for name in columns})
    typed_nulls = {dtype: lit(None).cast(dtype) for dtype in distinct_types}
    stack_args = []
    for name in columns:
        values_by_type = {**typed_nulls, dtypes[name]: _nan_to_null(name, dtypes[name])}
        stack_args += [lit(name), *values_by_type.values()]
    value_columns = [f"value_{index}" for index in range(len(distinct_types))]
    stacked = lines.select(
        stack(lit(len(columns)), *stack_args).alias("column_name", *value_columns)
    )
    return (
        stacked.dropna(how="all", subset=value_columns).groupBy(stacked.columns).count()
    )
