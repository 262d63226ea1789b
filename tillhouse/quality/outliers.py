"""Interquartile range (IQR) outlier detection. Outliers are counted and flagged, never removed."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from tillhouse.functions.amounts import finite_or_null
from tillhouse.functions.logic import any_of
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.quantiles import (
    FENCE_FACTOR,
    quartiles,
    value_counts,
    with_fences,
)
from tillhouse.quality.tallies import fill_missing_labels
from tillhouse.sources.schemas import AMOUNT_TYPES

LINE_MEASURES = ("quantity", *AMOUNT_TYPES)
STAGED_MEASURES = (*LINE_MEASURES, "delivery_time")
# Values within this distance of a fence are not outliers, to allow for floating-point error.
TOLERANCE = 1e-9


def iqr_fences(
    staged: DataFrame,
    measures: Sequence[str] = STAGED_MEASURES,
    factor: Decimal = FENCE_FACTOR,
) -> DataFrame:
    """Compute exact quartiles, IQR fences, and low and high outlier counts for each measure."""
    counts = _measure_counts(staged, measures)
    fences = with_fences(quartiles(counts, "measure"), factor)
    is_low, is_high = _outside_fences(
        col("value"), col("lower_fence"), col("upper_fence")
    )
    # Safe to broadcast: there is only one row per measure.
    joined = counts.join(broadcast(fences), "measure")
    report = joined.groupBy(fences.columns).agg(
        F.sum(when(is_low, col("count"))).alias("low_outliers"),
        F.sum(when(is_high, col("count"))).alias("high_outliers"),
    )
    return fill_missing_labels(report, measure=measures)


def flag_outliers(
    lines: DataFrame,
    measures: Sequence[str] = LINE_MEASURES,
    factor: Decimal = FENCE_FACTOR,
) -> DataFrame:
    """Return per-measure and overall outlier flags for every line. Applying them needs no shuffle."""
    fences = with_fences(quartiles(_measure_counts(lines, measures), "measure"), factor)
    flags = {f"{name}_outlier": lit(False) for name in measures}
    for fence in fences.collect():
        is_low, is_high = _outside_fences(
            _as_finite_double(fence.measure), fence.lower_fence, fence.upper_fence
        )
        flags[f"{fence.measure}_outlier"] = coalesce(is_low | is_high, lit(False))
    flagged = lines.select("row_id", "order_id", *alias_columns(flags))
    return flagged.withColumn("is_outlier", any_of(map(col, flags)))


def approximate_fences(
    lines: DataFrame,
    group_column: str = "sub_category",
    accuracy: int = 1_000,
    factor: Decimal = FENCE_FACTOR,
) -> DataFrame:
    """Estimate quartiles and IQR fences per group and amount column using mergeable sketches.

    Each quartile is an actual value in the group, with a relative rank error of at most 1 / ``accuracy``.
    """
    summaries = (
        struct(
            lit(name).alias("measure"),
            count(_as_finite_double(name)).alias("value_count"),
            percentile_approx(_as_finite_double(name), [0.25, 0.75], accuracy).alias(
                "quartiles"
            ),
        )
        for name in AMOUNT_TYPES
    )
    per_group = lines.groupBy(group_column).agg(array(*summaries).alias("summaries"))
    estimates = per_group.select(group_column, inline("summaries")).select(
        group_column,
        "measure",
        "value_count",
        get("quartiles", 0).alias("q1"),
        get("quartiles", 1).alias("q3"),
    )
    return with_fences(estimates.filter(col("value_count") > 0), factor)


def _as_finite_double(name: str) -> Column:
    return finite_or_null(col(name).cast("double"))


def _measure_counts(lines: DataFrame, measures: Sequence[str]) -> DataFrame:
    values = lines.select(*(_as_finite_double(name).alias(name) for name in measures))
    return value_counts(
        values.unpivot([], list(measures), "measure", "value"), "measure", "value"
    )


def _outside_fences(
    value: Column, lower: Column | float, upper: Column | float
) -> tuple[Column, Column]:
    return value < lower - TOLERANCE, value > upper + TOLERANCE
