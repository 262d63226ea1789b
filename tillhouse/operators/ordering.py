"""Row numbers, running totals and ntiles for groups too large for a single task.

A window function shuffles each group to one task. These operators instead range-partition the
rows, number each partition locally, and collect only the partition sizes to compute each
partition's offset.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)

from tillhouse.operators.frames import materialize, alias_columns, create_small_df
from tillhouse.operators.joins import (
    hot_key_condition_from_counts,
    estimate_hot_key_condition,
)
from tillhouse.sources.schemas import LONG, columns

# monotonically_increasing_id stores the partition id above this many row counter bits.
_ROW_BITS = 33


def with_global_positions(
    df: DataFrame,
    order_by: Sequence[Column | str] = (),
    within: str | None = None,
    running: str | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` by ``order_by`` (arbitrary if empty) and the group's ``list_size``.

    ``within`` names a low-cardinality column whose groups are numbered independently.
    ``running`` names a non-null column to sum into ``running_total`` and ``list_total``.
    """
    group_cols = [within] if within else []
    if order_by:
        df = df.orderBy(*group_cols, *order_by)
    elif within:
        df = df.sortWithinPartitions(within)
    # Materialize because recomputation could sample different range boundaries.
    indexed = materialize(df.withColumn("_id", monotonically_increasing_id()))
    indexed = indexed.withColumns(
        {
            "_range": shiftright("_id", _ROW_BITS),
            "_list": col(within) if within else lit(0),
        }
    )
    offsets = _compute_partition_offsets(indexed, running)
    join_condition = (col("_range") == col("_of_range")) & col("_list").eqNullSafe(
        col("_of_list")
    )
    joined = indexed.join(broadcast(offsets), join_condition)
    new_cols = {"position": col("_id") + col("_shift"), "list_size": col("_size")}
    if running:
        window = Window.partitionBy("_range", "_list").orderBy("_id")
        new_cols["running_total"] = col("_total_before") + F.sum(running).over(window)
        new_cols["list_total"] = col("_total")
    return joined.select(*df.columns, *alias_columns(new_cols))


def with_row_numbers(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    output_col: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number per ``key``. Ties in ``order_by`` are broken nondeterministically.

    Regular keys use a window function; hot keys are range-partitioned. Pass ``key_counts`` with
    the ``count`` of each key to skip sampling for hot keys.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("bigint")
    )
    is_hot = (
        estimate_hot_key_condition(df, key)
        if key_counts is None
        else hot_key_condition_from_counts(key_counts, key)
    )
    if is_hot is None:
        return df.withColumn(output_col, row_number)
    # Break ties by source partition so that exact duplicates can be split across ranges.
    hot_df = df.filter(is_hot).withColumn("_source", spark_partition_id())
    numbered_hot_df = with_global_positions(hot_df, [*order_by, "_source"], within=key)
    regular_df = df.filter(~is_hot).withColumn(output_col, row_number)
    return regular_df.unionByName(
        numbered_hot_df.select(*df.columns, col("position").alias(output_col))
    )


def with_ntiles(
    df: DataFrame,
    id_col: str,
    sort_keys: Mapping[str, Column],
    num_buckets: int = 5,
    skip_nulls: bool = False,
) -> DataFrame:
    """Add one ``ntile`` column per numeric sort key, using a single distributed sort.

    Rows are sorted ascending, nulls first, with ties broken by the unique ``id_col``. Bucket
    sizes differ by at most one, with larger buckets first. With ``skip_nulls``, a row with a
    null sort key is excluded from that ranking and gets a null ntile.
    """
    unpivoted = df.unpivot(df.columns, alias_columns(sort_keys), "_score", "_key")
    if skip_nulls:
        unpivoted = unpivoted.filter(col("_key").isNotNull())
    ranked = with_global_positions(unpivoted, ["_key", id_col], within="_score")
    ranked = ranked.withColumn(
        "_run", _ntile_for_position(col("position"), col("list_size"), num_buckets)
    )
    scores = {
        name: F.max(when(col("_score") == name, col("_run"))) for name in sort_keys
    }
    return ranked.groupBy(*df.columns).agg(*alias_columns(scores))


def fill_gaps(
    df: DataFrame,
    key: str,
    step: str,
    first: Column,
    last: Column,
    zeros: Sequence[str],
) -> DataFrame:
    """Add missing rows so every ``key`` has each integer ``step`` from ``first`` to ``last``.

    ``df`` must have at most one row per key and step, all within that range. Added rows have 0
    in the ``zeros`` columns. Steps are days or months, so each key's rows fit in one task.
    """
    window = Window.partitionBy(key).orderBy(step)
    intervals = df.withColumns({"_first": first, "_last": last}).withColumns(
        {
            "_first": when(lag(step).over(window).isNull(), col("_first")).otherwise(
                col(step)
            ),
            "_last": coalesce(lead(step).over(window) - 1, "_last"),
        }
    )
    exploded = intervals.withColumn("_step", explode(sequence("_first", "_last")))
    values = {
        name: when(col("_step") == col(step), col(name)).otherwise(0) for name in zeros
    }
    return exploded.withColumns({**values, step: col("_step")}).select(df.columns)


def _compute_partition_offsets(indexed: DataFrame, running: str | None) -> DataFrame:
    """Compute each group's starting offsets in each partition: about one row per partition."""
    subtotal = F.sum(running) if running else lit(0).cast("bigint")
    stats = indexed.groupBy("_range", "_list").agg(F.min("_id"), count("*"), subtotal)
    group_counts = defaultdict(int)
    group_totals = defaultdict(int)
    offsets = []
    for partition_id, group, first_id, size, total in sorted(
        stats.collect(), key=lambda row: row[0]
    ):
        offsets.append(
            (
                partition_id,
                group,
                group_counts[group] + 1 - first_id,
                group_totals[group],
            )
        )
        group_counts[group] += size
        group_totals[group] += total
    total_type = stats.schema[-1].dataType
    schema = columns(
        _of_range=LONG,
        _of_list=stats.schema["_list"].dataType,
        _shift=LONG,
        _total_before=total_type,
        _size=LONG,
        _total=total_type,
    )
    rows = [
        (*offset, group_counts[offset[1]], group_totals[offset[1]])
        for offset in offsets
    ]
    return create_small_df(indexed.sparkSession, rows, schema)


def _ntile_for_position(position: Column, size: Column, num_buckets: int) -> Column:
    """Return the ntile of a position: one plus the number of buckets that end before it."""
    base_size = call_function("div", size, lit(num_buckets))
    remainder = size % num_buckets
    bucket_ends = (
        base_size * i + least(remainder, lit(i)) for i in range(1, num_buckets)
    )
    return sum(((position > end).cast("int") for end in bucket_ends), lit(1))
