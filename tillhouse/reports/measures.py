"""Aggregation helpers shared across reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.amounts import PROFIT_TOTAL_TYPE, SALES_TOTAL_TYPE
from tillhouse.operators.joins import aggregate_star_join
from tillhouse.warehouse.star import Warehouse


def aggregate_fact(
    warehouse: Warehouse,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    how: str = "inner",
) -> DataFrame:
    """Compute fact sums and counts, grouped by fact columns, dimension columns or ``order_year``."""
    return aggregate_star_join(
        warehouse.lines, warehouse.attributes(*group_cols), group_cols, measures, how
    )


def sales_and_profit(
    warehouse: Warehouse, *group_cols: str, how: str = "inner"
) -> DataFrame:
    """Return ``total_sales`` and ``total_profit`` grouped by ``group_cols``."""
    return cast_totals(
        aggregate_fact(warehouse, group_cols, sales_and_profit_sums(), how)
    )


def sales_and_profit_sums() -> dict[str, Column]:
    return {"total_sales": F.sum("sales"), "total_profit": F.sum("profit")}


def cast_totals(df: DataFrame) -> DataFrame:
    """Cast ``total_sales`` and ``total_profit`` to fixed types, as each sum widens the precision."""
    types = {"total_sales": SALES_TOTAL_TYPE, "total_profit": PROFIT_TOTAL_TYPE}
    return df.withColumns(
        {name: col(name).cast(data_type) for name, data_type in types.items()}
    )


def sum_and_count_aggs(*names: str) -> dict[str, Column]:
    """Build ``<name>_sum`` and ``<name>_count`` per column. Unlike a mean, these are additive."""
    agg_funcs = {"sum": F.sum, "count": count}
    return {
        f"{name}_{suffix}": func(name)
        for name in names
        for suffix, func in agg_funcs.items()
    }


def join_known_customers(
    df: DataFrame, warehouse: Warehouse, *attributes: str
) -> DataFrame:
    """Inner join to the customer dimension, adding ``attributes`` and dropping unmatched rows.

    ``df`` is expected to be pre-aggregated to roughly one row per customer and day at most.
    """
    return df.join(
        warehouse.customer.select("customer_key", *attributes), "customer_key"
    )
