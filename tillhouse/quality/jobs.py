"""Job entry points that run the data quality checks on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import conflicts, integrity, outliers, profile, rules
from tillhouse.sources.inputs import read_order_feed, read_order_lines
from tillhouse.sources.schemas import WAREHOUSE_TABLES
from tillhouse.warehouse.staging import stage
from tillhouse.warehouse.star import Warehouse


def dq_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the missing values in every column of the source order lines."""
    return profile.null_counts(read_order_lines(spark, source_dir))


def dq_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the source order lines to find columns that can be dropped."""
    return profile.column_profile(read_order_lines(spark, source_dir))


def dq_key_duplication(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the non-null and distinct counts of each business key."""
    return profile.key_duplication(read_order_lines(spark, source_dir))


def dq_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the earliest and latest order and ship dates, which bound the date dimension."""
    return profile.date_range(read_order_lines(spark, source_dir))


def approx_dominant_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate which customers, products, orders and cities account for a large share of lines."""
    return profile.dominant_values(read_order_lines(spark, source_dir))


def dq_invalid_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count negative quantities, negative delivery times and unparseable dates."""
    return rules.invalid_entries(read_order_lines(spark, source_dir))


def dq_negative_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the lines with negative profit and sum their losses."""
    return rules.negative_profit(read_order_lines(spark, source_dir))


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the lines with nulls in columns the warehouse requires."""
    return rules.find_missing_required(read_order_lines(spark, source_dir))


def dq_iqr_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts for each measure."""
    return outliers.iqr_fences(stage(read_order_lines(spark, source_dir)))


def dq_flag_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-measure outlier flags for every line."""
    return outliers.flag_outliers(read_order_lines(spark, source_dir))


def approx_iqr_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate quartiles and IQR fences per sub-category and amount column in a single pass."""
    return outliers.approximate_fences(read_order_lines(spark, source_dir))


def dq_dimension_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the locations, products and customers with conflicting attributes."""
    return conflicts.dimension_conflicts(read_order_lines(spark, source_dir))


def dq_reused_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the order IDs that span multiple customers, order dates or locations."""
    return conflicts.reused_order_ids(read_order_lines(spark, source_dir))


def dq_resent_order_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """List resent orders that differ from the versions already loaded."""
    fact = Warehouse.open(spark, source_dir).fact
    return conflicts.resent_order_drift(read_order_lines(spark, source_dir), fact)


def product_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the warehouse and source product IDs that refer to the same product."""
    product = Warehouse.open(spark, source_dir).product
    return conflicts.product_identity_groups(
        product, read_order_lines(spark, source_dir)
    )


def dq_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the fact rows and foreign key values with no matching dimension row."""
    warehouse = Warehouse.open(spark, source_dir)
    return integrity.count_foreign_key_orphans(warehouse.fact, warehouse)


def dq_orphan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the fact rows that reference a missing dimension row so they can be repaired."""
    warehouse = Warehouse.open(spark, source_dir)
    return integrity.orphan_lines(warehouse.fact, warehouse)


def dq_required_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the nulls in every warehouse column that is declared not null."""
    warehouse = Warehouse.open(spark, source_dir)
    return integrity.count_required_nulls(
        {name: warehouse.read(name) for name in WAREHOUSE_TABLES}
    )


def dq_derived_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the fact rows whose date keys or delivery time are inconsistent with their dates."""
    return integrity.count_derived_column_mismatches(
        Warehouse.open(spark, source_dir).fact
    )


def dq_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicates in the warehouse's unique keys and the order feed's line key."""
    warehouse = Warehouse.open(spark, source_dir)
    tables = {name: warehouse.read(name) for name in WAREHOUSE_TABLES}
    return integrity.count_duplicate_keys(
        {**tables, "order_feed": read_order_feed(spark, source_dir)}
    )


def dq_row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile row counts between the source order lines and the fact table a build produces."""
    return integrity.row_reconciliation(stage(read_order_lines(spark, source_dir)))
