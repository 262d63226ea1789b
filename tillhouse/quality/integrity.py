"""Star schema integrity checks. File storage does not enforce constraints, so violations are counted."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull, lit, when

from tillhouse.operators.frames import materialize, alias_columns, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.quality.tallies import count_by_condition, fill_missing_labels
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import DATE_COLUMNS, LINE_KEY, LOCATION_COLUMNS
from tillhouse.warehouse.calendar import DateRange
from tillhouse.warehouse.dimensions import LOCATION
from tillhouse.warehouse.fact import REJECTION_REASONS, derive_date_keys, validate_lines
from tillhouse.warehouse.star import Warehouse

# Maps each foreign key in the fact table to the table and column it references.
FOREIGN_KEYS = {
    "location_key": ("wh_location", "location_key"),
    "product_key": ("wh_product", "product_key"),
    "customer_key": ("wh_customer", "customer_key"),
    "order_date_key": ("wh_date", "date_key"),
    "ship_date_key": ("wh_date", "date_key"),
}
UNIQUE_KEYS = {
    "wh_location": [("location_key",), LOCATION_COLUMNS],
    "wh_product": [("product_key",), ("product_id",)],
    "wh_customer": [("customer_key",), ("customer_id",)],
    "wh_date": [("date_key",), ("full_date",)],
    "wh_fact": [("fact_key",), LINE_KEY],
    "order_feed": [LINE_KEY],
}
NOT_NULL = {
    "wh_location": ("location_key", *LOCATION_COLUMNS),
    "wh_product": ("product_key", "product_id", "product_name"),
    "wh_customer": ("customer_key", "customer_id"),
    "wh_date": ("date_key", "full_date"),
    "wh_fact": ("fact_key", *LINE_KEY, *FOREIGN_KEYS, *DATE_COLUMNS),
}


def count_foreign_key_orphans(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count the fact rows and distinct values with no matching dimension row, per foreign key."""
    key_counts = _count_foreign_key_values(fact, warehouse)
    report = key_counts.groupBy("foreign_key").agg(
        F.sum("lines").alias("line_count"),
        F.sum(when(col("is_orphan"), col("lines"))).alias("orphan_lines"),
        count_if("is_orphan").alias("orphan_keys"),
    )
    return fill_missing_labels(report, foreign_key=FOREIGN_KEYS)


def orphan_lines(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return fact rows that reference a missing dimension row, once per violated foreign key.

    Reports silently drop these rows. They are found by semi-joining the fact table to the small
    set of orphaned key values rather than joining it to the full dimensions.
    """
    orphan_keys = materialize(
        _count_foreign_key_values(fact, warehouse)
        .filter("is_orphan")
        .select("foreign_key", "value")
    )
    output_columns = ["fact_key", *LINE_KEY, "sales"]
    unpivoted = fact.unpivot(output_columns, list(FOREIGN_KEYS), "foreign_key", "value")
    orphan_rows = lookup_join(
        unpivoted, {("foreign_key", "value"): orphan_keys}, "left_semi"
    )
    return orphan_rows.select(
        *output_columns, "foreign_key", col("value").alias("missing_key")
    )


def count_derived_column_mismatches(fact: DataFrame) -> DataFrame:
    """For each date-derived column, count rows whose stored value differs from the recomputed one.

    Some reports use the dates and others use the date keys, so a mismatch makes them inconsistent.
    """
    expected = {
        **derive_date_keys(),
        "delivery_time": datediff("ship_date", "order_date"),
    }
    mismatch_conditions = {
        name: ~col(name).eqNullSafe(value) for name, value in expected.items()
    }
    counts = count_by_condition(
        fact, mismatch_conditions, "column_name", "mismatch_count"
    )
    return counts.select("column_name", "row_count", "mismatch_count")


def count_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicated key values and surplus rows for each unique key of the given tables."""
    constraints = [
        (name, ",".join(key)) for name in tables for key in UNIQUE_KEYS[name]
    ]
    key_counts = []
    for name, key in constraints:
        labels = {"table_name": lit(name), "key_columns": lit(key)}
        key_counts.append(
            tables[name]
            .groupBy(key.split(","))
            .count()
            .select(*alias_columns(labels), "count")
        )
    per_constraint = union_all(key_counts).groupBy("table_name", "key_columns")
    report = per_constraint.agg(
        F.sum("count").alias("row_count"),
        count_if(col("count") > 1).alias("repeated_keys"),
        F.sum(col("count") - 1).alias("surplus_rows"),
    )
    names, keys = zip(*constraints, strict=True)
    return fill_missing_labels(report, table_name=names, key_columns=keys)


def count_required_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls in each required column of the given tables."""
    reports = []
    for name, table in tables.items():
        null_conditions = {column: isnull(column) for column in NOT_NULL[name]}
        counts = count_by_condition(table, null_conditions, "column_name", "null_count")
        reports.append(counts.withColumn("table_name", lit(name)))
    return union_all(reports).select(
        "table_name", "column_name", "row_count", "null_count"
    )


def row_reconciliation(staged: DataFrame) -> DataFrame:
    """Count the input lines, those a full build would load, and those it would reject by reason.

    Runs the same validation as the build, without numbering lines or writing to the warehouse.
    """
    name_counts = staged.groupBy("product_id").agg(count("product_name").alias("names"))
    locations, unnamed_products, date_range = run_concurrently(
        staged.sparkSession,
        lambda: materialize(LOCATION.members(staged)),
        lambda: materialize(name_counts.filter(col("names") == 0)),
        lambda: DateRange.of(staged),
    )
    validated = validate_lines(
        staged,
        locations.select(*LOCATION_COLUMNS, *LOCATION.attributes),
        unnamed_products,
        date_range,
    )
    outcomes = {
        "main_dataset": lit(True),
        "fact_dataset": isnull("reason"),
        **{reason: col("reason") == reason for reason in REJECTION_REASONS},
    }
    counts = count_by_condition(validated, outcomes, "outcome", "lines")
    return counts.select("outcome", col("lines").alias("row_count"))


def _count_foreign_key_values(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count fact ``lines`` per ``foreign_key`` and ``value``, and add an ``is_orphan`` flag.

    The fact table is scanned once and pre-aggregated by value before being matched to dimension keys.
    """
    referenced_keys = fact.unpivot([], list(FOREIGN_KEYS), "foreign_key", "value")
    dimension_keys = (
        warehouse.read(table).select(
            lit(name).alias("foreign_key"),
            col(key).alias("value"),
            lit(0).alias("lines"),
        )
        for name, (table, key) in FOREIGN_KEYS.items()
    )
    return (
        union_all([referenced_keys.withColumn("lines", lit(1)), *dimension_keys])
        .groupBy("foreign_key", "value")
        .agg(F.sum("lines").alias("lines"), (F.min("lines") == 1).alias("is_orphan"))
    )
