"""Full build of the star schema from flat order lines, replacing any existing warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import create_small_df
from tillhouse.plans import steps
from tillhouse.plans.batches import load_batch
from tillhouse.plans.feed import FIRST_MESSAGES, PRODUCT_MESSAGES
from tillhouse.plans.steps import Batch
from tillhouse.quality.profile import date_range
from tillhouse.reports.markets import market_category_sales
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import export_paths, read_export, read_order_lines
from tillhouse.sources.schemas import WAREHOUSE_TABLES
from tillhouse.sources.store import Load, Snapshot
from tillhouse.warehouse.calendar import DateRange
from tillhouse.warehouse.dimensions import CUSTOMER, LOCATION, PRODUCT, Dimension
from tillhouse.warehouse.fact import with_natural_keys
from tillhouse.warehouse.staging import stage
from tillhouse.warehouse.star import Warehouse

SALES_REPORT = "market_category_sales"
# Display name of each output table in the build summary.
SUMMARY_NAMES = {
    steps.STAGING: "staging",
    "wh_location": "dim_location",
    "wh_product": "dim_product",
    "wh_customer": "dim_customer",
    "wh_date": "dim_date",
    "wh_fact": "fact",
    steps.REJECTED: "rejected",
}


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    match_region: bool = True,
) -> DataFrame:
    """Stage the flat table, write the dimension and fact tables, and return their row counts.

    The load is committed only if the unique, not-null and foreign key constraints hold and every
    staged line is either in the fact table or rejected with a reason.
    """
    lines = read_order_lines(spark, source_dir)
    load = _begin_load(
        spark,
        source_dir,
        warehouse_dir,
        "build" if match_region else "build-any-region",
    )

    def write_staging() -> None:
        steps.write_report(
            load, "date_range", date_range, steps.write_staging_lines(load, lines)
        )

    # Staging only casts columns, so the star schema is built concurrently from the source.
    _truncate_warehouse(load)
    batch = Batch("order_lines", load.input_id, stage(lines))
    result, _ = run_concurrently(
        spark,
        lambda: load_batch(load, batch, match_region, check_dimensions=True),
        write_staging,
    )
    table_counts = load.row_counts(SUMMARY_NAMES)
    count_findings = steps.check_row_reconciliation(
        load, table_counts[steps.STAGING], **result.counts
    )
    steps.commit_if_valid(load, result.findings + count_findings)
    summary = [(SUMMARY_NAMES[name], count) for name, count in table_counts.items()]
    return create_small_df(spark, summary, "table_name string, row_count bigint")


def build_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the dimension and fact tables, and return the fact table with its natural keys.

    A line must match its location on all six location columns, so it is rejected if its region
    is missing or differs from the one in the location dimension.
    """
    warehouse = _build_without_staging(
        spark, source_dir, warehouse_dir, "fact", match_region=True
    )
    return with_natural_keys(warehouse.fact, warehouse)


def build_fact_intended(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Like :func:`build_fact`, but match locations on the natural key only, rejecting fewer lines.

    The result also includes the ``market2`` and ``region`` of each line's location.
    """
    warehouse = _build_without_staging(
        spark, source_dir, warehouse_dir, "fact-any-region", match_region=False
    )
    return with_natural_keys(warehouse.fact, warehouse, LOCATION.attributes)


def build_dim_location(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the location dimension, and report locations with conflicting regions."""
    return _build_dimension(spark, source_dir, output_dir, LOCATION)


def build_dim_product(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the product dimension (one row per id), and report ids with no name."""
    return _build_dimension(spark, source_dir, output_dir, PRODUCT)


def build_dim_customer(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the customer dimension, keeping the name that sorts first for each id."""
    return _build_dimension(spark, source_dir, output_dir, CUSTOMER)


def build_dim_date(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the date dimension, from the first order date to the last ship date."""
    lines = read_order_lines(spark, source_dir)
    load = _begin_dimension_load(spark, source_dir, output_dir, "calendar")
    dim_date = load.write("wh_date", lambda: DateRange.of(lines).days(spark))
    load.commit()
    return dim_date


def export_file_to_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a star schema from the CSV export and return its sales by market and category."""
    load = Load(
        spark,
        warehouse_dir,
        "export-to-report",
        export_paths(Snapshot(spark, source_dir)),
    )
    staged = steps.write_staging_records(load, read_export(spark, source_dir))
    findings = _build_star(load, "export_file", staged)
    report = load.write(SALES_REPORT, lambda: market_category_sales(Warehouse.at(load)))
    steps.commit_if_valid(load, findings)
    return report


def _begin_load(
    spark: SparkSession, source_dir: str, output_dir: str | None, job: str
) -> Load:
    return Load(
        spark, output_dir, job, Snapshot(spark, source_dir).folders("order_lines")
    )


def _begin_dimension_load(
    spark: SparkSession, source_dir: str, output_dir: str | None, job: str
) -> Load:
    """Begin a load that overwrites one dimension. Raise if a fact table could reference it."""
    load = _begin_load(spark, source_dir, output_dir, job)
    if load.has("wh_fact"):
        raise ValueError(
            f"the fact in {load.root} refers to the keys of this dimension; "
            "merge the batch into it, or rebuild the whole warehouse"
        )
    return load


def _build_dimension(
    spark: SparkSession, source_dir: str, output_dir: str | None, dimension: Dimension
) -> DataFrame:
    lines = read_order_lines(spark, source_dir)
    load = _begin_dimension_load(spark, source_dir, output_dir, dimension.name)
    dimension_df, _ = steps.merge_dimension(
        load, dimension, Warehouse.empty(spark), lines
    )
    steps.log_row_counts(load, load.tables)
    load.commit()
    return dimension_df


def _build_without_staging(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    job: str,
    match_region: bool,
) -> Warehouse:
    """Build the star schema directly from the source, without persisting a staging table."""
    staged = stage(read_order_lines(spark, source_dir))
    load = _begin_load(spark, source_dir, warehouse_dir, job)
    steps.commit_if_valid(load, _build_star(load, "order_lines", staged, match_region))
    return Warehouse.at(load)


def _build_star(
    load: Load, source: str, staged: DataFrame, match_region: bool = True
) -> list[str]:
    """Truncate the warehouse, load the staged lines, and return any validation failures."""
    _truncate_warehouse(load)
    return load_batch(load, Batch(source, load.input_id, staged), match_region).findings


def _truncate_warehouse(load: Load) -> None:
    # State from earlier loads references lines and keys that are about to be reassigned.
    load.drop(steps.REJECTED, FIRST_MESSAGES, PRODUCT_MESSAGES)
    load.properties.pop(steps.FACT_KEYS, None)
    for name, schema in WAREHOUSE_TABLES.items():
        load.empty(name, schema)
