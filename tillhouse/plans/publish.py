"""Publish the warehouse to downstream consumers as plain Parquet tables at fixed paths."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.operators.frames import row_counts, create_small_df
from tillhouse.plans.steps import LoadCheckError
from tillhouse.quality.integrity import FOREIGN_KEYS
from tillhouse.reports import (
    customers,
    dashboards,
    markets,
    products,
    segmentation,
    shipping,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.published import Publication
from tillhouse.sources.schemas import BOOLEAN, LONG, TEXT, WAREHOUSE_TABLES, columns
from tillhouse.sources.store import Snapshot, fingerprint
from tillhouse.warehouse.layout import YEAR_PARTITION_COLUMN, partition_by_year
from tillhouse.warehouse.star import Warehouse, get_warehouse_folders

FACT_BY_YEAR = "fact_by_year"
STAR_EXTRACT = "star_extract"
DATA_DICTIONARY = "data_dictionary"
DICTIONARY_COLUMNS = columns(
    table_name=TEXT,
    column_name=TEXT,
    data_type=TEXT,
    is_primary_key=BOOLEAN,
    refers_to=TEXT,
    row_count=LONG,
    null_count=LONG,
)
STANDARD_REPORTS = (
    markets.yoy_growth_by_market,
    products.subcategory_rank,
    markets.country_contribution,
    products.discount_profit_trend,
    shipping.delivery_time_by_mode,
    markets.top_country_subcategories,
    segmentation.rfm_segment_share,
    segmentation.recency_quintile,
    markets.seasonal_sales,
    customers.inactive_customers,
    customers.monthly_churn,
    markets.top_products_by_market_year,
    products.subcategory_profit_share,
    customers.cohort_customers,
)


def publish_reports(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fourteen standard reports from one warehouse snapshot and return their row counts.

    A restart computes only the missing reports, unless the warehouse has since changed.
    """
    publication, warehouse = _begin_publication(spark, warehouse_dir, output_dir)
    reports = {
        report.__name__: partial(report, warehouse) for report in STANDARD_REPORTS
    }
    published = run_concurrently(
        spark, *(partial(publication.ensure, *report) for report in reports.items())
    )
    counts = row_counts(dict(zip(reports, published, strict=True)))
    return create_small_df(
        spark, list(counts.items()), "report string, row_count bigint"
    )


def publish_star_schema(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the five tables for reporting tools, then write and return a data dictionary.

    The fact table is partitioned by ``order_year``. Types and counts are read from the published
    copies, and a row count mismatch with the source raises ``LoadCheckError``. A restart copies
    only the missing tables, unless the warehouse has since changed.
    """
    publication, warehouse = _begin_publication(spark, warehouse_dir, output_dir)
    source_tables = {name: warehouse.read(name) for name in WAREHOUSE_TABLES}

    def publish_table(name: str) -> list[tuple]:
        if name == "wh_fact":
            return _describe_table(
                name,
                publication.ensure(
                    name,
                    lambda: partition_by_year(source_tables[name]),
                    YEAR_PARTITION_COLUMN,
                ),
            )
        return _describe_table(
            name, publication.ensure(name, lambda: source_tables[name])
        )

    source_counts, *table_descriptions = run_concurrently(
        spark,
        lambda: row_counts(source_tables),
        *(partial(publish_table, name) for name in source_tables),
    )
    data_dictionary = create_small_df(
        spark, sum(table_descriptions, []), DICTIONARY_COLUMNS
    )
    _validate_row_counts(data_dictionary, source_counts)
    return publication.replace(DATA_DICTIONARY, data_dictionary.coalesce(1))


def publish_fact_by_year(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Publish the fact table partitioned by order year and return the output's control totals.

    If ``year`` is given, only that partition of an existing publication is overwritten. It is
    emptied if the fact table no longer has rows for that year.
    """
    publication, warehouse = _begin_publication(spark, warehouse_dir, output_dir)
    if year is None:
        publication.replace(
            FACT_BY_YEAR, partition_by_year(warehouse.fact), YEAR_PARTITION_COLUMN
        )
    elif publication.has(FACT_BY_YEAR):
        lines = partition_by_year(warehouse.lines_of(year)).drop(YEAR_PARTITION_COLUMN)
        publication.replace(f"{FACT_BY_YEAR}/{YEAR_PARTITION_COLUMN}={year:d}", lines)
    else:
        raise ValueError(
            f"{publication.root} has no published fact in which to reload {year}"
        )
    published = spark.read.schema(warehouse.lines.schema).parquet(
        f"{publication.root}/{FACT_BY_YEAR}"
    )
    return dashboards.yearly_control_totals(published)


def star_extract(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the star schema as one denormalized table for reporting tools."""
    publication, warehouse = _begin_publication(spark, warehouse_dir, output_dir)
    return publication.replace(STAR_EXTRACT, dashboards.wide_lines(warehouse))


def _begin_publication(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None
) -> tuple[Publication, Warehouse]:
    snapshot = Snapshot(spark, warehouse_dir)
    source_id = fingerprint(spark, get_warehouse_folders(snapshot))
    return Publication(spark, output_dir, source_id), Warehouse.at(snapshot)


def _describe_table(name: str, published: DataFrame) -> list[tuple]:
    """Return the data dictionary rows for one table."""
    table = published.drop(YEAR_PARTITION_COLUMN)
    foreign_keys = FOREIGN_KEYS if name == "wh_fact" else {}
    row_count, *non_null_counts = table.agg(
        count("*"), *map(count, table.columns)
    ).first()
    rows = []
    for index, (column, data_type) in enumerate(table.dtypes):
        referenced_column = (
            ".".join(foreign_keys[column]) if column in foreign_keys else None
        )
        rows.append(
            (
                name,
                column,
                data_type,
                index == 0,
                referenced_column,
                row_count,
                row_count - non_null_counts[index],
            )
        )
    return rows


def _validate_row_counts(
    data_dictionary: DataFrame, source_counts: Mapping[str, int]
) -> None:
    published_counts = dict(data_dictionary.select("table_name", "row_count").collect())
    if published_counts != source_counts:
        raise LoadCheckError(
            f"the tables have {source_counts} rows, but their copies {published_counts}"
        )
