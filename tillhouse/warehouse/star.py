"""Read access to the five star schema tables for reports and models."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_date

from tillhouse.functions.amounts import SALES_TOTAL_TYPE
from tillhouse.functions.logic import any_of
from tillhouse.operators.frames import materialize, create_small_df
from tillhouse.sources.schemas import WAREHOUSE_TABLES, WH_FACT
from tillhouse.sources.store import Load, Snapshot
from tillhouse.warehouse.layout import get_partition_folders


class Warehouse:
    """A single version of the star schema. Tables are opened lazily.

    ``read`` returns a table by name, so ``Warehouse(spark.table)`` works on a catalog.
    """

    def __init__(
        self, read: Callable[[str], DataFrame], snapshot: Snapshot | None = None
    ):
        self.read = read
        self._snapshot = snapshot
        self._once = Lock()

    @classmethod
    def open(cls, spark: SparkSession, warehouse_dir: str) -> Warehouse:
        """Open the current snapshot of the warehouse in ``warehouse_dir``."""
        return cls.at(Snapshot(spark, warehouse_dir))

    @classmethod
    def empty(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse with empty tables."""
        return cls(lambda name: create_small_df(spark, [], WAREHOUSE_TABLES[name]))

    @classmethod
    def at(cls, snapshot: Snapshot) -> Warehouse:
        """Open the warehouse at the given snapshot."""
        return cls(lambda name: snapshot.read(name, WAREHOUSE_TABLES[name]), snapshot)

    @cached_property
    def fact(self) -> DataFrame:
        return self.read("wh_fact")

    @cached_property
    def location(self) -> DataFrame:
        return self.read("wh_location")

    @cached_property
    def product(self) -> DataFrame:
        return self.read("wh_product")

    @cached_property
    def customer(self) -> DataFrame:
        return self.read("wh_customer")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.read("wh_date")

    @cached_property
    def lines(self) -> DataFrame:
        """The fact table with an added ``order_year`` column."""
        return self.fact.withColumn("order_year", F.year("order_date"))

    def lines_of(self, *years: int) -> DataFrame:
        """Return the fact rows for the given order years.

        If the fact table is partitioned by year, only the matching partitions are read. Otherwise,
        filtering directly on the date column allows predicate pushdown.
        """
        snapshot = self._snapshot
        fact = (
            snapshot.scan(get_partition_folders(snapshot, years), WH_FACT)
            if snapshot
            else self.fact
        )

        def make_date_literal(*parts: int) -> Column:
            return make_date(*map(lit, parts))

        year_filters = (
            col("order_date").between(
                make_date_literal(year, 1, 1), make_date_literal(year, 12, 31)
            )
            for year in years
        )
        return fact.filter(any_of(year_filters))

    def customer_totals(self) -> DataFrame:
        """Return ``last_order_date``, ``line_count`` and ``total_sales`` per customer key.

        ``today`` is the latest order date overall. All reports on this instance share one scan.
        """
        with self._once:
            totals = self._customer_totals
        return totals.withColumn("today", totals.agg(F.max("last_order_date")).scalar())

    @cached_property
    def _customer_totals(self) -> DataFrame:
        totals = self.fact.groupBy("customer_key").agg(
            F.max("order_date").alias("last_order_date"),
            count("*").alias("line_count"),
            F.sum("sales").cast(SALES_TOTAL_TYPE).alias("total_sales"),
        )
        return materialize(totals)

    def last_order_date(self) -> Column:
        """Return the latest order date in the warehouse as a scalar subquery."""
        return self.fact.agg(F.max("order_date")).scalar()

    def attributes(self, *columns: str) -> dict[str, DataFrame]:
        """Return lookups by foreign key, projecting each relevant dimension to ``columns``."""
        lookups = {}
        for dimension in ("location", "product", "customer"):
            key = f"{dimension}_key"
            selected_columns = [
                name
                for name in columns
                if name in WAREHOUSE_TABLES[f"wh_{dimension}"].names
            ]
            if selected_columns:
                lookups[key] = getattr(self, dimension).select(
                    *dict.fromkeys([key, *selected_columns])
                )
        return lookups


def initialize_warehouse(
    load: Load, source: Snapshot, table_names: Iterable[str] = WAREHOUSE_TABLES
) -> None:
    """Initialize the given tables from ``source`` if they are missing from the load's folder."""
    for name in table_names:
        load.start_from(source, name, WAREHOUSE_TABLES[name])


def get_warehouse_folders(snapshot: Snapshot) -> list[str]:
    """Return the data folders of the star schema tables in the snapshot."""
    table_names = filter(snapshot.has, WAREHOUSE_TABLES)
    return [folder for name in table_names for folder in snapshot.folders(name)]


def open_derived_load(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None, job: str
) -> tuple[Load, Warehouse]:
    """Open a warehouse snapshot and a load that can resume only while that snapshot is current."""
    snapshot = Snapshot(spark, warehouse_dir)
    return Load(spark, output_dir, job, get_warehouse_folders(snapshot)), Warehouse.at(
        snapshot
    )
