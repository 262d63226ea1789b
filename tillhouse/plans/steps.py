"""Pipeline steps shared by ingestion, the full build and incremental loads."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, format_string, isnull, lit

from tillhouse.functions.amounts import zero_if_null
from tillhouse.functions.logic import any_of
from tillhouse.operators.frames import alias_columns, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.quality import integrity, outliers, profile, rules
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import LINE_KEY, WAREHOUSE_TABLES
from tillhouse.sources.store import Load, DataFrameFactory, Snapshot
from tillhouse.warehouse import staging
from tillhouse.warehouse.calendar import DateRange, build_missing_date_rows
from tillhouse.warehouse.dimensions import (
    DIMENSIONS,
    INSERTED,
    LOCATION,
    PRODUCT,
    Dimension,
    DimensionMerge,
)
from tillhouse.warehouse.fact import fact_lines
from tillhouse.warehouse.layout import add_lines
from tillhouse.warehouse.star import Warehouse, initialize_warehouse

log = logging.getLogger(__name__)

STAGING = "staging"
QUARANTINE = "quarantine"
REJECTED = "rejected"
UNNAMED_PRODUCTS = "unnamed_products"
LOCATION_CONFLICTS = "location_conflicts"
# Commit property that stores the surrogate key high-water marks (see get_key_high_water_marks).
FACT_KEYS = "fact_keys"


class LoadCheckError(RuntimeError):
    """Raised when a load violates a constraint. None of its tables have been published."""


@dataclass(frozen=True)
class Batch:
    """Staged order lines from one ``source``. Reloading the same ``load_id`` is idempotent.

    Existing ``line_num`` values are preserved. Other lines are numbered within the batch, so it
    must contain complete orders; ``ties`` lists tie-breaker columns for otherwise identical lines.
    """

    source: str
    load_id: str
    lines: DataFrame
    ties: Sequence[str] = ()


def begin_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    job: str,
    batch_table: str,
    tables: Iterable[str] = WAREHOUSE_TABLES,
) -> tuple[Load, Warehouse]:
    """Start loading the source's ``batch_table`` and return the load and the current warehouse.

    Tables missing from ``warehouse_dir`` are initialized from ``source_dir``.
    """
    source = Snapshot(spark, source_dir)
    load = Load(spark, warehouse_dir, job, source.folders(batch_table))
    initialize_warehouse(load, source, tables)
    return load, Warehouse.at(load.frozen())


def write_staging_lines(load: Load, lines: DataFrame) -> DataFrame:
    """Write the staging table and a report of lines with unparseable dates."""
    staged, _ = run_concurrently(
        load.spark,
        lambda: load.write(STAGING, lambda: staging.stage(lines)),
        lambda: load.write("unreadable_dates", lambda: rules.unreadable_dates(lines)),
    )
    return staged


def write_staging_records(load: Load, raw_records: DataFrame) -> DataFrame:
    """Write valid CSV records to staging and quarantine the malformed ones.

    Also writes and logs data quality reports: nulls, invalid entries, negative profit and outliers.
    """
    records = staging.ParsedCsvRecords.of(raw_records)
    staged = staging.stage(records.accepted())
    reports = (
        ("null_counts", profile.null_counts, staged),
        # Unparseable dates can only be detected while they are still strings.
        ("invalid_entries", rules.invalid_entries, records.accepted()),
        ("negative_profit", rules.negative_profit, staged),
        ("iqr_fences", outliers.iqr_fences, staged),
    )
    written, *_ = run_concurrently(
        load.spark,
        lambda: load.write(STAGING, lambda: staged),
        lambda: load.write(QUARANTINE, records.faulty),
        *(partial(write_report, load, *report) for report in reports),
    )
    return written


def write_report(
    load: Load, name: str, report: Callable[[DataFrame], DataFrame], lines: DataFrame
) -> None:
    """Write and log a report. Logging collects it, so it must have a small, fixed row count."""
    written = load.write(name, lambda: report(lines))
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", name, [row.asDict() for row in written.collect()])


def get_key_high_water_marks(load: Load) -> dict[str, int]:
    """Return the highest ``fact_key`` ever assigned and upper bounds on orphaned foreign keys.

    New dimension members get keys above these bounds, so they never match an orphaned fact row.
    The fact table is scanned only once; after that the values are kept in the commit properties.
    """
    warehouse = Warehouse.at(load.frozen())
    if FACT_KEYS not in load.properties:
        key_columns = ("fact_key", *(dimension.key for dimension in DIMENSIONS))
        max_keys = warehouse.fact.agg(
            *(zero_if_null(F.max(name)).alias(name) for name in key_columns)
        )
        load.properties[FACT_KEYS] = max_keys.first().asDict()
    return dict(load.properties[FACT_KEYS])


def change_table_name(table: str) -> str:
    """Return the name of the table that records a dimension's changes from the latest merge."""
    return f"{table.removeprefix('wh_')}_changes"


def merge_dimension(
    load: Load,
    dimension: Dimension,
    standing: Warehouse,
    lines: DataFrame,
    used_key: int = 0,
) -> tuple[DataFrame, DimensionMerge]:
    """Upsert the members in ``lines`` into a dimension and write its change and audit tables.

    Returns the written dimension and the ``DimensionMerge``.
    """
    merge = DimensionMerge(dimension, standing.read(dimension.table), lines, used_key)
    tables = {
        dimension.table: merge.merged,
        change_table_name(dimension.table): merge.changes,
    }
    if dimension is LOCATION:
        tables[LOCATION_CONFLICTS] = merge.conflicts
    if dimension is PRODUCT:
        tables[UNNAMED_PRODUCTS] = merge.left_out
    merged, *_ = run_concurrently(
        load.spark, *(partial(load.write, *table) for table in tables.items())
    )
    return merged, merge


def extend_calendar(
    load: Load, standing: DataFrame, date_range: DateRange
) -> DataFrame:
    """Add the missing dates in ``date_range`` to the date dimension and write its change table."""
    new_dates = build_missing_date_rows(standing, date_range)
    changes = new_dates.select("date_key", lit(INSERTED).alias("change"))
    calendar, _ = run_concurrently(
        load.spark,
        lambda: load.write("wh_date", lambda: standing.unionByName(new_dates)),
        lambda: load.write(change_table_name("wh_date"), lambda: changes),
    )
    return calendar


def insert_missing_members(
    load: Load,
    lines: DataFrame,
    date_range: DateRange,
    described_by: DataFrame | None = None,
) -> list[DimensionMerge]:
    """Insert new dimension members from ``lines`` and missing dates, without updating existing rows.

    Member attributes come from ``described_by``, if provided. Returns the dimension merges.
    """
    warehouse = Warehouse.at(load.frozen())
    high_water_marks = get_key_high_water_marks(load)

    def insert_new_members(dimension: Dimension) -> DimensionMerge:
        source = lines
        if described_by is not None:
            batch_keys = {
                dimension.natural_key: lines.select(*dimension.natural_key).distinct()
            }
            source = lookup_join(described_by, batch_keys, "left_semi")
        existing = warehouse.read(dimension.table)
        merge = DimensionMerge(
            dimension, existing, source, high_water_marks[dimension.key]
        )
        load.append(dimension.table, merge.inserted)
        return merge

    _, *merges = run_concurrently(
        load.spark,
        lambda: load.append(
            "wh_date", lambda: build_missing_date_rows(warehouse.calendar, date_range)
        ),
        *(partial(insert_new_members, dimension) for dimension in DIMENSIONS),
    )
    return merges


def insert_lines(
    load: Load, lines: DataFrame, merges: Sequence[DimensionMerge] = ()
) -> tuple[DataFrame, int]:
    """Append lines with a ``position`` column to the fact table, assigning the next surrogate keys.

    Returns the written rows and their read-back count. Passing the batch's ``merges`` reuses their
    per-member line counts, which avoids a separate scan for skewed keys.
    """
    high_water_marks = get_key_high_water_marks(load)
    warehouse = Warehouse.at(load.frozen())

    def build_fact_rows() -> DataFrame:
        key_counts = {merge.dimension.natural_key: merge.sizes() for merge in merges}
        return fact_lines(lines, warehouse, high_water_marks["fact_key"], key_counts)

    written = add_lines(load, build_fact_rows)
    count = written.count()
    load.properties[FACT_KEYS] = {
        **high_water_marks,
        "fact_key": high_water_marks["fact_key"] + count,
    }
    return written, count


def with_batch_metadata(rows: DataFrame, batch: Batch) -> DataFrame:
    """Prepend the batch's ``load_id`` and ``source`` as columns to ``rows``."""
    metadata = {"load_id": lit(batch.load_id), "source": lit(batch.source)}
    return rows.select(*alias_columns(metadata), "*")


def append_batch_once(
    load: Load, name: str, batch: Batch, rows: DataFrame
) -> DataFrame:
    """Append a batch's rows to a table, unless the table already contains its ``load_id``."""
    batch_rows = with_batch_metadata(rows, batch)
    existing = load.read_or_empty(name, batch_rows.schema).filter(
        col("load_id") == batch.load_id
    )
    return load.append(name, lambda: batch_rows) if existing.isEmpty() else batch_rows


def check_dimension_constraints(load: Load) -> list[str]:
    """Return the unique and not-null constraint violations in the written dimensions."""
    warehouse = Warehouse.at(load)
    tables = {
        name: warehouse.read(name) for name in WAREHOUSE_TABLES if name != "wh_fact"
    }
    return _collect_violations(
        load,
        lambda: _unique_key_violations(tables),
        lambda: _not_null_violations(tables),
    )


def check_fact_constraints(load: Load, new: DataFrame, old: DataFrame) -> list[str]:
    """Return the unique, not-null and foreign key violations in the ``new`` fact rows.

    Uniqueness is checked across ``new`` and ``old``, the existing rows of the same orders.
    """
    keys = union_all(lines.select("fact_key", *LINE_KEY) for lines in (new, old))
    warehouse = Warehouse.at(load.frozen())
    return _collect_violations(
        load,
        lambda: _unique_key_violations({"wh_fact": keys}),
        lambda: _not_null_violations({"wh_fact": new}),
        lambda: _format_violations(
            integrity.count_foreign_key_orphans(new, warehouse),
            "orphan_lines",
            "foreign_key",
        ),
    )


def check_row_reconciliation(
    load: Load, total: int, **outcome_counts: int
) -> list[str]:
    """Report a violation if the outcome counts do not sum to the input row count."""
    log.info("%s read %d lines: %s", load.job, total, outcome_counts)
    if sum(outcome_counts.values()) == total:
        return []
    return [
        f"{total} lines were read, but {outcome_counts} add up to {sum(outcome_counts.values())}"
    ]


def abort_on_violations(load: Load, violations: list[str]) -> None:
    """Abort the load and raise ``LoadCheckError`` if there are any violations."""
    if violations:
        load.abandon()
        raise LoadCheckError("; ".join(violations))


def commit_if_valid(load: Load, violations: list[str]) -> None:
    """Commit the load, or abort it and raise ``LoadCheckError`` if there are any violations."""
    abort_on_violations(load, violations)
    load.commit()


def log_row_counts(load: Load, names: Iterable[str]) -> None:
    """Log the number of rows written to the given tables if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        log.info("%s wrote %s", load.job, load.row_counts(names))


def _unique_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _format_violations(
        integrity.count_duplicate_keys(tables),
        "surplus_rows",
        "table_name",
        "key_columns",
    )


def _not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    # Predicate pushdown lets the Parquet reader skip row groups with no nulls in these columns.
    invalid_rows = {
        name: table.filter(any_of(map(isnull, integrity.NOT_NULL[name])))
        for name, table in tables.items()
    }
    return _format_violations(
        integrity.count_required_nulls(invalid_rows),
        "null_count",
        "table_name",
        "column_name",
    )


def _format_violations(report: DataFrame, count: str, *label_columns: str) -> DataFrame:
    """Format one message for each constraint in the report with a nonzero ``count``."""
    message = format_string(f"{count} in %s: %d", concat_ws(".", *label_columns), count)
    return report.filter(col(count) > 0).select(message.alias("finding"))


def _collect_violations(load: Load, *checks: DataFrameFactory) -> list[str]:
    results = run_concurrently(
        load.spark, *(lambda check=check: check().collect() for check in checks)
    )
    return sorted(row.finding for rows in results for row in rows)
