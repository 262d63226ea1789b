"""Build fact rows from staged lines: validation, line numbering and surrogate key lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.functions.amounts import overflows
from tillhouse.functions.dates import date_key
from tillhouse.functions.logic import all_of, any_of, first_matching_label, not_true
from tillhouse.operators.joins import Key, lookup_join
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.sources.schemas import (
    AMOUNT_TYPES,
    DATE_COLUMNS,
    DESCRIPTIVE_COLUMNS,
    INT,
    LINE_KEY,
    LOCATION_COLUMNS,
    STAGING,
    WH_FACT,
)
from tillhouse.warehouse.calendar import DateRange
from tillhouse.warehouse.dimensions import DIMENSIONS, LOCATION
from tillhouse.warehouse.star import Warehouse

# Listed in priority order: only the first matching reason is recorded.
REJECTION_REASONS = (
    "no_order",
    "no_place",
    "place_mismatch",
    "no_product",
    "no_customer",
    "no_date",
    "bad_amount",
)
# Sort keys for numbering the lines within an order, nulls last.
LINE_SORT_COLUMNS = ("product_id", "quantity", "profit", "sales", "row_id")

_DETAIL_COLUMNS = ("order_priority", "ship_mode", "delivery_time")


def validate_lines(
    staged_lines: DataFrame,
    locations: DataFrame,
    unnamed_products: DataFrame,
    date_range: DateRange,
    existing_dates: DataFrame | None = None,
    match_region: bool = True,
) -> DataFrame:
    """Add each line's location key and rejection ``reason``, which is null for valid lines.

    ``locations`` has one row per location in the batch. Dates must be in ``date_range`` or in
    ``existing_dates``. With ``match_region``, a line must also match its location on ``market2``
    and ``region``. Apart from null IDs and ``unnamed_products``, every customer and product in the
    batch is in its dimension by construction, so validation needs no joins to the large tables.
    """
    lookups = {
        LOCATION_COLUMNS: locations.withColumnsRenamed(
            {name: f"_{name}" for name in LOCATION.attributes}
        ),
        "product_id": unnamed_products.select(
            "product_id", lit(True).alias("_unnamed")
        ),
    }
    date_checks = {name: date_range.holds(col(name)) for name in DATE_COLUMNS}
    if existing_dates is not None:
        date_lookup = existing_dates.select("full_date", lit(True)).distinct()
        for name in DATE_COLUMNS:
            lookups[name] = date_lookup.toDF(name, f"_{name}_known")
            date_checks[name] |= col(f"_{name}_known")

    location_matches = all_of(
        col(name) == col(f"_{name}") for name in LOCATION.attributes
    )
    rejection_rules = {
        "no_order": isnull("order_id"),
        "no_place": any_of(map(isnull, LOCATION_COLUMNS)),
        "place_mismatch": not_true(location_matches) if match_region else lit(False),
        "no_product": isnull("product_id") | col("_unnamed"),
        "no_customer": isnull("customer_id"),
        "no_date": not_true(all_of(date_checks.values())),
        "bad_amount": any_of(
            overflows(col(name), dtype) for name, dtype in AMOUNT_TYPES.items()
        ),
    }
    reason = first_matching_label(
        {name: rejection_rules[name] for name in REJECTION_REASONS}
    )
    joined = lookup_join(staged_lines, lookups, "left")
    return joined.select(
        *(name for name in joined.columns if not name.startswith("_")),
        reason.alias("reason"),
    )


def nullify_unused_descriptions(validated_lines: DataFrame) -> DataFrame:
    """Reduce shuffle size by nulling, on valid lines, descriptions only rejected lines need."""
    required_columns = (*_DETAIL_COLUMNS, "product_id", "customer_id")
    unused_columns = (
        name for name in DESCRIPTIVE_COLUMNS if name not in required_columns
    )
    is_rejected = isnotnull("reason")
    return validated_lines.withColumns(
        {name: when(is_rejected, col(name)) for name in unused_columns}
    )


def summarize_orders(staged_lines: DataFrame) -> DataFrame:
    """Return each order's line ``count``, earliest ``order_date`` and latest ``ship_date``."""
    return staged_lines.groupBy("order_id").agg(
        count("*").alias("count"),
        F.min("order_date").alias("order_date"),
        F.max("ship_date").alias("ship_date"),
    )


def with_line_numbers(
    lines: DataFrame, sizes: DataFrame, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Add a ``line_num`` column if it is missing. ``sizes`` holds each order's line ``count``.

    Rejected lines also reserve a number, so they can be loaded later without key collisions.
    """
    if "line_num" in lines.columns:
        return lines
    # Break ties on the remaining columns so numbering is deterministic across task retries.
    sort_keys = [
        asc_nulls_last(name)
        for name in dict.fromkeys([*LINE_SORT_COLUMNS, *tiebreakers, *lines.columns])
    ]
    numbered_lines = with_row_numbers(lines, "order_id", sort_keys, "line_num", sizes)
    return numbered_lines.withColumn("line_num", col("line_num").cast(INT))


def format_rejected_lines(lines: DataFrame) -> DataFrame:
    """Select the rejection reason, reserved line number and all staging columns."""
    line_num = when(isnotnull("order_id"), col("line_num")).alias("line_num")
    return lines.select("reason", line_num, *STAGING.names)


def fact_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    last_key: int,
    sizes: Mapping[Key, DataFrame] | None = None,
) -> DataFrame:
    """Convert valid lines to fact rows. ``warehouse`` must contain every member they reference.

    Each line has a 1-based ``position``, so ``fact_key`` continues from ``last_key`` without gaps.
    ``sizes`` optionally maps each natural key to the batch's line ``count`` per dimension member.
    """
    key_lookups = {}
    for dimension in DIMENSIONS:
        if dimension.key not in lines.columns:
            key_lookups |= dimension.keys(warehouse.read(dimension.table), lines)
    derived_keys = {**derive_date_keys(), "fact_key": col("position") + last_key}
    keyed_lines = lookup_join(lines, key_lookups, sizes=sizes).withColumns(derived_keys)
    return keyed_lines.select(
        *(col(field.name).cast(field.dataType) for field in WH_FACT)
    )


def derive_date_keys() -> dict[str, Column]:
    """Return expressions that derive both date keys without joining the date dimension."""
    return {f"{name}_key": date_key(name) for name in DATE_COLUMNS}


def with_natural_keys(
    fact: DataFrame,
    warehouse: Warehouse,
    location_attributes: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Resolve the location, product and customer surrogate keys of fact rows to natural keys."""
    natural_keys = (*LOCATION_COLUMNS, "product_id", "customer_id")
    joined = lookup_join(
        fact, warehouse.attributes(*natural_keys, *location_attributes), how
    )
    return joined.select(
        "fact_key",
        *LINE_KEY,
        *natural_keys,
        *derive_date_keys(),
        *DATE_COLUMNS,
        "quantity",
        *AMOUNT_TYPES,
        *_DETAIL_COLUMNS,
        *location_attributes,
    )
