"""DuckDB SQL equivalents of the data quality checks."""

from __future__ import annotations

from tillhouse.functions.sql import (
    double_to_decimal,
    day,
    day_key,
    finite_or_null,
    percent,
)
from tillhouse.plans.sql import BATCH_CTES, STAGED_LINES
from tillhouse.sources.schemas import AMOUNT_TYPES, DATE_COLUMNS, ORDER_LINES

_LOCATION_COLUMNS = "market, country, state, city"
_HAS_LOCATION = "market || country || state || city IS NOT NULL"
_LINE_MEASURES = ("quantity", *AMOUNT_TYPES)
_REQUIRED = f"order_id, order_date, ship_date, customer_id, {_LOCATION_COLUMNS}, product_id, product_name"


def _union_all(statements) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def _is_present(name: str) -> str:
    return (
        f"{name} IS NOT NULL AND NOT isnan({name})"
        if name in AMOUNT_TYPES
        else f"{name} IS NOT NULL"
    )


def _frequencies(name: str) -> str:
    return f"(SELECT count(*) AS n FROM order_lines WHERE {_is_present(name)} GROUP BY {name})"


NULL_COUNTS = _union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER (NOT ({_is_present(name)})) AS null_count FROM order_lines"""
    for name in ORDER_LINES.names
)

COLUMN_PROFILE = _union_all(
    f"""SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count,
        count(*) AS distinct_count, coalesce(max(n), 0) AS top_count, count(*) < 2 AS is_constant
    FROM {_frequencies(name)}""" for name in ORDER_LINES.names
)

KEY_DUPLICATION = _union_all(
    f"""SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count,
        count(*) AS distinct_count, count(*) FILTER (n > 1) AS repeated_keys
    FROM {_frequencies(name)}"""
    for name in ("product_id", "customer_id", "order_id", "row_id")
)

DATE_RANGE = f"""
    SELECT {", ".join(f"max({d}) AS maximum_{d}, min({d}) AS minimum_{d}" for d in DATE_COLUMNS)}
    FROM ({STAGED_LINES})
"""

INVALID_ENTRIES = _union_all(
    f"""SELECT '{rule}' AS rule, count(*) FILTER ({violation}) AS violation_count,
        count(*) AS row_count FROM order_lines"""
    for rule, violation in {
        "negative_quantity": "quantity < 0",
        "negative_delivery_time": f"{day('ship_date')} < {day('order_date')}",
        **{
            f"unreadable_{d}": f"{d} IS NOT NULL AND {day(d)} IS NULL"
            for d in DATE_COLUMNS
        },
    }.items()
)

NEGATIVE_PROFIT = f"""
    SELECT count(*) AS line_count, count(*) FILTER (profit < 0) AS loss_line_count,
        {percent("loss_line_count", "line_count", 2, 5)} AS loss_pct,
        coalesce(sum(least(profit, 0)), 0) AS total_loss
    FROM order_lines WHERE isfinite(profit)
"""

_NULL_NAMES = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in _REQUIRED.split(", ")
)
MISSING_REQUIRED_VALUES = f"""
    SELECT row_id, order_id, concat_ws(',', {_NULL_NAMES}) AS missing_columns,
        len(string_split(missing_columns, ','))::INTEGER AS missing_count
    FROM order_lines WHERE missing_columns <> ''
"""

IQR_FENCES = _union_all(
    f"""WITH measured AS (SELECT {name}::DOUBLE AS v FROM ({STAGED_LINES})), fenced AS (
        SELECT '{name}' AS measure, count(v) AS value_count, quantile_cont(v, 0.25) AS q1,
            quantile_cont(v, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS lower_fence,
            q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM measured)
    SELECT *, (SELECT count(*) FROM measured WHERE lower_fence - v > 1e-9) AS low_outliers,
        (SELECT count(*) FROM measured WHERE v - upper_fence > 1e-9) AS high_outliers
    FROM fenced""" for name in (*_LINE_MEASURES, "delivery_time")
)

_FLAGS = ", ".join(
    f"""(SELECT ({finite_or_null(f"{name}::DOUBLE")} NOT BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9)
        IS TRUE FROM fences WHERE measure = '{name}') AS {name}_outlier"""
    for name in _LINE_MEASURES
)
OUTLIER_FLAGS = f"""
    WITH fences AS ({IQR_FENCES})
    SELECT *, {" OR ".join(f"{name}_outlier" for name in _LINE_MEASURES)} AS is_outlier
    FROM (SELECT row_id, order_id, {_FLAGS} FROM order_lines)
"""

DIMENSION_CONFLICTS = f"""
    SELECT dimension, business_id, {_LOCATION_COLUMNS}, variant_count, line_count FROM (
        SELECT 'location' AS dimension, {_LOCATION_COLUMNS},
            count(DISTINCT [market2, region]) AS variant_count,
            count(*) AS line_count
        FROM order_lines WHERE {_HAS_LOCATION} GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'product' AS dimension, product_id AS business_id, count(*) AS line_count,
            count(DISTINCT [product_name, sub_category, category]) AS variant_count
        FROM order_lines WHERE product_id IS NOT NULL GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'customer' AS dimension, customer_id AS business_id, count(*) AS line_count,
            count(DISTINCT [customer_name]) AS variant_count
        FROM order_lines WHERE customer_id IS NOT NULL GROUP BY ALL)
    WHERE variant_count > 1
"""

REUSED_ORDER_IDS = f"""
    SELECT order_id, count(DISTINCT customer_id) AS customer_count,
        count(DISTINCT {day("order_date")}) AS date_count,
        count(DISTINCT [{_LOCATION_COLUMNS}]) FILTER ({_HAS_LOCATION}) AS place_count, count(*) AS line_count
    FROM order_lines WHERE order_id IS NOT NULL
    GROUP BY ALL HAVING greatest(customer_count, date_count, place_count) > 1
"""

RESENT_ORDER_DRIFT = f"""
    WITH loaded AS (
        SELECT order_id, count(*) AS n, coalesce(sum(quantity), 0)::BIGINT AS units,
            coalesce(sum(sales), 0)::DECIMAL(28,4) AS amount
        FROM wh_fact GROUP BY ALL
    ), resent AS (
        SELECT order_id, count(*) AS n, coalesce(sum(quantity), 0)::BIGINT AS units,
            coalesce(sum({double_to_decimal("sales", "DECIMAL(18,4)")}), 0)::DECIMAL(28,4) AS amount
        FROM order_lines GROUP BY ALL
    )
    SELECT order_id, f.n AS fact_lines, b.n AS batch_lines, f.units AS fact_quantity,
        b.units AS batch_quantity, f.amount AS fact_sales, b.amount AS batch_sales
    FROM loaded f JOIN resent b USING (order_id)
    WHERE (f.n, f.units, f.amount) <> (b.n, b.units, b.amount)
"""

PRODUCT_IDENTITY_GROUPS = """
    WITH RECURSIVE names AS (
        SELECT product_id, product_name FROM wh_product
        UNION SELECT product_id, product_name FROM order_lines WHERE product_id IS NOT NULL
    ), reach AS (
        SELECT product_id, product_id AS other FROM names
        UNION
        SELECT reach.product_id, b.product_id FROM reach
        JOIN names a ON a.product_id = reach.other JOIN names b ON b.product_name = a.product_name
    )
    SELECT reach.product_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
        count(DISTINCT product_name) AS name_count
    FROM reach JOIN names ON names.product_id = other GROUP BY ALL
"""

_FOREIGN_KEYS = (
    ("location_key", "wh_location", "location_key"),
    ("product_key", "wh_product", "product_key"),
    ("customer_key", "wh_customer", "customer_key"),
    ("order_date_key", "wh_date", "date_key"),
    ("ship_date_key", "wh_date", "date_key"),
)
FOREIGN_KEY_ORPHANS = _union_all(
    f"""SELECT '{key}' AS foreign_key, (SELECT count(*) FROM wh_fact) AS line_count,
        count(*) AS orphan_lines, count(DISTINCT {key}) AS orphan_keys
    FROM wh_fact WHERE {key} NOT IN (SELECT {primary_key} FROM {table})"""
    for key, table, primary_key in _FOREIGN_KEYS
)

ORPHAN_LINES = _union_all(
    f"""SELECT fact_key, order_id, line_num, sales, '{key}' AS foreign_key, {key} AS missing_key
    FROM wh_fact WHERE {key} NOT IN (SELECT {primary_key} FROM {table})"""
    for key, table, primary_key in _FOREIGN_KEYS
)

REQUIRED_VALUE_NULLS = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count
    FROM {table}"""
    for table, columns in {
        "wh_location": "location_key market country state city",
        "wh_product": "product_key product_id product_name",
        "wh_customer": "customer_key customer_id",
        "wh_date": "date_key full_date",
        "wh_fact": """fact_key order_id line_num location_key product_key customer_key
            order_date_key ship_date_key order_date ship_date""",
    }.items()
    for column in columns.split()
)

DERIVED_COLUMN_MISMATCHES = _union_all(
    f"""SELECT '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({column} IS DISTINCT FROM {expected_expr}) AS mismatch_count
    FROM wh_fact"""
    for column, expected_expr in {
        "order_date_key": day_key("order_date"),
        "ship_date_key": day_key("ship_date"),
        "delivery_time": "ship_date - order_date",
    }.items()
)

UNIQUE_KEY_REPEATS = _union_all(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_columns,
        coalesce(sum(n), 0)::BIGINT AS row_count, count(*) FILTER (n > 1) AS repeated_keys,
        coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})"""
    for table, keys in {
        "wh_location": ("location_key", "market,country,state,city"),
        "wh_product": ("product_key", "product_id"),
        "wh_customer": ("customer_key", "customer_id"),
        "wh_date": ("date_key", "full_date"),
        "wh_fact": ("fact_key", "order_id,line_num"),
        "order_feed": ("order_id,line_num",),
    }.items()
    for key in keys
)

ROW_RECONCILIATION = f"""{BATCH_CTES}
    SELECT wanted AS outcome,
        (SELECT count(*) FROM fates WHERE wanted IN (fates.outcome, 'main_dataset')) AS row_count
    FROM unnest(['main_dataset', 'fact_dataset', 'no_order', 'no_place', 'place_mismatch',
        'no_product', 'no_customer', 'no_date', 'bad_amount']) outcomes(wanted)
"""
