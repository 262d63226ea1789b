"""Reference DuckDB SQL for the load jobs' results, excluding job-assigned surrogate keys."""

from __future__ import annotations

from tillhouse.functions.sql import double_to_decimal, day, day_key, finite_or_null
from tillhouse.reports import sql as reports
from tillhouse.sources.schemas import (
    AMOUNT_TYPES,
    DESCRIPTIVE_COLUMNS,
    ORDER_LINES,
    WAREHOUSE_TABLES,
)

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_NUMBER_TYPES = {
    "row_id": "BIGINT",
    "quantity": "INTEGER",
    **dict.fromkeys(AMOUNT_TYPES, "DOUBLE"),
}
_NUMBER_PATTERNS = {
    "BIGINT": "-?[0-9]+",
    "INTEGER": "-?[0-9]+",
    "DOUBLE": r"-?[0-9]+(\.[0-9]+)?",
}
_HAS_INVALID_NUMBER = " OR ".join(
    f"({name} IS NOT NULL AND NOT (regexp_full_match({name}, '{_NUMBER_PATTERNS[data_type]}') "
    f"AND try_cast({name} AS {data_type}) IS NOT NULL))"
    for name, data_type in _NUMBER_TYPES.items()
)
_AMOUNT_CASTS = {
    name: double_to_decimal(name, data_type.simpleString())
    for name, data_type in AMOUNT_TYPES.items()
}

VALIDATED_RECORDS = f"""
    WITH split AS (
        SELECT *, list_transform(
            regexp_extract_all(raw_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
            lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS parts
        FROM export_file
    ), fields AS (
        SELECT *, {", ".join(f"parts[{index}] AS {name}" for index, name in enumerate(ORDER_LINES.names, 1))}
        FROM split
    )
    SELECT *, CASE
        WHEN raw_text = '' OR starts_with(raw_text, 'row_id,') THEN 'skipped'
        WHEN NOT regexp_full_match(raw_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN 'bad_quotes'
        WHEN len(parts) <> 27 THEN 'field_count'
        WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number'
        ELSE 'accepted' END AS verdict
    FROM fields
"""

QUARANTINED_RECORDS = f"""
    SELECT file_name, line_no, verdict AS reason, raw_text
    FROM ({VALIDATED_RECORDS}) WHERE verdict NOT IN ('accepted', 'skipped')
"""


def _staging_query(source: str, keep: str = "") -> str:
    return f"""
        SELECT *, (ship_date - order_date)::INTEGER AS delivery_time FROM (
            SELECT {keep} row_id, order_id, {day("order_date")} AS order_date,
                {day("ship_date")} AS ship_date, {", ".join(DESCRIPTIVE_COLUMNS)}, quantity,
                {", ".join(f"{finite_or_null(name)} AS {name}" for name in AMOUNT_TYPES)}
            FROM {source})
    """


STAGED_LINES = _staging_query("order_lines")
_ACCEPTED_RECORDS = f"""(
    SELECT * REPLACE ({", ".join(f"try_cast({name} AS {data_type}) AS {name}" for name, data_type in _NUMBER_TYPES.items())})
    FROM ({VALIDATED_RECORDS}) WHERE verdict = 'accepted')"""
STAGED_RECORDS = _staging_query(_ACCEPTED_RECORDS)

_LINE_NUMBER = """row_number() OVER (
    PARTITION BY order_id ORDER BY product_id, quantity, profit, sales, row_id)"""


def _batch_ctes(
    staging_query: str = STAGED_LINES,
    standing: bool = False,
    match_region: bool = True,
    line_number: str = _LINE_NUMBER,
    after: str | None = None,
) -> str:
    """Build the CTEs for a batch's dimension members and each line's validation outcome.

    With ``standing``, products and dates in the existing warehouse also count as valid. ``after``
    takes the CTEs of a previously loaded batch and includes its products and dates too.
    """
    products_query = "SELECT product_id FROM products"
    dates_query = "SELECT full_date FROM days"
    if after:
        products_query += f" UNION ({after} {products_query})"
        dates_query += f" UNION ({after} {dates_query})"
    if standing:
        products_query += " UNION SELECT product_id FROM wh_product"
        dates_query += " UNION SELECT full_date FROM wh_date"
    region_matches = (
        "s.market2 = p.market2 AND s.region = p.region" if match_region else "true"
    )
    amount_overflows = " OR ".join(
        f"({name} IS NOT NULL AND {cast} IS NULL)"
        for name, cast in _AMOUNT_CASTS.items()
    )
    return f"""
    WITH staged AS ({staging_query}),
    places AS (
        SELECT market, market2, country, state, region, city FROM staged
        WHERE market || country || state || city IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY market, country, state, city ORDER BY market2, region) = 1
    ), products AS (
        SELECT product_id, product_name, sub_category, category FROM staged
        WHERE product_id || product_name IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY product_id ORDER BY product_name, sub_category, category) = 1
    ), customers AS (
        SELECT customer_id, min(customer_name) AS customer_name FROM staged
        WHERE customer_id IS NOT NULL GROUP BY ALL
    ), days AS (
        SELECT min(order_date) + unnest(range(max(ship_date) - min(order_date) + 1))::INTEGER
            AS full_date
        FROM staged
    ), fates AS (
        SELECT s.* REPLACE (p.market2 AS market2, p.region AS region),
            {line_number}::INTEGER AS line_num,
            CASE WHEN order_id IS NULL THEN 'no_order'
                WHEN p.city IS NULL THEN 'no_place'
                WHEN ({region_matches}) IS NOT TRUE THEN 'place_mismatch'
                WHEN (product_id IN ({products_query})) IS NOT TRUE THEN 'no_product'
                WHEN customer_id IS NULL THEN 'no_customer'
                WHEN (order_date IN ({dates_query}) AND ship_date IN ({dates_query})) IS NOT TRUE THEN 'no_date'
                WHEN {amount_overflows} THEN 'bad_amount'
                ELSE 'fact_dataset' END AS outcome
        FROM staged s LEFT JOIN places p
            ON (s.market, s.country, s.state, s.city) = (p.market, p.country, p.state, p.city)
    ), kept AS (
        SELECT order_id, line_num, market, country, state, city, product_id, customer_id,
            {day_key("order_date")} AS order_date_key, {day_key("ship_date")} AS ship_date_key,
            order_date, ship_date, quantity,
            {", ".join(f"{cast} AS {name}" for name, cast in _AMOUNT_CASTS.items())},
            order_priority, ship_mode, delivery_time, market2, region
        FROM fates WHERE outcome = 'fact_dataset'
    )"""


BATCH_CTES = _batch_ctes()

LOCATION_MEMBERS = f"{BATCH_CTES} FROM places"
PRODUCT_MEMBERS = f"{BATCH_CTES} SELECT *, NULL::VARCHAR AS segment FROM products"
CUSTOMER_MEMBERS = f"{BATCH_CTES} FROM customers"
CALENDAR = f"""{BATCH_CTES}
    SELECT {day_key("full_date")} AS date_key, full_date, year(full_date)::INTEGER AS year,
        month(full_date)::INTEGER AS month, quarter(full_date)::INTEGER AS quarter,
        printf('%-9s', lower(monthname(full_date))) AS month_name,
        printf('%-9s', lower(dayname(full_date))) AS day_name,
        (isodow(full_date) % 7)::INTEGER AS day_of_week, isodow(full_date) > 5 AS is_weekend
    FROM days
"""
FACT_LINES = f"{BATCH_CTES} SELECT * EXCLUDE (market2, region) FROM kept"
FACT_LINES_OF_ANY_REGION = f"{_batch_ctes(match_region=False)} FROM kept"

BUILT_TABLE_SIZES = f"""{BATCH_CTES}
    SELECT * FROM (VALUES
        ('staging', (SELECT count(*) FROM staged)),
        ('dim_location', (SELECT count(*) FROM places)),
        ('dim_product', (SELECT count(*) FROM products)),
        ('dim_customer', (SELECT count(*) FROM customers)),
        ('dim_date', (SELECT count(*) FROM days)),
        ('fact', (SELECT count(*) FROM kept)),
        ('rejected', (SELECT count(*) FROM fates WHERE outcome <> 'fact_dataset'))
    ) sizes(table_name, row_count)
"""

EXPORT_SALES_BY_MARKET_AND_CATEGORY = f"""{_batch_ctes(STAGED_RECORDS)}
    SELECT market, category, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
        count(*) FILTER (profit < 0) AS loss_line_count, {reports.MONEY}
    FROM kept JOIN products USING (product_id) GROUP BY ALL
"""


def _dimension_merge_query(
    table: str,
    members_cte: str,
    natural_key: str,
    attributes: str,
    passthrough_columns: str = "",
) -> str:
    """Build a query that merges the batch's members into an existing dimension."""
    attribute_names = attributes.split(", ")
    merged_columns = ", ".join(
        f"if(b.sent, b.{name}, w.{name}) AS {name}" for name in attribute_names
    )
    has_changed = " OR ".join(
        f"b.{name} IS DISTINCT FROM w.{name}" for name in attribute_names
    )
    return f"""{BATCH_CTES}
        SELECT {natural_key}, {merged_columns}, {passthrough_columns}
            CASE WHEN w.known IS NULL THEN 'inserted'
                WHEN b.sent AND ({has_changed}) THEN 'updated' ELSE 'unchanged' END AS change
        FROM (SELECT *, true AS known FROM {table}) w
        FULL JOIN (SELECT *, true AS sent FROM {members_cte}) b USING ({natural_key})
    """


MERGED_LOCATIONS = _dimension_merge_query(
    "wh_location", "places", "market, country, state, city", "market2, region"
)
MERGED_PRODUCTS = _dimension_merge_query(
    "wh_product",
    "products",
    "product_id",
    "product_name, sub_category, category",
    "segment,",
)
MERGED_CUSTOMERS = _dimension_merge_query(
    "wh_customer", "customers", "customer_id", "customer_name"
)
EXTENDED_CALENDAR = f"""
    SELECT *, false AS is_new FROM wh_date
    UNION ALL
    SELECT *, true FROM ({CALENDAR})
    ANTI JOIN wh_date a USING (date_key) ANTI JOIN wh_date b USING (full_date)
"""
APPENDED_LINES = f"""{_batch_ctes(standing=True)}
    SELECT * EXCLUDE (market2, region) FROM kept ANTI JOIN wh_fact USING (order_id, line_num)
"""

_CHANGES = {
    "wh_location": f"SELECT change FROM ({MERGED_LOCATIONS})",
    "wh_product": f"SELECT change FROM ({MERGED_PRODUCTS})",
    "wh_customer": f"SELECT change FROM ({MERGED_CUSTOMERS})",
    "wh_date": f"SELECT if(is_new, 'inserted', 'unchanged') FROM ({EXTENDED_CALENDAR})",
    "wh_fact": f"""SELECT 'unchanged' FROM wh_fact
        UNION ALL SELECT 'inserted' FROM ({APPENDED_LINES})""",
}
REFRESH_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
        count(*) FILTER (change = 'inserted') AS inserted,
        count(*) FILTER (change = 'updated') AS updated, count(*) AS rows_after
    FROM ({changes_query}) after(change)""" for table, changes_query in _CHANGES.items()
)

_LATEST_REPAIRS = _staging_query(
    """(SELECT *, repair_id AS row_id, line_num AS kept_free FROM repaired_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_num ORDER BY repair_id DESC) = 1)""",
    keep="kept_free,",
)
RELOADED_LINES = f"""{_batch_ctes(_LATEST_REPAIRS, standing=True, line_number="kept_free")}
    SELECT kept.* EXCLUDE (market2, region), row_id AS repair_id
    FROM kept JOIN fates USING (order_id, line_num) ANTI JOIN wh_fact USING (order_id, line_num)
"""

_ORDER_TOTALS = (
    "order_id, (count(*), coalesce(sum(quantity), 0), coalesce(sum({}), 0)) AS totals"
)
CORRECTED_ORDERS = f"""{_batch_ctes(standing=True)},
    drifting AS (
        SELECT order_id, is_sound
        FROM (SELECT {_ORDER_TOTALS.format("sales")} FROM wh_fact GROUP BY order_id) loaded
        JOIN (SELECT {_ORDER_TOTALS.format(_AMOUNT_CASTS["sales"])},
                bool_and(outcome = 'fact_dataset') AS is_sound
            FROM fates GROUP BY order_id) resent USING (order_id)
        WHERE loaded.totals <> resent.totals
    )
    SELECT kept.* EXCLUDE (market2, region), true AS replaced
    FROM kept JOIN drifting USING (order_id) WHERE is_sound
    UNION ALL BY NAME
    SELECT wh_fact.* EXCLUDE (fact_key, location_key, product_key, customer_key),
        market, country, state, city, product_id, customer_id, false AS replaced
    FROM wh_fact JOIN drifting USING (order_id)
    LEFT JOIN wh_location USING (location_key)
    LEFT JOIN wh_product USING (product_key)
    LEFT JOIN wh_customer USING (customer_key)
    WHERE NOT is_sound
"""


def _channel_cte(name: str, lines_query: str, *previous_channels: str) -> str:
    """Build a CTE with each line's load status (``fate``), given the channels loaded before it."""
    previous_keys_sql = "".join(
        f" UNION SELECT order_id, line_num FROM {channel} WHERE fate = 'inserted'"
        for channel in previous_channels
    )
    return f"""{name} AS (
        SELECT l.order_id, l.line_num, customer_id, product_id, sales, profit,
            [market, country, state, city] AS place,
            CASE WHEN h.order_id IS NOT NULL THEN 'already_present'
                WHEN is_sound THEN 'inserted' ELSE 'rejected' END AS fate
        FROM ({lines_query}) l LEFT JOIN (SELECT DISTINCT order_id, line_num FROM wh_fact {previous_keys_sql}) h
            ON h.order_id = l.order_id AND h.line_num = l.line_num)"""


_VALIDATED_LINES = f"""
    SELECT * REPLACE ({_AMOUNT_CASTS["sales"]} AS sales, {_AMOUNT_CASTS["profit"]} AS profit),
        outcome = 'fact_dataset' AS is_sound
    FROM fates"""
_EXPORT_BATCH = _batch_ctes(
    _staging_query(_ACCEPTED_RECORDS, keep="file_name, line_no,"),
    standing=True,
    line_number=_LINE_NUMBER.replace("row_id", "row_id, file_name, line_no"),
    after=BATCH_CTES,
)
_FEED_BATCH = """
    SELECT *, order_date IS NOT NULL AND ship_date IS NOT NULL AND customer_id || product_id
        || product_name || market || country || state || city IS NOT NULL AS is_sound
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id, line_num ORDER BY sent_at, message_id) = 1"""
CHANNEL_TALLIES = f"""
    WITH {_channel_cte("flat", _batch_ctes(standing=True) + _VALIDATED_LINES)},
    {_channel_cte("exported", _EXPORT_BATCH + _VALIDATED_LINES, "flat")},
    {_channel_cte("fed", _FEED_BATCH, "flat", "exported")},
    every_row AS (
        SELECT 'order_lines' AS source, * FROM flat
        UNION ALL BY NAME SELECT 'export_file' AS source, * FROM exported
        UNION ALL BY NAME SELECT 'order_feed' AS source, * FROM fed
        UNION ALL BY NAME
        SELECT 'export_file' AS source, if(verdict = 'skipped', 'skipped', 'rejected') AS fate
        FROM ({VALIDATED_RECORDS}) WHERE verdict <> 'accepted'
        UNION ALL BY NAME
        SELECT 'order_feed' AS source, 'skipped' AS fate FROM order_feed
        QUALIFY row_number() OVER (PARTITION BY order_id, line_num) > 1
    ), inserted AS (
        SELECT *, fate = 'inserted' AS is_new FROM every_row
    )
    SELECT name AS source, count(fate) AS input_rows,
        count(*) FILTER (fate = 'skipped') AS skipped,
        count(*) FILTER (fate = 'already_present') AS already_present,
        count(*) FILTER (is_new) AS inserted, count(*) FILTER (fate = 'rejected') AS rejected,
        coalesce(sum(sales) FILTER (is_new), 0)::DECIMAL(28,4) AS inserted_sales,
        coalesce(sum(profit) FILTER (is_new), 0)::DECIMAL(20,2) AS inserted_profit,
        count(DISTINCT customer_id)
            FILTER (is_new AND customer_id NOT IN (SELECT customer_id FROM wh_customer))
            AS new_customers,
        count(DISTINCT product_id)
            FILTER (is_new AND product_id NOT IN (SELECT product_id FROM wh_product))
            AS new_products,
        count(DISTINCT place) FILTER (is_new AND place NOT IN (
            SELECT [market, country, state, city] FROM wh_location)) AS new_places
    FROM (VALUES ('order_lines'), ('export_file'), ('order_feed'), ('all')) names(name)
    LEFT JOIN inserted ON name IN (inserted.source, 'all')
    GROUP BY name
"""

MONTHLY_SUMMARY = f"""
    SELECT date_trunc('month', order_date)::DATE AS order_month, market, country,
        count(*) AS line_count, count(is_new) AS new_lines,
        count(DISTINCT order_id) AS order_count, {reports.MONEY},
        sum(count(is_new)) OVER (PARTITION BY order_month) > 0 AS refreshed
    FROM (FROM wh_fact LEFT JOIN wh_location USING (location_key)
        UNION ALL BY NAME SELECT *, true AS is_new FROM ({APPENDED_LINES}))
    GROUP BY order_month, market, country
"""

DATA_DICTIONARY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        lower(typeof(min({column}))).replace('varchar', 'string').replace('integer', 'int')
            AS data_type,
        {column == schema.names[0]} AS is_primary_key,
        CASE WHEN is_primary_key THEN NULL
            WHEN column_name LIKE '%date_key' THEN 'wh_date.date_key'
            WHEN column_name LIKE '%key' THEN 'wh_' || column_name[:-5] || '.' || column_name
        END AS refers_to,
        count(*) AS row_count, count(*) - count({column}) AS null_count
    FROM {table}"""
    for table, schema in WAREHOUSE_TABLES.items()
    for column in schema.names
)

YEARLY_CONTROL_TOTALS = f"""
    SELECT year(order_date)::INTEGER AS order_year, count(*) AS line_count,
        count(DISTINCT order_id) AS order_count, min(order_date) AS first_order_date,
        max(order_date) AS last_order_date, {reports.MONEY}
    FROM wh_fact GROUP BY ALL
"""

WIDE_LINES = """
    SELECT fact_key, order_id, line_num, order_date, ship_date, ship_mode, quantity, sales,
        discount, profit, shipping_cost, market, region, country, state, city, product_id,
        product_name, category, sub_category, customer_id, customer_name,
        ordered.year AS order_year, ordered.quarter AS order_quarter,
        shipped.is_weekend AS shipped_on_weekend
    FROM wh_fact
    LEFT JOIN wh_location USING (location_key)
    LEFT JOIN wh_product USING (product_key)
    LEFT JOIN wh_customer USING (customer_key)
    LEFT JOIN wh_date ordered ON ordered.date_key = order_date_key
    LEFT JOIN wh_date shipped ON shipped.date_key = ship_date_key
"""

_STANDARD_REPORTS = (
    "yoy_growth_by_market",
    "subcategory_rank",
    "country_contribution",
    "discount_profit_trend",
    "delivery_time_by_mode",
    "top_country_subcategories",
    "rfm_segment_share",
    "recency_quintile",
    "seasonal_sales",
    "inactive_customers",
    "monthly_churn",
    "top_products_by_market_year",
    "subcategory_profit_share",
    "cohort_customers",
)
REPORT_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({getattr(reports, name.upper())})"
    for name in _STANDARD_REPORTS
)
