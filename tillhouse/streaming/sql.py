"""DuckDB reference queries that compute each stream's final state from the full input.

Surrogate keys assigned by the streams are omitted.
"""

from __future__ import annotations

from tillhouse.functions.sql import day_key
from tillhouse.plans.sql import VALIDATED_RECORDS

_FIRST_MESSAGES = """(
    FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id, line_num ORDER BY sent_at, message_id) = 1)"""
_NOT_LOADED = f"{_FIRST_MESSAGES} ANTI JOIN wh_fact USING (order_id, line_num)"
_KEYS = "order_date, ship_date, customer_id, product_id, market, country, state, city"
_KEY_IS_NULL = " OR ".join(f"{name} IS NULL" for name in _KEYS.split(", "))

FILE_TALLY = f"""
    SELECT file_name, count(*) FILTER (verdict = 'accepted') AS accepted,
        count(*) FILTER (verdict NOT IN ('accepted', 'skipped')) AS rejected,
        count(*) FILTER (verdict = 'skipped') AS skipped,
        coalesce(sum(try_cast(quantity AS INTEGER)) FILTER (verdict = 'accepted'), 0)::BIGINT
            AS accepted_quantity
    FROM ({VALIDATED_RECORDS}) GROUP BY ALL
"""

STREAMED_LINES = f"""
    SELECT order_id, line_num, message_id, customer_id, product_id, market, country, state, city,
        {day_key("order_date")} AS order_date_key, {day_key("ship_date")} AS ship_date_key,
        order_date, ship_date, quantity, sales, discount, profit, shipping_cost,
        (ship_date - order_date)::INTEGER AS delivery_time
    FROM {_NOT_LOADED} WHERE NOT ({_KEY_IS_NULL} OR product_name IS NULL)
"""

CURRENT_PRODUCTS = """
    SELECT product_id, product_name, sub_category, category, message_id AS last_message_id
    FROM (FROM wh_product UNION ALL BY NAME FROM order_feed)
    WHERE product_id || product_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sent_at DESC, message_id DESC) = 1
"""

DAILY_MARKET_SALES = f"""
    SELECT market, order_date, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
        coalesce(sum(sales), 0)::DECIMAL(28,4) AS total_sales,
        coalesce(sum(profit), 0)::DECIMAL(20,2) AS total_profit
    FROM {_FIRST_MESSAGES} GROUP BY ALL
"""

CUSTOMER_ACTIVITY = f"""
    SELECT customer_id, count(*) FILTER (is_new) AS new_lines, count(*) AS line_count,
        max(order_date) AS last_order_date, coalesce(sum(sales), 0)::DECIMAL(28,4) AS total_sales,
        CASE WHEN bool_and(is_new) THEN 'new'
            WHEN max(order_date) FILTER (NOT is_new)
                < min(order_date) FILTER (is_new) - to_months(12) THEN 'returned'
            ELSE 'active' END AS status
    FROM (
        SELECT customer_id, order_date, sales, true AS is_new FROM {_NOT_LOADED}
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        UNION ALL
        SELECT customer_id, order_date, sales, false
        FROM wh_fact JOIN wh_customer USING (customer_key))
    GROUP BY customer_id HAVING bool_or(is_new)
"""

HOURLY_QUALITY = f"""
    SELECT to_timestamp(floor(epoch_us(sent_at) / 3600000000) * 3600) AT TIME ZONE 'UTC'
            AS window_start,
        count(*) AS delivery_count, count(DISTINCT message_id) AS message_count,
        count(DISTINCT message_id) FILTER ({_KEY_IS_NULL}) AS missing_key_count,
        count(DISTINCT message_id) FILTER (quantity < 0) AS negative_quantity_count,
        count(DISTINCT message_id) FILTER (ship_date < order_date) AS negative_delivery_count,
        count(DISTINCT message_id) FILTER (profit < 0) AS loss_count
    FROM order_feed GROUP BY ALL
"""

OUTLIER_ALERTS = """
    WITH fences AS (
        SELECT sub_category,
            round(quantile_cont(profit::DOUBLE, 0.25), 4)::DECIMAL(14,4) AS q1,
            round(quantile_cont(profit::DOUBLE, 0.75), 4)::DECIMAL(14,4) AS q3,
            (q1 - 1.5 * (q3 - q1))::DECIMAL(16,5) AS lower_fence,
            (q3 + 1.5 * (q3 - q1))::DECIMAL(16,5) AS upper_fence
        FROM wh_fact JOIN wh_product USING (product_key) GROUP BY sub_category
    )
    SELECT DISTINCT message_id, order_id, line_num, sub_category, profit, lower_fence, upper_fence,
        if(profit < lower_fence, 'low', 'high') AS side
    FROM order_feed JOIN fences USING (sub_category)
    WHERE profit NOT BETWEEN lower_fence AND upper_fence
"""
