"""DuckDB reference queries for the model outputs that can be computed directly from the data."""

from __future__ import annotations

from tillhouse.models.recommend import PRIOR_PRODUCTS
from tillhouse.reports.sql import LINE_MARGINS, RFM_SEGMENTS_INTENDED

_CUTOFF = "(SELECT (max(order_date) - to_months(12))::DATE FROM wh_fact)"

DISCOUNT_MARGIN_REGRESSIONS = f"""
    WITH fits AS (
        SELECT category, sub_category, count(*) AS line_count,
            count(DISTINCT discount) > 1 AS has_fit, count(DISTINCT margin) > 1 AS varies,
            regr_intercept(margin, discount) AS a, regr_slope(margin, discount) AS b,
            regr_r2(margin, discount) AS r2
        FROM {LINE_MARGINS} GROUP BY ALL
    )
    SELECT category, sub_category, line_count, if(has_fit, a, NULL) AS intercept,
        if(has_fit, if(varies, b, 0), NULL) AS slope, if(has_fit AND varies, r2, NULL) AS r_squared,
        if(slope < -1e-9, -intercept / slope, NULL) AS break_even_discount
    FROM fits
"""

CUSTOMER_MEASURES = f"""
    SELECT customer_id, recency_days, order_count, total_sales FROM ({RFM_SEGMENTS_INTENDED})
"""

_CUSTOMERS_AT_CUTOFF = f"""
    (SELECT *, {_CUTOFF} AS cutoff FROM wh_fact) JOIN wh_customer USING (customer_key)
    GROUP BY customer_id, cutoff HAVING min(order_date) <= cutoff
"""

HOLDOUT_CHURN = f"""
    SELECT customer_id, max(order_date) <= cutoff AS churned,
        (cutoff - max(order_date) FILTER (order_date <= cutoff))::INTEGER AS recency_days
    FROM {_CUSTOMERS_AT_CUTOFF}
"""

HOLDOUT_CUSTOMER_SALES = f"""
    SELECT customer_id,
        coalesce(
            sum(sales) FILTER (order_date <= cutoff AND order_date > cutoff - to_months(12)), 0
        )::DECIMAL(28,4) AS prior_sales,
        coalesce(sum(sales) FILTER (order_date > cutoff), 0)::DECIMAL(28,4) AS actual_sales
    FROM {_CUSTOMERS_AT_CUTOFF}
"""

HOLDOUT_LINES = """
    SELECT fact_key, profit < 0 AS is_loss FROM wh_fact WHERE sales > 0 AND profit IS NOT NULL
    QUALIFY year(order_date) = max(year(order_date)) OVER ()
"""

HOLDOUT_MARKET_MONTHS = """
    WITH lines AS (
        SELECT market, date_trunc('month', order_date)::DATE AS month, sales
        FROM wh_fact JOIN wh_location USING (location_key)
    ), tests AS (
        SELECT (max(month) - to_months(unnest(range(12))::INTEGER))::DATE AS sales_month FROM lines
    )
    SELECT market, sales_month,
        coalesce(sum(sales) FILTER (month = sales_month), 0)::DECIMAL(28,4) AS actual_sales,
        coalesce(sum(sales) FILTER (month = sales_month - to_months(12)), 0)::DECIMAL(28,4)
            AS year_before_sales
    FROM lines, tests GROUP BY ALL HAVING min(month) < (SELECT min(sales_month) FROM tests)
"""

# Exhaustive scoring: every sold product, for every customer who has not bought it.
PRODUCT_SCORES = f"""
    WITH owned AS (
        SELECT DISTINCT customer_key, product_id, coalesce(sub_category, '') AS shelf
        FROM wh_fact JOIN wh_product USING (product_key) WHERE quantity > 0 OR quantity IS NULL
    ), products AS (
        SELECT product_id, shelf, count(*) AS buyers, sum(count(*)) OVER () AS all_sold,
            sum(count(*)) OVER (PARTITION BY shelf) AS sold
        FROM owned GROUP BY product_id, shelf
    ), shelves AS (SELECT customer_key, shelf, count(*) AS held FROM owned GROUP BY ALL),
    totals AS (SELECT customer_key, count(*) AS all_held FROM owned GROUP BY ALL)
    SELECT customer_id, product_id,
        (coalesce(held, 0) + {PRIOR_PRODUCTS} * sold / all_sold)
            / (coalesce(all_held, 0) + {PRIOR_PRODUCTS}) * buyers / sold AS score
    FROM (FROM wh_customer, products) ANTI JOIN owned USING (customer_key, product_id)
    LEFT JOIN shelves USING (customer_key, shelf) LEFT JOIN totals USING (customer_key)
"""
