"""DuckDB reference queries for each report. DuckDB sorts nulls last by default."""

from __future__ import annotations

from tillhouse.functions.sql import day, percent, ratio, segment

MONEY = "sum(sales)::DECIMAL(28,4) AS total_sales, sum(profit)::DECIMAL(20,2) AS total_profit"

_YEAR = "year(order_date)::INTEGER"
_MONTH = "date_trunc('month', order_date)::DATE"
_TODAY = "(SELECT max(order_date) FROM wh_fact)"
_PLACED = "wh_fact JOIN wh_location USING (location_key)"
_STOCKED = "wh_fact JOIN wh_product USING (product_key)"
_PLACED_AND_STOCKED = f"{_PLACED} JOIN wh_product USING (product_key)"
_BOUGHT = "wh_fact JOIN wh_customer USING (customer_key)"
_MARKET_YEARS = (
    f"SELECT market, {_YEAR} AS selling_year, {MONEY} FROM {_PLACED} GROUP BY ALL"
)
_PROFIT_BINS = "'High Profit Margin Year', 'Positive Profit Margin Year'"

# Markets

YOY_GROWTH_BY_MARKET = f"""
    WITH placed AS (
        SELECT *,
            row_number() OVER (PARTITION BY market ORDER BY total_sales, selling_year) AS by_sales,
            row_number() OVER (PARTITION BY market ORDER BY total_profit, selling_year) AS by_profit
        FROM ({_MARKET_YEARS})
    )
    SELECT y.market, y.selling_year,
        {percent("y.total_sales - s.total_sales", "s.total_sales")} AS yoy_sales_growth,
        {percent("y.total_profit - p.total_profit", "p.total_profit")} AS yoy_profit_growth,
        if(yoy_profit_growth > yoy_sales_growth, {_PROFIT_BINS}) AS profit_bin
    FROM placed y
    JOIN placed s ON (s.market, s.by_sales + 1) = (y.market, y.by_sales)
    JOIN placed p ON (p.market, p.by_profit + 1) = (y.market, y.by_profit)
    WHERE s.total_sales + p.total_profit IS NOT NULL
"""

YOY_GROWTH_INTENDED = f"""
    WITH years AS ({_MARKET_YEARS})
    SELECT y.*,
        {percent("y.total_sales - b.total_sales", "abs(b.total_sales)")} AS yoy_sales_growth,
        {percent("y.total_profit - b.total_profit", "abs(b.total_profit)")} AS yoy_profit_growth,
        if(yoy_sales_growth + yoy_profit_growth IS NULL, NULL,
            if(yoy_profit_growth > yoy_sales_growth, {_PROFIT_BINS})) AS profit_bin
    FROM years y LEFT JOIN years b ON b.market = y.market AND b.selling_year + 1 = y.selling_year
"""

COUNTRY_CONTRIBUTION = f"""
    WITH overall AS (SELECT {MONEY} FROM wh_fact), shares AS (
        SELECT order_year, country,
            {percent("c.total_sales", "overall.total_sales")} AS sales_contribution_pct,
            {percent("c.total_profit", "overall.total_profit")} AS profit_contribution_pct
        FROM (SELECT {_YEAR} AS order_year, country, {MONEY} FROM {_PLACED} GROUP BY ALL) c, overall
    )
    SELECT *, (dense_rank() OVER by_sales)::INTEGER AS sales_contribution_pct_rnk,
        (dense_rank() OVER by_profit)::INTEGER AS profit_contribution_pct_rnk
    FROM shares
    WINDOW by_sales AS (PARTITION BY order_year ORDER BY sales_contribution_pct DESC NULLS FIRST),
        by_profit AS (PARTITION BY order_year ORDER BY profit_contribution_pct DESC NULLS FIRST)
    QUALIFY greatest(sales_contribution_pct_rnk, profit_contribution_pct_rnk) <= 5
"""

TOP_COUNTRY_SUBCATEGORIES = f"""
    SELECT country, sub_category, sum(profit)::DECIMAL(20,2) AS total_profit,
        (rank() OVER (PARTITION BY country ORDER BY total_profit DESC NULLS FIRST))::INTEGER
            AS profit_product_rnk
    FROM {_PLACED_AND_STOCKED}
    SEMI JOIN (
        SELECT country FROM {_PLACED} GROUP BY country
        QUALIFY row_number() OVER (ORDER BY sum(profit) DESC NULLS FIRST, country) <= 3
    ) USING (country)
    GROUP BY country, sub_category
"""

TOP_PRODUCTS_BY_MARKET_YEAR = f"""
    SELECT *, (rank() OVER best_first)::INTEGER AS profit_rnk
    FROM (
        SELECT market, {_YEAR} AS order_year, product_name, {MONEY}
        FROM {_PLACED_AND_STOCKED} GROUP BY ALL)
    WINDOW best_first AS (PARTITION BY market, order_year ORDER BY total_profit DESC NULLS FIRST)
    QUALIFY profit_rnk <= 10
"""

SEASONAL_SALES = f"""
    SELECT region, category,
        if(month BETWEEN 1 AND 12,
            ['Winter', 'Spring', 'Summer', 'Fall'][month % 12 // 3 + 1], NULL)
            AS season,
        count(*) AS total_order_count, avg(sales) AS avg_total_sales,
        avg(profit) AS avg_total_profit
    FROM {_PLACED_AND_STOCKED} JOIN wh_date ON date_key = order_date_key
    GROUP BY ALL
"""

# Products

SUBCATEGORY_RANK = f"""
    SELECT *, (rank() OVER by_sales)::INTEGER AS sales_rank,
        (rank() OVER by_profit)::INTEGER AS profit_rank
    FROM (SELECT category, sub_category, {MONEY} FROM {_STOCKED} GROUP BY ALL)
    WINDOW by_sales AS (PARTITION BY category ORDER BY total_sales DESC NULLS FIRST),
        by_profit AS (PARTITION BY category ORDER BY total_profit DESC NULLS FIRST)
"""

SUBCATEGORY_PROFIT_SHARE = f"""
    SELECT category, sub_category, total_profit AS sub_category_total,
        {percent("total_profit", "sum(total_profit) OVER (PARTITION BY category)")} AS profit_share
    FROM ({SUBCATEGORY_RANK}) WHERE category IS NOT NULL
"""

SUBCATEGORY_MARGIN_EXTREMES = f"""
    SELECT *,
        if(margin_pct IS NULL, NULL, rank() OVER (ORDER BY margin_pct DESC))::INTEGER AS best_rank,
        if(margin_pct IS NULL, NULL, rank() OVER (ORDER BY margin_pct))::INTEGER AS worst_rank
    FROM (
        SELECT category, sub_category, {MONEY},
            if(total_sales > 0, {percent("total_profit", "total_sales")}, NULL) AS margin_pct
        FROM {_STOCKED} WHERE sales + profit IS NOT NULL GROUP BY category, sub_category)
"""


def _discount_trend(
    profit: str, sequence_col: str, profit_up_discount_down_label: str
) -> str:
    """Build the query comparing each category's yearly ``profit`` with the previous row, ``b``."""
    return f"""
    WITH means AS (
        SELECT {_YEAR} AS order_year, category,
            {ratio("sum(profit)", "count(profit)", 0, 10)} AS whole,
            {ratio("sum(profit)", "count(profit)", 2, 12)} AS cents,
            {ratio("sum(discount)", "count(discount)", 3, 6)} AS discount,
            row_number() OVER (PARTITION BY category ORDER BY order_year) AS nth
        FROM {_STOCKED} GROUP BY order_year, category
    )
    SELECT y.order_year, y.category, y.{profit}::DECIMAL(12,2) AS avg_profit,
        y.discount AS avg_discount_applied,
        CASE sign(y.{profit} - b.cents) || ' ' || sign(y.discount - b.discount)
            WHEN '1 1' THEN 'both increased'
            WHEN '1 -1' THEN '{profit_up_discount_down_label}'
            WHEN '-1 1' THEN 'profit dropped but discount increased'
            WHEN '-1 -1' THEN 'both dropped'
            ELSE 'unknown' END AS yearly_profit_discount_trend
    FROM means y
    LEFT JOIN means b
        ON b.category IS NOT DISTINCT FROM y.category AND b.{sequence_col} + 1 = y.{sequence_col}
    """


DISCOUNT_PROFIT_TREND = _discount_trend(
    "whole", "nth", "profit incresed while discount dropped"
)
DISCOUNT_PROFIT_TREND_INTENDED = _discount_trend(
    "cents", "order_year", "profit increased while discount dropped"
)

LINE_MARGINS = f"""(
    SELECT category, sub_category, discount::DOUBLE AS discount,
        (profit * 10000)::HUGEINT / (sales * 10000)::HUGEINT AS margin
    FROM {_STOCKED} WHERE sales > 0 AND discount + profit IS NOT NULL)"""

DISCOUNT_MARGIN_CORRELATION = f"""
    SELECT category, count(*) AS line_count, avg(discount) AS avg_discount,
        avg(margin) AS avg_margin,
        if(least(count(DISTINCT discount), count(DISTINCT margin)) > 1,
            corr(discount, margin), NULL)
            AS correlation
    FROM {LINE_MARGINS} GROUP BY ALL
"""

PRODUCT_SALES_PARETO = f"""
    WITH ranked AS (
        SELECT product_id, sum(sales)::DECIMAL(28,4) AS total_sales,
            row_number() OVER largest_first AS sales_position,
            sum(total_sales) OVER largest_first AS so_far, sum(total_sales) OVER () AS overall
        FROM {_STOCKED} GROUP BY product_id HAVING total_sales > 0
        WINDOW largest_first AS (ORDER BY sum(sales) DESC, product_id)
    )
    SELECT product_id, total_sales, sales_position,
        {percent("so_far", "overall", 4, 7)} AS cumulative_pct,
        CASE WHEN so_far - total_sales < overall * 0.80 THEN 'A'
            WHEN so_far - total_sales < overall * 0.95 THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked
"""

# Segmentation


def _quintile(order_by: str) -> str:
    return f"(ntile(5) OVER (ORDER BY {order_by} NULLS FIRST, customer_id))::INTEGER"


_SEGMENT = segment("concat(recency_score, frequency_score, monetary_score)")

RFM_SCORES = f"""
    SELECT customer_id, ({_TODAY} - max(order_date))::INTEGER AS latest_order_date_diff,
        count(*) AS number_of_orders, sum(sales)::DECIMAL(28,4) AS total_sales,
        {_quintile("max(order_date)")} AS recency_score,
        {_quintile("count(*) DESC")} AS frequency_score,
        {_quintile("sum(sales) DESC")} AS monetary_score
    FROM {_BOUGHT} GROUP BY customer_id
"""

RECENCY_QUINTILE = f"""
    SELECT customer_id, latest_order_date_diff AS delivery_day_gap, recency_score AS day_rank
    FROM ({RFM_SCORES})
"""

RFM_SEGMENT_SUMMARY = f"""
    SELECT {_SEGMENT} AS rfm_segment, count(*) AS customer_count,
        {ratio("sum(latest_order_date_diff)", "count(*)", 2, 12)} AS avg_delivery_timing,
        {ratio("sum(number_of_orders)", "count(*)", 2, 20)} AS avg_order_count,
        {ratio("sum(total_sales)", "count(total_sales)")} AS avg_sales_amount
    FROM ({RFM_SCORES}) GROUP BY ALL
"""

RFM_SEGMENT_SHARE = f"""
    SELECT rfm_segment,
        {percent("customer_count", "sum(customer_count) OVER ()", 2, 5)} AS customer_percentage
    FROM ({RFM_SEGMENT_SUMMARY})
"""


def _segments_as_of(as_of_date: str) -> str:
    return f"""
    SELECT *, {_SEGMENT} AS rfm_segment FROM (
        SELECT customer_id, ({_TODAY} - max(order_date))::INTEGER AS recency_days,
            count(DISTINCT order_id) AS order_count,
            coalesce(sum(sales), 0)::DECIMAL(28,4) AS total_sales,
            {_quintile("max(order_date)")} AS recency_score,
            {_quintile("count(DISTINCT order_id)")} AS frequency_score,
            {_quintile("coalesce(sum(sales), 0)")} AS monetary_score
        FROM {_BOUGHT} WHERE order_date <= {as_of_date} GROUP BY customer_id)
    """


RFM_SEGMENTS_INTENDED = _segments_as_of(_TODAY)

RFM_SEGMENT_SUMMARY_INTENDED = f"""
    SELECT rfm_segment, count(*) AS customer_count,
        {ratio("sum(recency_days)", "count(*)", 2, 12)} AS avg_recency_days,
        {ratio("sum(order_count)", "count(*)", 2, 20)} AS avg_order_count,
        {ratio("sum(total_sales)", "count(*)")} AS avg_sales_amount,
        {percent("count(*)", "sum(count(*)) OVER ()", 2, 5)} AS customer_percentage
    FROM ({RFM_SEGMENTS_INTENDED}) GROUP BY rfm_segment
"""

RFM_SEGMENT_MIGRATION = f"""
    SELECT earlier.rfm_segment AS from_segment, latest.rfm_segment AS to_segment,
        count(*) AS customer_count
    FROM ({RFM_SEGMENTS_INTENDED}) latest
    LEFT JOIN ({_segments_as_of(f"{_TODAY} - to_months(12)")}) earlier USING (customer_id)
    GROUP BY ALL
"""

# Customers

INACTIVE_CUSTOMER_DETAILS = f"""
    SELECT customer_id, customer_name, last_order_date,
        last_order_date < {_TODAY} - to_months(24) AS inactive_24_months,
        (sum(sales) FILTER (order_date = last_order_date))::DECIMAL(28,4) AS last_sales,
        (sum(profit) FILTER (order_date = last_order_date))::DECIMAL(20,2) AS last_profit, {MONEY}
    FROM (SELECT *, max(order_date) OVER (PARTITION BY customer_key) AS last_order_date
        FROM {_BOUGHT})
    WHERE last_order_date < {_TODAY} - to_months(12)
    GROUP BY customer_id, customer_name, last_order_date
"""

INACTIVE_CUSTOMERS = f"""
    SELECT unnest(['Not active for last 12 months', 'active before the last 12 months'])
            AS churn_customer_count,
        unnest([buyers - active, active]) AS count
    FROM (
        SELECT count(DISTINCT customer_key) AS buyers,
            count(DISTINCT customer_key) FILTER (order_date >= {_TODAY} - to_months(12)) AS active
        FROM {_BOUGHT})
"""

MONTHLY_CHURN = f"""
    SELECT *, {percent("churned_user_count", "total_user_count", 2, 5)} AS monthly_churn_rate
    FROM (
        SELECT market, month(order_date)::INTEGER AS month_joined,
            count(DISTINCT customer_key) AS total_user_count,
            count(DISTINCT customer_key) FILTER (
                month(order_date) + 3 < (SELECT max(month) FROM wh_date)) AS churned_user_count
        FROM {_PLACED} SEMI JOIN wh_customer USING (customer_key) GROUP BY ALL)
"""

MONTHLY_CHURN_INTENDED = f"""
    WITH active AS (
        SELECT DISTINCT market, customer_key, {_MONTH} AS activity_month
        FROM {_PLACED} SEMI JOIN wh_customer USING (customer_key)
    ), judged AS (
        SELECT *, NOT EXISTS (
            FROM active later
            WHERE (later.market, later.customer_key) = (active.market, active.customer_key)
                AND date_diff('month', active.activity_month, later.activity_month) IN (1, 2, 3)
        ) AS churned
        FROM active WHERE date_diff('month', activity_month, {_TODAY}) > 2
    )
    SELECT market, activity_month, count(*) AS active_customers,
        count(*) FILTER (churned) AS churned_customers,
        {percent("churned_customers", "active_customers", 2, 5)} AS churn_rate
    FROM judged GROUP BY market, activity_month
"""

_COHORT_LINES = f"""(
    SELECT customer_key, sales, order_date,
        min({_MONTH}) OVER (PARTITION BY customer_key) AS cohort_month
    FROM {_BOUGHT})"""

COHORT_CUSTOMERS = f"""
    SELECT make_date(year(cohort_month), 1, 1) AS cohort_year, cohort_month,
        years::INTEGER AS cohort_year_index,
        (12 * trunc((12 * years + 1 - month(cohort_month)) / 12) + months % 12)::INTEGER
            AS cohort_month_index,
        count(DISTINCT customer_key) AS customer_count
    FROM (
        SELECT *, date_diff('year', cohort_month, order_date) AS years,
            date_diff('month', cohort_month, order_date) AS months
        FROM {_COHORT_LINES})
    GROUP BY ALL
"""

COHORT_RETENTION = f"""
    WITH lines AS {_COHORT_LINES}, triangle AS (
        SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size,
            unnest(range(date_diff('month', cohort_month, {_TODAY}) + 1))::INTEGER AS month_offset
        FROM lines GROUP BY cohort_month
    )
    SELECT t.cohort_month, month_offset, cohort_size,
        count(DISTINCT customer_key) AS active_customers,
        {percent("active_customers", "cohort_size", 2, 5)} AS retention_pct,
        coalesce(sum(sales), 0)::DECIMAL(28,4) AS total_sales
    FROM triangle t LEFT JOIN lines l ON l.cohort_month = t.cohort_month
        AND date_diff('month', l.cohort_month, order_date) = month_offset
    GROUP BY t.cohort_month, month_offset, cohort_size
"""

REPEAT_PURCHASE_GAPS = f"""
    SELECT customer_id, count(*) AS purchase_days, median(gap)::DECIMAL(9,1) AS median_gap_days,
        max(gap)::INTEGER AS longest_gap_days, ({_TODAY} - max(order_date))::INTEGER AS silent_days,
        {_TODAY} - max(order_date) > max(gap) AS is_overdue
    FROM (
        SELECT *,
            order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
        FROM (SELECT DISTINCT customer_id, order_date FROM {_BOUGHT}))
    GROUP BY customer_id HAVING count(*) > 1
"""

EXACT_ACTIVE_CUSTOMERS = f"""
    WITH lines AS (SELECT market, {_MONTH} AS month, customer_key FROM {_PLACED})
    SELECT m.market, m.month AS activity_month, count(*) FILTER (l.month = m.month) AS line_count,
        count(DISTINCT customer_key) FILTER (l.month = m.month) AS month_customers,
        count(DISTINCT customer_key) AS trailing_12m_customers
    FROM (SELECT DISTINCT market, month FROM lines) m
    JOIN lines l ON l.market = m.market AND date_diff('month', l.month, m.month) BETWEEN 0 AND 11
    GROUP BY ALL
"""

# Shipping

_MEAN_DAYS = f"{ratio('sum(days)', 'count(*)', 2, 12)} AS avg_delivery_time"

DELIVERY_TIME_BY_MODE = f"""
    SELECT ship_mode, {_MEAN_DAYS}
    FROM (SELECT ship_mode, date_diff('day', order_date, ship_date) AS days FROM wh_fact)
    GROUP BY ALL
"""

DELIVERY_TIME_BY_SEGMENT_REGION = f"""
    SELECT breakdown, ship_mode, group_value, count(*) AS line_count, {_MEAN_DAYS}
    FROM (
        SELECT unnest(['segment', 'region']) AS breakdown, unnest([segment, region]) AS group_value,
            ship_mode, {day("ship_date")} - {day("order_date")} AS days
        FROM order_lines)
    WHERE days IS NOT NULL GROUP BY ALL
"""

OPEN_SHIPMENTS_DAILY = f"""
    SELECT market, full_date, count(*) AS open_lines,
        coalesce(sum(sales), 0)::DECIMAL(28,4) AS open_sales,
        max(full_date - order_date)::INTEGER AS oldest_open_days
    FROM {_PLACED} JOIN wh_date ON order_date <= full_date AND full_date < ship_date
    GROUP BY ALL
"""

# Dashboards

SALES_CUBE = f"""
    SELECT grouping(market, category, order_year)::INTEGER AS rolled_up, market, category,
        order_year, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_key) AS customer_count, {MONEY}
    FROM (SELECT *, {_YEAR} AS order_year FROM {_PLACED_AND_STOCKED})
    GROUP BY CUBE (market, category, order_year) HAVING count(*) > 0
"""

DAILY_COUNTRY_TREND = f"""
    WITH sold AS (
        SELECT country, date_key, count(*) AS lines, sum(sales) AS sales
        FROM {_PLACED} JOIN wh_date ON date_key = order_date_key GROUP BY ALL
    ), grid AS (FROM (SELECT DISTINCT country FROM sold), wh_date)
    SELECT country, full_date, is_weekend, coalesce(lines, 0) AS line_count,
        coalesce(sales, 0)::DECIMAL(28,4) AS day_sales,
        (sum(day_sales) OVER (PARTITION BY country ORDER BY full_date
            RANGE INTERVAL 27 DAYS PRECEDING))::DECIMAL(28,4) AS trailing_28d_sales,
        (sum(day_sales) OVER (PARTITION BY country, year(full_date) ORDER BY full_date))
            ::DECIMAL(28,4) AS ytd_sales
    FROM grid LEFT JOIN sold USING (country, date_key)
"""

# Baskets

PRODUCT_PAIRS = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
        FROM (SELECT DISTINCT order_id, product_id FROM {_STOCKED})
    )
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b,
        count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 3
"""

FREQUENT_SUBCATEGORY_SETS = f"""
    WITH RECURSIVE members AS (
        SELECT DISTINCT order_id, sub_category FROM {_STOCKED} WHERE sub_category IS NOT NULL
    ), names AS (
        SELECT sub_category, list(order_id) AS orders,
            (SELECT count(DISTINCT order_id) FROM members) AS baskets
        FROM members GROUP BY sub_category
    ), sets AS (
        SELECT [sub_category] AS sub_categories, orders, baskets FROM names
        WHERE len(orders) >= 5 AND len(orders) * 1000 >= baskets
        UNION ALL
        SELECT * FROM (
            SELECT list_append(sub_categories, sub_category),
                list_intersect(sets.orders, names.orders) AS shared, sets.baskets
            FROM sets JOIN names ON sub_category > sub_categories[-1])
        WHERE len(shared) >= 5 AND len(shared) * 1000 >= baskets
    )
    SELECT sub_categories, len(sub_categories)::INTEGER AS set_size, len(orders) AS order_count,
        len(orders) / baskets AS support
    FROM sets
"""
