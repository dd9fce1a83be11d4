"""DuckDB reference SQL for this package's exact queries. Tests compare the Spark results against it."""

from __future__ import annotations

from starhouse.plans.sql import STAR_CTES

REVENUE = "coalesce(sum(amount), 0)::DECIMAL(38, 2)"
QUANTITY = "coalesce(sum(quantity), 0)::BIGINT AS total_quantity"
_MEASURES = f"count(*) AS line_count, count(DISTINCT order_id) AS order_count, {QUANTITY}, {REVENUE} AS revenue"
_WITH_CUSTOMER = "facts LEFT JOIN customer_versions c USING (customer_key)"
_WITH_ITEM = "sales LEFT JOIN items i USING (stock_item_key)"
_ORDER_MONTH = "date_trunc('month', order_date)::DATE AS order_month"

REVENUE_BY_YEAR_AND_CATEGORY = f"""{STAR_CTES}
SELECT year(order_date)::INT AS order_year, customer_category_name, {_MEASURES} FROM {_WITH_CUSTOMER} GROUP BY ALL"""

SALES_BY_ORDER = f"""{STAR_CTES}
SELECT order_id, order_date_key, count(*) AS line_count, {QUANTITY}, {REVENUE} AS revenue FROM sales GROUP BY ALL"""

SALES_BY_CUSTOMER = f"""{STAR_CTES}
SELECT c.customer_id, customer_name, customer_category_name, buying_group_name, {_MEASURES}
FROM {_WITH_CUSTOMER} GROUP BY ALL"""

SALES_BY_GEOGRAPHY = f"""{STAR_CTES}
SELECT country_name, sales_territory, state_province_name, {_MEASURES} FROM {_WITH_CUSTOMER} GROUP BY ALL"""

SALES_BY_PRODUCT = f"""{STAR_CTES}
SELECT i.stock_item_id, brand, color_name, package_type_name, {_MEASURES} FROM {_WITH_ITEM} GROUP BY ALL"""

SALES_BY_PRODUCT_ATTRIBUTES = f"""{STAR_CTES}
SELECT grouping(brand, color_name, package_type_name)::INT AS subtotal_mask, brand, color_name, package_type_name,
       {_MEASURES}
FROM {_WITH_ITEM} GROUP BY CUBE (brand, color_name, package_type_name) HAVING count(*) > 0"""

SALES_BY_SUPPLIER = f"""{STAR_CTES}
SELECT s.supplier_id, supplier_name, supplier_category_name, payment_days, {_MEASURES}
FROM facts LEFT JOIN supplier_versions s USING (supplier_key) GROUP BY ALL"""

SALES_BY_PERIOD = f"""{STAR_CTES}
SELECT period_kind, date_trunc(period_kind, order_date)::DATE AS period_start, {_MEASURES}
FROM (SELECT *, unnest(['day', 'month', 'quarter', 'year']) AS period_kind FROM sales WHERE order_date IS NOT NULL)
GROUP BY ALL
UNION ALL SELECT 'total', NULL, {_MEASURES} FROM sales"""

SALES_AS_WAS_AND_AS_IS = f"""{STAR_CTES},
    active AS (FROM customer_versions JOIN customer_intervals USING (customer_key) WHERE is_active_member = 'Y')
SELECT c.customer_category_name AS category_then, active.customer_category_name AS category_now,
       count(*) AS line_count, {REVENUE} AS revenue
FROM {_WITH_CUSTOMER} LEFT JOIN active ON active.customer_id = c.customer_id GROUP BY ALL"""


def _brand_revenue_sql(month_predicate: str) -> str:
    return f"(SELECT {REVENUE} FROM monthly e WHERE e.brand IS NOT DISTINCT FROM m.brand AND e.order_month {month_predicate})"


MONTHLY_REVENUE_GROWTH = f"""{STAR_CTES},
    monthly AS (
        SELECT brand, {_ORDER_MONTH}, {REVENUE} AS amount FROM {_WITH_ITEM} WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT *,
       if(previous_year_revenue > 0, (revenue - previous_year_revenue) / previous_year_revenue, NULL) AS yearly_growth
FROM (SELECT brand, order_month, amount AS revenue,
             {_brand_revenue_sql("= m.order_month - INTERVAL 1 MONTH")} AS previous_month_revenue,
             {_brand_revenue_sql("= m.order_month - INTERVAL 12 MONTH")} AS previous_year_revenue,
             {_brand_revenue_sql("BETWEEN date_trunc('year', m.order_month) AND m.order_month")} AS year_to_date_revenue
      FROM monthly m)"""

TOP_CUSTOMERS_PER_CATEGORY = f"""{STAR_CTES},
    totals AS (
        SELECT year(order_date)::INT AS order_year, customer_category_name, c.customer_id, {REVENUE} AS revenue
        FROM {_WITH_CUSTOMER} WHERE order_date IS NOT NULL AND c.customer_id IS NOT NULL GROUP BY ALL)
SELECT order_year, customer_category_name,
       (row_number() OVER (PARTITION BY order_year, customer_category_name ORDER BY revenue DESC, customer_id))::INT
           AS revenue_rank,
       customer_id, revenue
FROM totals QUALIFY revenue_rank <= 10"""

ITEM_ABC_CLASSES = f"""{STAR_CTES},
    earners AS (
        SELECT stock_item_id, {REVENUE} AS revenue FROM sales WHERE stock_item_key IS NOT NULL
        GROUP BY ALL HAVING revenue > 0),
    ranked AS (
        SELECT *, row_number() OVER best AS revenue_rank, sum(revenue) OVER best AS cumulative_revenue,
               sum(revenue) OVER () AS total
        FROM earners WINDOW best AS (ORDER BY revenue DESC, stock_item_id))
SELECT * EXCLUDE (total),
       CASE WHEN (cumulative_revenue - revenue) * 100 < total * 80 THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

ITEMS_BOUGHT_TOGETHER = f"""{STAR_CTES},
    baskets AS (
        SELECT *, count(*) OVER (PARTITION BY item) AS orders
        FROM (SELECT DISTINCT order_id, stock_item_id AS item FROM sales WHERE stock_item_key IS NOT NULL))
SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_orders, a.orders AS a_orders, b.orders AS b_orders,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item < b.item
GROUP BY a.item, b.item, a.orders, b.orders HAVING count(*) >= 3"""

CUSTOMER_COHORT_RETENTION = f"""
WITH dated AS (
        SELECT customer_id, {_ORDER_MONTH}, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
        FROM sales_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
    cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM dated JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""

CUSTOMER_CREDIT_EXPOSURE = f"""{STAR_CTES},
    daily AS (SELECT customer_id, order_date, sum(amount) AS amount FROM sales GROUP BY ALL),
    exposures AS (
        SELECT customer_id, order_date,
               (SELECT {REVENUE} FROM daily e WHERE e.customer_id = d.customer_id
                AND e.order_date BETWEEN d.order_date - 29 AND d.order_date) AS revenue_30_days
        FROM daily d)
SELECT e.*, credit_limit, revenue_30_days - credit_limit AS excess
FROM exposures e JOIN (FROM customer_rows JOIN customer_intervals USING (customer_key)) v
ON v.customer_id = e.customer_id AND order_date BETWEEN valid_from_date AND valid_to_date
WHERE revenue_30_days > credit_limit"""

SUPPLIER_FILL_RATE = f"""{STAR_CTES}
SELECT supplier_id, {_ORDER_MONTH}, count(*) AS line_count, sum(quantity)::BIGINT AS ordered_units,
       coalesce(sum(picked_quantity), 0)::BIGINT AS picked_units,
       count(*) FILTER (coalesce(picked_quantity, 0) < quantity) AS short_lines,
       count(*) FILTER (picking_completed_when::DATE > expected_delivery_date::DATE) AS late_lines,
       picked_units / ordered_units AS fill_rate
FROM sales WHERE quantity > 0 AND order_date IS NOT NULL GROUP BY supplier_id, order_month"""

BACKORDER_CHAINS = """
WITH RECURSIVE links AS (SELECT DISTINCT order_id, order_date, backorder_order_id AS link FROM sales_orders),
    walks AS (
        SELECT order_id, if(link IS NULL, 'closed', 'dangling') AS status, order_id AS final_order_id, 0 AS hops,
               order_date AS final_date
        FROM links WHERE link IS NULL OR link NOT IN (SELECT order_id FROM links)
        UNION ALL
        SELECT links.order_id, status, final_order_id, hops + 1, final_date
        FROM links JOIN walks ON link = walks.order_id)
SELECT order_id, coalesce(status, 'loop') AS chain_status, final_order_id, hops,
       (final_date - order_date)::INT AS days_to_final
FROM links LEFT JOIN walks USING (order_id)"""

BILL_TO_ROLLUP = f"""{STAR_CTES},
    payers AS (
        SELECT customer_id, if(bill_to_customer_id <> customer_id AND bill_to_customer_id IN (
                   SELECT customer_id FROM customer_rows), bill_to_customer_id, NULL) AS payer
        FROM customer_rows
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, customer_key DESC) = 1),
    own AS (SELECT customer_id, {REVENUE} AS own_revenue FROM payers LEFT JOIN sales USING (customer_id) GROUP BY ALL),
    paths AS (
        WITH RECURSIVE down AS (
            SELECT customer_id, [customer_id] AS path FROM payers WHERE payer IS NULL
            UNION ALL SELECT p.customer_id, path || [p.customer_id] FROM payers p JOIN down ON payer = down.customer_id)
        FROM down),
    rolled AS (
        SELECT ancestor AS customer_id, sum(own_revenue) AS group_revenue
        FROM (SELECT unnest(path) AS ancestor, own_revenue FROM paths JOIN own USING (customer_id)) GROUP BY ALL)
SELECT customer_id, path[1] AS top_payer_id, len(path)::INT - 1 AS payer_depth, own_revenue, group_revenue
FROM own LEFT JOIN paths USING (customer_id) LEFT JOIN rolled USING (customer_id)"""

_PANELS = [
    ("overview", "total", "'all sales'"),
    ("overview", "month", "strftime(order_date, '%Y-%m-01')"),
    ("overview", "sales_territory", "sales_territory"),
    ("overview", "brand", "brand"),
    ("overview", "supplier_category", "supplier_category_name"),
    ("customers", "category", "customer_category_name"),
    ("customers", "buying_group", "buying_group_name"),
    ("customers", "delivery_method", "delivery_method_name"),
    ("customers", "state_province", "state_province_name"),
]
_PANEL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{dashboard}' AS dashboard, '{panel}' AS panel, order_year, {label} AS label, {_MEASURES}
        FROM wide GROUP BY ALL"""
    for dashboard, panel, label in _PANELS
)
DASHBOARD_EXTRACTS = f"""{STAR_CTES},
    wide AS (
        SELECT year(order_date)::INT AS order_year, order_date, order_id, quantity, amount,
               c.*, brand, supplier_category_name
        FROM {_WITH_CUSTOMER} LEFT JOIN items USING (stock_item_key) LEFT JOIN supplier_versions USING (supplier_key)),
    best AS (
        FROM (SELECT order_year, customer_id, {_MEASURES} FROM wide WHERE customer_id IS NOT NULL GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY order_year ORDER BY revenue DESC, customer_id) <= 25)
{_PANEL_TOTALS}
UNION ALL
SELECT 'customers', 'top_customers', order_year, concat_ws(' ', customer_id, customer_name),
       line_count, order_count, total_quantity, revenue
FROM best JOIN customer_rows USING (customer_id) JOIN customer_intervals USING (customer_key)
WHERE is_active_member = 'Y'"""
