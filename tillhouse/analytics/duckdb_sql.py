"""What the reports and listings return, in DuckDB's SQL. The tests compare the jobs with these statements."""

from tillhouse.functions.duckdb_sql import utc_day, utc_month
from tillhouse.sources.duckdb_sql import ORDER_LINES, ORDER_TOTAL, STOCK_READINGS

LIST_PRICES_CTE = "list_prices AS (SELECT tenant_id, product_id, max(price) AS list_price FROM src_products GROUP BY ALL)"

NUMBERED_PRICE_LIST = """
SELECT
    line_no,
    row_number() OVER (PARTITION BY tenant_id ORDER BY line_no) AS tenant_line_no,
    tenant_id, product_id, name, price::DOUBLE AS price
FROM (
    SELECT *, row_number() OVER (
        ORDER BY tenant_id NULLS LAST, price DESC NULLS LAST, product_id NULLS LAST, name NULLS LAST
    ) AS line_no
    FROM src_products
)
"""

ORDER_LINE_FACTS = f"""
WITH {ORDER_LINES},
entries AS (
    SELECT DISTINCT ON (tenant_id, product_id) tenant_id, product_id, name, price AS list_price
    FROM src_products ORDER BY price DESC NULLS LAST, name NULLS LAST
)
SELECT
    tenant_id, order_id, user_id, {utc_day("created_at")} AS order_day, item_no, product_id,
    price::DOUBLE AS price, name, list_price::DOUBLE AS list_price, (list_price - price)::DOUBLE AS discount
FROM lines LEFT JOIN entries USING (tenant_id, product_id)
"""

TOP_PRODUCTS_PER_TENANT = f"""
WITH {ORDER_LINES},
sold AS (
    SELECT tenant_id, product_id, count(*) AS total_sold, sum(price) AS revenue
    FROM lines WHERE tenant_id IS NOT NULL AND product_id <> '' GROUP BY ALL
),
names AS (SELECT tenant_id, product_id, min(name) AS name FROM src_products GROUP BY ALL)
SELECT
    tenant_id,
    (row_number() OVER (
        PARTITION BY tenant_id ORDER BY total_sold DESC, revenue DESC NULLS LAST, product_id
    ))::INT AS sales_rank,
    product_id, name, total_sold, revenue::DOUBLE AS total_revenue,
    total_sold / sum(total_sold) OVER (PARTITION BY tenant_id) AS unit_share
FROM sold LEFT JOIN names USING (tenant_id, product_id)
QUALIFY sales_rank <= 10
"""

PRODUCT_REVENUE_SHARE = f"""
WITH {ORDER_LINES},
ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS revenue_rank,
        sum(revenue) OVER best_first AS so_far,
        sum(revenue) OVER () AS total
    FROM (SELECT product_id, sum(price) AS revenue FROM lines WHERE product_id <> '' GROUP BY ALL HAVING revenue > 0)
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT
    product_id, revenue::DOUBLE AS revenue, revenue_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN so_far - revenue < 0.8 * total THEN 'A' WHEN so_far - revenue < 0.95 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
"""

DAILY_SALES_TREND = f"""
WITH days AS (
    SELECT tenant_id, {utc_day("created_at")} AS order_day, count(*) AS order_count, sum({ORDER_TOTAL}) AS amount
    FROM src_orders WHERE tenant_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT tenant_id, unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day
    FROM days GROUP BY tenant_id
)
SELECT
    tenant_id,
    order_day,
    coalesce(order_count, 0) AS order_count,
    coalesce(amount, 0)::DOUBLE AS revenue,
    (sum(coalesce(amount, 0)) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS revenue_7d,
    (sum(coalesce(amount, 0)) OVER by_day)::DOUBLE AS revenue_to_date
FROM calendar LEFT JOIN days USING (tenant_id, order_day)
WINDOW by_day AS (PARTITION BY tenant_id ORDER BY order_day)
"""

REPORT_RECONCILIATION = f"""
WITH declared AS (
    SELECT tenant_id, {utc_month("created_at")} AS sales_month,
        sum(data.total_sales) AS sales, sum(data.total_items) AS units
    FROM src_reports WHERE tenant_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
),
ordered AS (
    SELECT tenant_id, {utc_month("created_at")} AS sales_month, sum({ORDER_TOTAL}) AS sales, sum(len(items)) AS units
    FROM src_orders WHERE tenant_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
)
SELECT
    tenant_id,
    sales_month,
    coalesce(declared.sales, 0)::DOUBLE AS reported_sales,
    coalesce(ordered.sales, 0)::DOUBLE AS ordered_sales,
    coalesce(declared.units, 0)::BIGINT AS reported_items,
    coalesce(ordered.units, 0)::BIGINT AS ordered_items,
    (coalesce(declared.sales, 0) - coalesce(ordered.sales, 0))::DOUBLE AS sales_gap,
    sales_gap = 0 AND reported_items = ordered_items AS agrees
FROM declared FULL JOIN ordered USING (tenant_id, sales_month)
"""

_TENANT_PREDICATE = "tenant_id IS NOT DISTINCT FROM tenant.id"

TENANT_SCORECARD = f"""
SELECT
    id AS tenant_id,
    (SELECT coalesce(sum(data.total_sales), 0)::DOUBLE FROM src_reports WHERE {_TENANT_PREDICATE}) AS reported_sales,
    (SELECT count(*) FROM src_orders WHERE {_TENANT_PREDICATE}) AS order_count,
    (SELECT count(DISTINCT user_id) FROM src_orders WHERE {_TENANT_PREDICATE}) AS buyers,
    (SELECT coalesce(sum({ORDER_TOTAL}), 0)::DOUBLE FROM src_orders WHERE {_TENANT_PREDICATE}) AS order_revenue,
    (SELECT coalesce(sum(payment_details.amount), 0)::DOUBLE FROM src_billing WHERE {_TENANT_PREDICATE} AND status = 'PAID')
        AS paid_amount,
    (SELECT count(*) FROM src_inventory WHERE {_TENANT_PREDICATE} AND stock_available < 50) AS low_stock_rows,
    (SELECT count(DISTINCT product_id) FROM src_products WHERE {_TENANT_PREDICATE}) AS products
FROM (
    SELECT tenant_id AS id FROM src_reports UNION SELECT tenant_id FROM src_billing
    UNION SELECT tenant_id FROM src_inventory UNION SELECT tenant_id FROM src_orders
    UNION SELECT tenant_id FROM src_products
) AS tenant
"""

ORDER_INVOICE_RECONCILIATION = f"""
WITH totals AS (SELECT tenant_id, order_id, max({ORDER_TOTAL}) AS total FROM src_orders GROUP BY ALL),
invoiced AS (
    SELECT tenant_id, order_id, count(*) AS invoice_count, sum(coalesce(amount, 0)) AS amount
    FROM (
        SELECT tenant_id, order_id, invoice_id, max(payment_details.amount) AS amount
        FROM src_billing WHERE invoice_id IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    tenant_id, order_id, total::DOUBLE AS order_total, coalesce(invoice_count, 0) AS invoices, amount::DOUBLE AS billed,
    CASE
        WHEN total IS NULL THEN 'no_order' WHEN invoice_count IS NULL THEN 'unbilled'
        WHEN amount = total THEN 'matched' WHEN amount < total THEN 'underbilled' ELSE 'overbilled'
    END AS verdict
FROM totals FULL JOIN invoiced USING (tenant_id, order_id)
WHERE tenant_id IS NOT NULL AND order_id IS NOT NULL
"""

BILLING_CUBE = """
SELECT
    grouping(tenant_id, status, method)::INT AS totalled, tenant_id, status, method,
    count(*) AS total_transactions, sum(amount)::DOUBLE AS total_amount, count(DISTINCT order_id) AS orders_billed
FROM (SELECT *, payment_details.method, payment_details.amount FROM src_billing)
GROUP BY CUBE (tenant_id, status, method) HAVING count(*) > 0
"""

INVOICE_AGING = f"""
WITH open_invoices AS (
    SELECT
        tenant_id,
        coalesce(max(payment_details.amount), 0) AS amount,
        DATE '2025-01-01' - {utc_day("min(created_at)")} AS age
    FROM src_billing
    WHERE tenant_id IS NOT NULL AND invoice_id IS NOT NULL
    GROUP BY tenant_id, invoice_id HAVING count(*) = count(*) FILTER (status = 'PENDING')
)
SELECT
    tenant_id,
    CASE
        WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
        WHEN age IS NOT NULL THEN '0-30' ELSE 'unknown'
    END AS age_band,
    count(*) AS invoices, sum(amount)::DOUBLE AS open_amount, max(age)::INT AS oldest_days
FROM open_invoices GROUP BY ALL
"""

LOW_STOCK_COVER = f"""
WITH {ORDER_LINES},
demand AS (
    SELECT tenant_id, product_id, count(*) AS units FROM lines
    WHERE {utc_day("created_at")} BETWEEN DATE '2024-12-02' AND DATE '2024-12-31' GROUP BY ALL
)
SELECT
    tenant_id, product_id, stock_available, coalesce(units, 0) AS units_sold,
    greatest(stock_available, 0) * 30 / units AS days_of_cover
FROM src_inventory LEFT JOIN demand USING (tenant_id, product_id)
WHERE stock_available < 50
"""

INVENTORY_VALUATION = f"""
WITH {STOCK_READINGS}, {LIST_PRICES_CTE}
SELECT
    tenant_id, count(*) AS products, count(*) - count(list_price) AS unpriced,
    sum(greatest(stock_available, 0)) AS units,
    coalesce(sum(greatest(stock_available, 0) * list_price), 0) AS stock_value
FROM current_stock LEFT JOIN list_prices USING (tenant_id, product_id) GROUP BY ALL
"""

STOCK_AT_ORDER_TIME = f"""
WITH {ORDER_LINES}, {STOCK_READINGS},
levels AS (
    SELECT tenant_id, product_id, updated_at, min(stock_available) AS stock
    FROM readings WHERE updated_at IS NOT NULL GROUP BY ALL
)
SELECT
    lines.tenant_id, lines.product_id,
    count(*) AS units_sold, count(*) FILTER (stock <= 0) AS units_without_stock, min(stock) AS lowest_stock
FROM lines ASOF JOIN levels
    ON lines.tenant_id = levels.tenant_id AND lines.product_id = levels.product_id AND created_at >= updated_at
WHERE created_at IS NOT NULL
GROUP BY ALL
"""

UNSOLD_PRODUCTS = f"""
WITH {ORDER_LINES}, {STOCK_READINGS}, {LIST_PRICES_CTE}
SELECT
    tenant_id, product_id, list_price::DOUBLE AS list_price,
    EXISTS (
        FROM readings
        WHERE (tenant_id, product_id) = (list_prices.tenant_id, list_prices.product_id) AND stock_available > 0
    ) AS stocked
FROM list_prices ANTI JOIN lines USING (tenant_id, product_id)
WHERE tenant_id IS NOT NULL AND product_id IS NOT NULL
"""

CUSTOMER_SUMMARY = f"""
WITH {ORDER_LINES},
dated AS (
    SELECT tenant_id, user_id, {utc_day("created_at")} AS day, {ORDER_TOTAL} AS total
    FROM src_orders WHERE tenant_id IS NOT NULL AND user_id IS NOT NULL
),
activity AS (
    SELECT
        tenant_id, user_id, count(*) AS order_count, sum(total)::DOUBLE AS spend,
        min(day) AS first_day, max(day) AS last_day, nullif(max(gap), 0)::INT AS longest_gap_days
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY tenant_id, user_id ORDER BY day) AS gap FROM dated)
    GROUP BY ALL
),
favourites AS (
    SELECT tenant_id, user_id, first(product_id ORDER BY units DESC, product_id) AS top_product
    FROM (SELECT tenant_id, user_id, product_id, count(*) AS units FROM lines WHERE product_id <> '' GROUP BY ALL)
    GROUP BY ALL
)
SELECT * FROM activity LEFT JOIN favourites USING (tenant_id, user_id)
"""

COHORT_RETENTION = f"""
WITH dated AS (
    SELECT tenant_id, user_id, {utc_day("created_at")} AS day, min(day) OVER (PARTITION BY tenant_id, user_id) AS joined
    FROM src_orders WHERE tenant_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
),
placed AS (
    SELECT
        *,
        strftime(joined, '%Y-%m') AS cohort_month,
        count(DISTINCT user_id) OVER (PARTITION BY tenant_id, strftime(joined, '%Y-%m')) AS cohort_size
    FROM dated
)
SELECT
    tenant_id, cohort_month, date_diff('month', joined, day)::INT AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_size, count(DISTINCT user_id) / cohort_size AS retention
FROM placed GROUP BY tenant_id, cohort_month, months_since, cohort_size
"""

ORDER_HEADERS = "SELECT tenant_id, order_id, user_id, status FROM src_orders"

ORDER_ITEMS = f"WITH {ORDER_LINES} SELECT tenant_id, order_id, item_no, product_id, price::DOUBLE AS price FROM lines"

ORDER_PRODUCT_PAIRS = f"WITH {ORDER_LINES} SELECT * FROM bridge"

ORDERS_PER_STATUS = (
    "SELECT status, count(*) AS order_count FROM src_orders GROUP BY ALL"
)

UNITS_PER_PRODUCT = f"WITH {ORDER_LINES} SELECT product_id, count(product_id) AS units FROM lines GROUP BY ALL"

PAYMENTS = """
SELECT tenant_id, invoice_id, payment_details.method, payment_details.amount::DOUBLE AS amount FROM src_billing
"""

PAYMENTS_WITH_DEFAULTS = f"""
SELECT tenant_id, invoice_id, coalesce(method, '') AS method, coalesce(amount, 0) AS amount FROM ({PAYMENTS})
"""

PAYMENTS_BY_TENANT_AND_SIZE = f"{PAYMENTS} ORDER BY tenant_id NULLS LAST, amount DESC NULLS LAST, invoice_id NULLS LAST"

AMOUNT_PER_METHOD = """
SELECT payment_details.method, sum(payment_details.amount)::DOUBLE AS total_amount FROM src_billing GROUP BY ALL
"""

TENANTS_BY_AMOUNT_BILLED = """
SELECT tenant_id, sum(payment_details.amount)::DOUBLE AS total_amount
FROM src_billing GROUP BY ALL ORDER BY total_amount DESC NULLS LAST, tenant_id NULLS LAST
"""

STOCK_LEVELS = """
SELECT * FROM src_inventory ORDER BY stock_available NULLS LAST, tenant_id NULLS LAST, product_id NULLS LAST
"""

NEGATIVE_STOCK = "SELECT * FROM src_inventory WHERE stock_available < 0"
