"""What the views, ingests and loads return, in DuckDB's SQL. The tests compare the jobs with these statements."""

from tillhouse.functions.duckdb_sql import (
    parse_money,
    parse_number,
    extract_tagged_text,
)
from tillhouse.sources.duckdb_sql import CREATED_MILLIS, DOCUMENTS, ORDER_LINES

SALES_BY_TENANT = """
SELECT tenant_id, sum(data.total_sales)::DOUBLE AS total_sales, sum(data.total_items)::BIGINT AS total_items
FROM src_reports GROUP BY ALL ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST
"""

LOW_INVENTORY = """
SELECT product_name, tenant_id, stock_available, last_update
FROM src_inventory WHERE stock_available < 50 ORDER BY 3, 2 NULLS LAST, 1 NULLS LAST, 4 NULLS LAST
"""

BILLING_BY_STATUS = """
SELECT status, count(*) AS total_transactions, sum(payment_details.amount)::DOUBLE AS total_amount
FROM src_billing GROUP BY ALL ORDER BY 3 DESC NULLS LAST, 1 NULLS LAST
"""

BEST_SELLING_PRODUCTS = f"""
WITH {ORDER_LINES}
SELECT product_id, count(product_id) AS total_sold, sum(price)::DOUBLE AS total_revenue
FROM lines GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST
"""

PRODUCT_PRICE_LIST = """
SELECT tenant_id, product_id, name, description, price::DOUBLE AS price
FROM src_products ORDER BY 1 NULLS LAST, 5 DESC NULLS LAST, 2 NULLS LAST
"""

VIEW_CONTROL_TOTALS = f"""
SELECT 'api_sales_summary' AS view_name, count(*) AS row_count, sum(total)::DOUBLE AS total
FROM (SELECT sum(data.total_sales) AS total FROM src_reports GROUP BY tenant_id)
UNION ALL
SELECT 'low_inventory_products', count(*), sum(stock_available) FROM ({LOW_INVENTORY})
UNION ALL
SELECT 'billing_status_summary', count(*), sum(total)::DOUBLE
FROM (SELECT sum(payment_details.amount) AS total FROM src_billing GROUP BY status)
UNION ALL
SELECT 'top_selling_products', count(*), sum(total)::DOUBLE
FROM (WITH {ORDER_LINES} SELECT sum(price) AS total FROM lines GROUP BY product_id)
UNION ALL
SELECT 'products_by_tenant', count(*), sum(price)::DOUBLE FROM src_products
"""

INGESTED_ORDERS = f"""
WITH {DOCUMENTS}
SELECT
    scan_no,
    document_id AS order_id,
    tenant_id,
    {extract_tagged_text("user_id")} AS user_id,
    {extract_tagged_text("status")} AS status,
    {CREATED_MILLIS} AS created_at,
    len(items)::INT AS item_count,
    CASE WHEN items IS NOT NULL THEN
        coalesce(array_to_string(list_transform(items, lambda item: {extract_tagged_text("M.product_id", "item")}), ','), '')
    END AS product_ids,
    list_sum(
        list_transform(items, lambda item: {parse_number(extract_tagged_text("M.price", "item"), "DECIMAL(38, 12)")})
    )::VARCHAR::DOUBLE AS items_total
FROM (SELECT *, CASE WHEN json_exists(doc, '$.items.L') THEN json_extract(doc, '$.items.L[*]') END AS items FROM docs)
WHERE source_table = 'orders'
"""

INGESTED_BILLING = f"""
WITH {DOCUMENTS}
SELECT
    scan_no,
    document_id AS invoice_id,
    tenant_id,
    {extract_tagged_text("order_id")} AS order_id,
    {extract_tagged_text("payment_details.M.method")} AS method,
    {parse_number(extract_tagged_text("payment_details.M.amount"))} AS amount,
    {extract_tagged_text("status")} AS status,
    {CREATED_MILLIS} AS created_at
FROM docs WHERE source_table = 'billing'
"""

INGESTED_INVENTORY = f"""
WITH {DOCUMENTS}
SELECT
    scan_no,
    document_id AS product_id,
    tenant_id,
    {extract_tagged_text("product_name")} AS product_name,
    {parse_number(extract_tagged_text("stock_available"))} AS stock_available,
    {extract_tagged_text("last_update")} AS last_update
FROM docs WHERE source_table = 'inventory'
"""

INGESTED_PRODUCTS = f"""
WITH {DOCUMENTS}
SELECT
    scan_no,
    document_id AS product_id,
    tenant_id,
    {extract_tagged_text("name")} AS name,
    {extract_tagged_text("description")} AS description,
    {parse_number(extract_tagged_text("price"))} AS price,
    {CREATED_MILLIS} AS created_at
FROM docs WHERE source_table = 'products'
"""

INGESTED_REPORTS = f"""
WITH {DOCUMENTS}
SELECT
    scan_no,
    tenant_id,
    document_id AS report_id,
    {parse_number(extract_tagged_text("data.M.total_sales"))} AS total_sales,
    {parse_number(extract_tagged_text("data.M.total_items"))} AS total_items,
    {CREATED_MILLIS} AS created_at
FROM docs WHERE source_table = 'reports'
"""

NEWEST_DOCUMENTS_PER_TENANT = f"""
WITH {DOCUMENTS}
SELECT source_table, tenant_id, count(*) AS documents, count(DISTINCT document_id) AS distinct_ids
FROM newest_docs GROUP BY ALL
"""

BILLING_STATUS_PER_SCAN = f"""
WITH {DOCUMENTS}
SELECT
    scan_no,
    {extract_tagged_text("status")} AS status,
    count(*) AS total_transactions,
    sum({parse_money(extract_tagged_text("payment_details.M.amount"))})::DOUBLE AS total_amount
FROM docs WHERE source_table = 'billing' GROUP BY ALL
"""

LOADED_ORDERS = "SELECT order_id, tenant_id, user_id, status FROM txt_orders"

LOADED_INVENTORY = f"""
SELECT * FROM (
    SELECT product_id, tenant_id, {parse_number("stock_available")} AS stock_available, last_update FROM txt_inventory
) WHERE isfinite(stock_available)
"""

LOADED_PRODUCTS = f"""
SELECT * FROM (
    SELECT product_id, tenant_id, name, ({parse_money("price")})::DOUBLE AS price, description FROM txt_products
) WHERE price IS NOT NULL
"""

LOAD_ACCOUNT = f"""
WITH {ORDER_LINES},
account(target, rows_read, rows_loaded, rows_rejected, total) AS (
    SELECT 'Reports', count(*), count(*), 0, coalesce(sum(data.total_sales), 0)::DOUBLE FROM src_reports
    UNION ALL
    SELECT 'Billing', count(*), count(*), 0, coalesce(sum(payment_details.amount), 0)::DOUBLE FROM src_billing
    UNION ALL
    SELECT 'Inventory', count(*), count(stock), count(*) - count(stock), coalesce(sum(stock), 0)
    FROM (SELECT CASE WHEN isfinite(stock_available) THEN stock_available END AS stock FROM src_inventory)
    UNION ALL
    SELECT 'Productos', count(*), count(price), count(*) - count(price), coalesce(sum(price), 0)::DOUBLE
    FROM src_products
    UNION ALL
    SELECT 'Orders', count(*), count(*), 0, NULL FROM src_orders
    UNION ALL
    SELECT 'OrderProductos', count(*), (SELECT count(*) FROM bridge),
        count(*) - (SELECT count(*) FROM valid_lines), NULL
    FROM lines
)
SELECT target, if(rows_loaded = 0, 'skipped', 'loaded') AS status, * EXCLUDE (target) FROM account
"""

PRODUCT_LOAD_OUTCOMES = """
WITH checked AS (
    SELECT *, CASE
        WHEN tenant_id IS NULL OR product_id IS NULL OR price IS NULL THEN 'null_value'
        WHEN length(name) > 255 OR length(description) > 255 THEN 'too_long'
        WHEN abs(price) >= 1000000 THEN 'out_of_range'
    END AS broken
    FROM src_products
)
SELECT tenant_id, product_id, price::DOUBLE AS price, coalesce(broken, CASE
    WHEN row_number() OVER (PARTITION BY tenant_id, product_id, broken ORDER BY price) = 1 THEN 'loaded'
    ELSE 'duplicate_key'
END) AS outcome
FROM checked
"""

LINKED_LOAD_OUTCOMES = f"""
WITH {ORDER_LINES},
offered(target, record_id, linked_product, valid, to_order, to_product) AS (
    SELECT 'Reports', report_id, NULL::VARCHAR, true, NULL::VARCHAR, NULL::VARCHAR FROM src_reports
    UNION ALL SELECT 'Orders', order_id, NULL, true, NULL, NULL FROM src_orders
    UNION ALL SELECT 'Productos', product_id, NULL, price IS NOT NULL, NULL, NULL FROM src_products
    UNION ALL SELECT 'Billing', invoice_id, NULL, true, order_id, NULL FROM src_billing
    UNION ALL SELECT 'Inventory', product_id, NULL, isfinite(stock_available), NULL, product_id FROM src_inventory
    UNION ALL SELECT 'OrderProductos', order_id, product_id, true, order_id, product_id FROM bridge
),
usable AS (SELECT target, record_id FROM offered WHERE valid AND record_id IS NOT NULL),
checked AS (
    SELECT target, record_id, linked_product, CASE
        WHEN record_id IS NULL OR valid IS NOT TRUE THEN 'invalid'
        WHEN to_order IS NOT NULL AND to_order NOT IN (SELECT record_id FROM usable WHERE target = 'Orders')
            THEN 'no_order'
        WHEN to_product IS NOT NULL AND to_product NOT IN (SELECT record_id FROM usable WHERE target = 'Productos')
            THEN 'no_product'
    END AS problem
    FROM offered
)
SELECT target, record_id, linked_product, coalesce(
    problem,
    if(row_number() OVER (PARTITION BY target, record_id, linked_product, problem) = 1, 'loaded', 'duplicate_key')
) AS outcome
FROM checked
"""
