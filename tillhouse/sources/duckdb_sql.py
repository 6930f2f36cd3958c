"""DuckDB common table expressions (CTEs) that unnest the inputs for the queries used in tests."""

from tillhouse.functions.duckdb_sql import parse_timestamp, extract_tagged_text

CREATED_MILLIS = (
    "epoch_ms(date_trunc('millisecond', "
    + parse_timestamp("(doc ->> '$.created_at.S')")
    + "))"
)
ORDER_TOTAL = "coalesce(list_sum(list_transform(items, lambda item: item.price)), 0)"

ORDER_LINES = """
lines AS (
    SELECT tenant_id, order_id, user_id, created_at, item_no::INT AS item_no, item.product_id, item.price
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM src_orders)
),
valid_lines AS (SELECT * FROM lines WHERE product_id <> '' AND price IS NOT NULL),
bridge AS (SELECT DISTINCT order_id, product_id FROM valid_lines)
"""

STOCK_READINGS = f"""
readings AS (
    SELECT tenant_id, product_id, stock_available, last_update, {parse_timestamp("last_update")} AS updated_at
    FROM src_inventory
    WHERE tenant_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(stock_available)
),
current_stock AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, product_id
        ORDER BY updated_at DESC NULLS LAST, stock_available, last_update NULLS LAST
    ) = 1
)
"""

DOCUMENTS = f"""
parsed_pages AS (
    SELECT *, CASE WHEN json_type(page, '$.Items') = 'ARRAY' THEN json_extract(page, '$.Items[*]') END AS entries
    FROM (SELECT page_id, source_table, scan_no, TRY_CAST(body AS JSON) AS page FROM scan_pages)
),
scans AS (
    SELECT *, lag(scan_no) OVER in_order AS previous_scan, lead(scan_no) OVER in_order AS next_scan
    FROM (SELECT DISTINCT source_table, scan_no FROM scan_pages)
    WINDOW in_order AS (PARTITION BY source_table ORDER BY scan_no)
),
docs AS (
    SELECT
        *,
        {extract_tagged_text("tenant_id")} AS tenant_id,
        CASE source_table
            WHEN 'orders' THEN {extract_tagged_text("order_id")}
            WHEN 'billing' THEN {extract_tagged_text("invoice_id")}
            WHEN 'reports' THEN {extract_tagged_text("report_id")}
            ELSE {extract_tagged_text("product_id")}
        END AS document_id
    FROM (
        SELECT page_id, source_table, scan_no, generate_subscripts(entries, 1)::INT AS item_no, unnest(entries) AS doc
        FROM parsed_pages
    )
),
newest_docs AS (SELECT docs.* FROM docs JOIN scans USING (source_table, scan_no) WHERE next_scan IS NULL),
keyed_docs AS (
    SELECT * FROM docs
    WHERE tenant_id IS NOT NULL AND document_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_table, scan_no, tenant_id, document_id ORDER BY page_id DESC, item_no DESC
    ) = 1
),
attributes AS (
    SELECT source_table, scan_no, member.key AS name, json_keys(member.value)[1] AS tag
    FROM docs, json_each(doc) AS member
    WHERE json_type(doc) = 'OBJECT'
)
"""
