"""What the audits return, in DuckDB's SQL. The tests compare the jobs with these statements."""

from tillhouse.functions.duckdb_sql import parse_number
from tillhouse.sources.duckdb_sql import CREATED_MILLIS, DOCUMENTS, ORDER_LINES

PAGE_CONTENTS = f"""
WITH {DOCUMENTS}
SELECT
    page.page_id,
    page.source_table,
    page.scan_no,
    entries IS NOT NULL AS readable,
    len(entries)::INT AS documents,
    CASE WHEN entries IS NOT NULL THEN (page.page ->> '$.LastEvaluatedKey') IS NOT NULL END AS has_cursor,
    head.document_id AS first_id,
    tail.document_id AS last_id
FROM parsed_pages AS page
LEFT JOIN docs AS head ON head.page_id = page.page_id AND head.item_no = 1
LEFT JOIN docs AS tail ON tail.page_id = page.page_id AND tail.item_no = len(entries)
"""

DOCUMENT_COLUMNS = f"""
WITH {DOCUMENTS},
found AS (
    SELECT
        source_table,
        name AS column_name,
        coalesce(string_agg(DISTINCT tag, ',' ORDER BY tag) FILTER (tag <> 'NULL'), '') AS tags,
        count(*) FILTER (tag <> 'NULL') AS filled
    FROM attributes GROUP BY ALL
)
SELECT
    source_table,
    column_name,
    CASE
        WHEN tags = 'N' THEN 'number' WHEN tags = 'B' THEN 'binary' WHEN tags = 'BOOL' THEN 'boolean'
        WHEN tags = 'M' THEN 'struct' WHEN tags IN ('L', 'SS', 'NS', 'BS') THEN 'array' ELSE 'string'
    END AS column_type,
    tags,
    filled,
    size - filled AS gaps
FROM found JOIN (SELECT source_table, count(*) AS size FROM docs GROUP BY ALL) USING (source_table)
"""

CREATION_TIMES = f"""
WITH {DOCUMENTS},
times AS (
    SELECT *, {CREATED_MILLIS} AS millis, coalesce(json_keys(doc, '$.created_at')[1], 'NULL') = 'NULL' AS absent
    FROM docs
)
SELECT
    source_table,
    scan_no,
    count(millis) AS parsed,
    count(*) FILTER (absent) AS missing,
    count(*) FILTER (NOT absent AND millis IS NULL) AS unparsed,
    min(millis) AS earliest_ms,
    max(millis) AS latest_ms
FROM times GROUP BY ALL
"""

STOCK_TEXT_CHECK = f"""
SELECT
    tenant_id,
    product_id,
    stock_available AS stock_text,
    CASE WHEN isfinite(parsed) THEN parsed END AS stock_available,
    CASE
        WHEN stock_text IS NULL THEN 'stock_available: missing'
        WHEN isfinite(parsed) IS NOT TRUE THEN 'stock_available: bad_number'
    END AS rejection
FROM (SELECT *, {parse_number("stock_available")} AS parsed FROM txt_inventory)
"""

ITEM_VALIDITY = """
SELECT
    tenant_id,
    order_id,
    len(valid)::INT AS valid_items,
    (len(elements) - len(named))::INT AS no_product,
    (len(named) - len(valid))::INT AS no_price,
    coalesce(array_to_string(list_transform(valid, lambda item: item.product_id), ','), '') AS valid_products
FROM (
    SELECT
        *,
        list_filter(elements, lambda item: item.product_id <> '') AS named,
        list_filter(elements, lambda item: item.product_id <> '' AND item.price IS NOT NULL) AS valid
    FROM (SELECT *, coalesce(items, []) AS elements FROM src_orders)
)
"""

_RECORD_ID_COLUMNS = {
    "reports": "report_id",
    "billing": "invoice_id",
    "inventory": "product_id",
    "orders": "order_id",
    "products": "product_id",
}

DUPLICATE_KEYS = " UNION ALL ".join(f"""
    SELECT '{source}' AS source_table, tenant_id, {own_id} AS record_id,
        count(*) AS row_count, count(DISTINCT whole) AS versions
    FROM src_{source} AS whole
    WHERE tenant_id IS NOT NULL AND {own_id} IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
    """ for source, own_id in _RECORD_ID_COLUMNS.items())

LINK_OUTCOMES = f"""
WITH {ORDER_LINES},
links AS (
    SELECT 'invoice_order' AS link, 'order' AS kind, tenant_id, order_id AS id FROM src_billing
    UNION ALL SELECT 'item_product', 'product', tenant_id, product_id FROM lines
    UNION ALL SELECT 'stock_product', 'product', tenant_id, product_id FROM src_inventory
),
owners AS (
    SELECT 'order' AS kind, order_id AS id, list(DISTINCT tenant_id) AS tenants FROM src_orders GROUP BY ALL
    UNION ALL SELECT 'product', product_id, list(DISTINCT tenant_id) FROM src_products GROUP BY ALL
),
outcomes AS (
    SELECT link, tenant_id, CASE
        WHEN coalesce(links.id, '') = '' THEN 'blank'
        WHEN list_contains(tenants, tenant_id) THEN 'matched'
        WHEN tenants IS NOT NULL THEN 'other_tenant'
        ELSE 'dangling'
    END AS outcome
    FROM links LEFT JOIN owners USING (kind, id)
)
SELECT
    link,
    tenant_id,
    count(*) FILTER (outcome = 'matched') AS matched,
    count(*) FILTER (outcome = 'other_tenant') AS other_tenant,
    count(*) FILTER (outcome = 'dangling') AS dangling,
    count(*) FILTER (outcome = 'blank') AS blank
FROM outcomes GROUP BY ALL
"""

_TEXT_COLUMNS = {
    "reports": ["tenant_id", "report_id"],
    "billing": [
        "invoice_id",
        "tenant_id",
        "order_id",
        "payment_details.method",
        "status",
    ],
    "inventory": ["product_id", "tenant_id", "product_name", "last_update"],
    "orders": ["order_id", "tenant_id", "user_id", "status", "items.product_id"],
    "products": ["product_id", "tenant_id", "name", "description"],
}

TEXT_PROFILE = " UNION ALL ".join(f"""
    SELECT
        '{source}' AS source_table,
        '{column}' AS column_name,
        count(*) AS value_count,
        count(*) - count({column}) AS null_count,
        count(*) FILTER ({column} = '') AS empty_count,
        count(DISTINCT {column}) AS distinct_count,
        max(length({column}))::INT AS max_chars,
        max(strlen({column}))::INT AS max_bytes
    FROM (SELECT {"unnest(items) AS items" if column.startswith("items.") else "*"} FROM src_{source})
    """ for source, columns in _TEXT_COLUMNS.items() for column in columns)
