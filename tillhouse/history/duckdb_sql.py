"""DuckDB reference queries that tests use to verify the output of the change-tracking jobs."""

from tillhouse.functions.duckdb_sql import parse_number, extract_tagged_text
from tillhouse.sources.duckdb_sql import DOCUMENTS

MERGED_ORDERS = f"""
WITH {DOCUMENTS},
versions AS (
    SELECT
        tenant_id,
        document_id AS order_id,
        scan_no,
        {{'user_id': {extract_tagged_text("user_id")}, 'status': {extract_tagged_text("status")}}} AS state,
        lag(state) OVER (PARTITION BY tenant_id, document_id ORDER BY scan_no) AS earlier
    FROM keyed_docs WHERE source_table = 'orders'
)
SELECT
    tenant_id,
    order_id,
    arg_max(state, scan_no).user_id AS user_id,
    arg_max(state, scan_no).status AS status,
    min(scan_no) AS first_scan,
    max(scan_no) AS last_scan,
    (count(*) FILTER (earlier IS NOT NULL AND earlier IS DISTINCT FROM state))::INT AS updates,
    max(scan_no) < (SELECT max(scan_no) FROM scans WHERE source_table = 'orders') AS is_deleted
FROM versions GROUP BY tenant_id, order_id
"""

PRICE_HISTORY = f"""
WITH {DOCUMENTS},
steps AS (SELECT *, row_number() OVER (ORDER BY scan_no) AS step FROM scans WHERE source_table = 'products'),
prices AS (
    SELECT tenant_id, document_id AS product_id, scan_no, next_scan, step, {parse_number(extract_tagged_text("price"))} AS price
    FROM keyed_docs JOIN steps USING (source_table, scan_no)
),
islands AS (
    SELECT *, step - row_number() OVER (PARTITION BY tenant_id, product_id, price ORDER BY step) AS island FROM prices
)
SELECT tenant_id, product_id, min(scan_no) AS from_scan, arg_max_null(next_scan, step) AS to_scan, price
FROM islands GROUP BY tenant_id, product_id, price, island
"""
