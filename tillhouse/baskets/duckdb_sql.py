"""What the basket analyses return, in DuckDB's SQL. The tests compare the jobs with these statements."""

from tillhouse.sources.duckdb_sql import ORDER_LINES

_PAIRS_CTES = f"""
{ORDER_LINES},
members AS (SELECT * FROM bridge WHERE order_id IS NOT NULL),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_PAIRS_CTES}, held AS (SELECT product_id, count(*) AS holders FROM members GROUP BY ALL)
SELECT
    product_a, product_b, baskets, baskets / a.holders AS confidence_ab, baskets / b.holders AS confidence_ba,
    baskets * (SELECT count(DISTINCT order_id) FROM members) / (a.holders * b.holders) AS lift
FROM pairs JOIN held AS a ON a.product_id = product_a JOIN held AS b ON b.product_id = product_b
WHERE product_a < product_b AND baskets >= 3
"""

FREQUENT_BUNDLES = f"""
WITH RECURSIVE {_PAIRS_CTES},
held(order_id, products) AS (
    SELECT order_id, [product_id] FROM members
    UNION ALL
    SELECT order_id, list_append(products, product_id) AS grown
    FROM held JOIN members USING (order_id)
    WHERE product_id > products[-1] AND len(products) < 4
    QUALIFY count(*) OVER (PARTITION BY grown) >= 10
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS bundle_size, count(*) AS baskets
FROM held WHERE len(products) > 1 GROUP BY products
"""

PRODUCT_CENTRALITY = f"""
WITH RECURSIVE {_PAIRS_CTES},
links AS (SELECT *, baskets / sum(baskets) OVER (PARTITION BY product_a) AS share FROM pairs WHERE baskets >= 2),
nodes AS (SELECT product_a AS product_id, count(*) AS links, count(*) OVER () AS size FROM links GROUP BY product_a),
scores(step, product_id, size, score) AS (
    SELECT 0, product_id, size, 1 / size FROM nodes
    UNION ALL
    SELECT step + 1, product_b, size, 0.15::DOUBLE / size + 0.85 * sum(score * share)
    FROM scores JOIN links ON product_a = product_id
    WHERE step < 20 GROUP BY step, product_b, size
)
SELECT product_id, links, score FROM scores JOIN nodes USING (product_id) WHERE step = 20
"""
