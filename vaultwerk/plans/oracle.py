"""Reference SQL for queries whose result plain SQL states exactly.

Each statement reads the input tables as views named after them and
returns the same rows as the DataFrame query of the same purpose; the
tests run them on DuckDB and compare.
"""

QUARANTINE_REPORT_SQL = """
SELECT source, batch_id, count(*) AS total_rows, count(key) AS valid_rows, count(*) - count(key) AS error_rows
FROM (
  SELECT 'customer_extract' AS source, batch_id, customer_id AS key FROM customer_extract
  UNION ALL SELECT 'product_extract', batch_id, product_id FROM product_extract
  UNION ALL SELECT 'order_extract', batch_id, order_id FROM order_extract
  UNION ALL SELECT 'return_extract', batch_id, return_id FROM return_extract
) GROUP BY source, batch_id
"""

ORPHAN_REPORT_SQL = """
SELECT o.batch_id, count(*) AS rows,
       count(*) FILTER (WHERE o.customer_id IS NULL) AS null_customer,
       count(*) FILTER (WHERE o.customer_id IS NOT NULL AND o.customer_id NOT IN
           (SELECT customer_id FROM customer_extract WHERE customer_id IS NOT NULL)) AS unknown_customer,
       count(*) FILTER (WHERE o.product_id IS NULL OR o.product_id NOT IN
           (SELECT product_id FROM product_extract WHERE product_id IS NOT NULL)) AS unknown_product
FROM order_extract o WHERE o.order_id IS NOT NULL GROUP BY o.batch_id
"""

LATE_ORDERS_SQL = """
WITH o AS (
  SELECT o.*, CAST(date_trunc('month', b.load_ts) - INTERVAL 1 MONTH AS DATE) AS start_day
  FROM order_extract o JOIN load_batches b USING (batch_id) WHERE o.order_id IS NOT NULL
)
SELECT batch_id, count(*) AS rows,
       count(*) FILTER (WHERE order_date < start_day) AS late_rows,
       CAST(max(CASE WHEN order_date < start_day THEN start_day - order_date END) AS INTEGER) AS max_days_late,
       count(*) FILTER (WHERE order_date IS NULL) AS undated_rows
FROM o GROUP BY batch_id
"""

HUB_CUSTOMER_SQL = """
SELECT e.customer_id, sha256(e.customer_id) AS customer_hk, b.load_ts
FROM (SELECT customer_id, min(batch_id) AS batch_id FROM customer_extract
      WHERE customer_id IS NOT NULL GROUP BY customer_id) e JOIN load_batches b USING (batch_id)
"""

HUB_PRODUCT_SQL = """
SELECT e.product_id, sha256(e.product_id) AS product_hk, b.load_ts
FROM (SELECT product_id, min(batch_id) AS batch_id FROM product_extract
      WHERE product_id IS NOT NULL GROUP BY product_id) e JOIN load_batches b USING (batch_id)
"""

HUB_ORDER_SQL = """
SELECT e.order_id, sha256(e.order_id) AS order_hk, b.load_ts
FROM (SELECT order_id, min(batch_id) AS batch_id FROM order_extract
      WHERE order_id IS NOT NULL GROUP BY order_id) e JOIN load_batches b USING (batch_id)
"""

LINK_ORDER_SQL = """
WITH h AS (
  SELECT customer_id, order_id, product_id, batch_id,
         sha256(concat_ws('||', customer_id, order_id, product_id)) AS link_hk
  FROM order_extract WHERE order_id IS NOT NULL
), f AS (
  SELECT link_hk, min(batch_id) AS batch_id FROM h GROUP BY link_hk
)
SELECT DISTINCT h.customer_id, h.order_id, h.product_id, f.link_hk, b.load_ts, 'order_extract' AS record_source
FROM f JOIN h ON h.link_hk = f.link_hk AND h.batch_id = f.batch_id JOIN load_batches b ON b.batch_id = f.batch_id
"""

LINK_RETURN_SQL = """
WITH h AS (
  SELECT return_id, customer_id, order_id, product_id, batch_id,
         sha256(concat_ws('||', return_id, customer_id, order_id, product_id)) AS link_hk
  FROM return_extract WHERE return_id IS NOT NULL
), f AS (
  SELECT link_hk, min(batch_id) AS batch_id FROM h GROUP BY link_hk
)
SELECT DISTINCT h.return_id, h.customer_id, h.order_id, h.product_id, f.link_hk, b.load_ts,
       'return_extract' AS record_source
FROM f JOIN h ON h.link_hk = f.link_hk AND h.batch_id = f.batch_id JOIN load_batches b ON b.batch_id = f.batch_id
"""

MASKED_CUSTOMERS_SQL = """
SELECT batch_id, customer_id, 'REDACTED' AS customer_name, sha256(email) AS email, join_date
FROM customer_extract
"""

NULLIFIED_CUSTOMERS_SQL = """
SELECT batch_id, customer_id,
       CASE WHEN s.cid IS NULL THEN customer_name END AS customer_name,
       CASE WHEN s.cid IS NULL THEN email END AS email, join_date
FROM customer_extract c
LEFT JOIN (SELECT DISTINCT customer_id AS cid FROM erasure_requests WHERE action = 'nullify') s
  ON c.customer_id = s.cid
"""

LATEST_CUSTOMERS_SQL = """
SELECT customer_id, customer_name, email, join_date, last_batch_id FROM (
  SELECT customer_id, 'REDACTED' AS customer_name, sha256(email) AS email, join_date, batch_id AS last_batch_id,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY batch_id DESC, sha256(email) DESC NULLS LAST, join_date DESC) AS rk
  FROM customer_extract WHERE customer_id IS NOT NULL
) WHERE rk = 1
"""

EARLY_RETURNS_SQL = """
WITH r AS (
  SELECT return_id, min(batch_id) AS return_batch FROM return_extract
  WHERE return_id IS NOT NULL GROUP BY return_id
), ro AS (
  SELECT DISTINCT r.return_id, e.order_id, r.return_batch
  FROM r JOIN return_extract e ON e.return_id = r.return_id AND e.batch_id = r.return_batch
), o AS (
  SELECT order_id, min(batch_id) AS order_batch FROM order_extract WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT ro.return_id, ro.order_id, ro.return_batch, o.order_batch, o.order_batch - ro.return_batch AS wait_batches
FROM ro LEFT JOIN o ON ro.order_id = o.order_id
WHERE o.order_batch IS NULL OR o.order_batch > ro.return_batch
"""

PRICE_HISTORY_SQL = """
WITH p AS (
  SELECT product_id, batch_id, max(price) AS price FROM product_extract
  WHERE product_id IS NOT NULL GROUP BY product_id, batch_id
), s AS (
  SELECT *, CASE WHEN lag(batch_id) OVER w IS NULL OR lag(price) OVER w IS DISTINCT FROM price
                 THEN 1 ELSE 0 END AS starts
  FROM p WINDOW w AS (PARTITION BY product_id ORDER BY batch_id)
), r AS (
  SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY batch_id) AS run FROM s
)
SELECT product_id, any_value(price) AS price, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       count(*) AS batches
FROM r GROUP BY product_id, run
"""

HEAVY_PRODUCTS_SQL = """
SELECT product_id, count(*) AS rows FROM order_extract WHERE order_id IS NOT NULL GROUP BY product_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM order_extract WHERE order_id IS NOT NULL)
"""
