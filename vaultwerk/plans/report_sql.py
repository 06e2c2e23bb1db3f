"""SQL for the reports, over the vault and star tables that they are built from.

Tables are named as in the model; ``calendar`` holds batch_id and load_ts. The
tests run these in another engine and compare.
"""

MONTHLY_REVENUE_SQL = """
SELECT date_trunc('month', order_date)::DATE AS month, category, count(*) AS order_lines, sum(quantity * price) AS revenue
FROM fact_orders WHERE is_current GROUP BY ALL"""

RETURN_RATE_SQL = """
SELECT category, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (order_id IN (SELECT order_id FROM fact_returns WHERE is_current)) AS returned_orders,
       returned_orders / orders AS return_rate
FROM fact_orders WHERE is_current GROUP BY category"""

REFUNDS_BY_REASON_SQL = """
SELECT reason, count(*) AS returns, sum(refund_amount) AS refund_total, refund_total / count(refund_amount) AS refund_avg
FROM fact_returns WHERE is_current GROUP BY reason"""

TOP_PRODUCTS_SQL = """
SELECT category, row_number() OVER (PARTITION BY category ORDER BY sum(quantity * price) DESC, product_id) AS rank,
       product_id, sum(quantity * price) AS revenue
FROM fact_orders WHERE is_current AND quantity * price IS NOT NULL
GROUP BY category, product_id QUALIFY rank <= 10"""

CUSTOMER_REVENUE_SQL = """
SELECT customer_id, count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(quantity * price) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_orders WHERE is_current GROUP BY customer_id"""

NET_REVENUE_SQL = """
SELECT month, coalesce(sum(g), 0) AS gross, coalesce(sum(r), 0) AS refunds, gross - refunds AS net FROM (
  SELECT date_trunc('month', order_date)::DATE AS month, quantity * price AS g, NULL AS r FROM fact_orders WHERE is_current
  UNION ALL
  SELECT date_trunc('month', return_date)::DATE, NULL, refund_amount FROM fact_returns WHERE is_current
) WHERE month IS NOT NULL AND coalesce(g, r) IS NOT NULL GROUP BY month"""

REFUND_AUDIT_SQL = """
WITH returned AS (SELECT * FROM sat_return QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY load_ts DESC, hash_diff DESC) = 1),
     ordered AS (SELECT * FROM sat_order QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_ts DESC, hash_diff DESC) = 1),
     priced AS (
       SELECT o.order_id, o.customer_id, o.quantity * (
         SELECT arg_max(coalesce(p.price, 'nan'), (p.load_ts, p.hash_diff)) FROM sat_product p
         WHERE p.product_id = o.product_id AND p.load_ts <= h.load_ts) AS cost
       FROM ordered o JOIN hub_order h USING (order_id))
SELECT r.order_id, count(*) AS returns, coalesce(sum(r.refund_amount), 0) AS refunded,
       any_value(CASE WHEN NOT isnan(p.cost) THEN p.cost END) AS paid, bool_and(p.order_id IS NULL) AS unknown_order,
       coalesce(refunded - paid > 0.005, false) AS over_refunded,
       coalesce(bool_or(r.customer_id <> p.customer_id), false) AS other_customer
FROM returned r LEFT JOIN priced p ON r.order_id = p.order_id WHERE r.order_id IS NOT NULL
GROUP BY r.order_id HAVING unknown_order OR over_refunded OR other_customer"""

RETAINED_CUSTOMERS_SQL = """
SELECT * EXCLUDE (batch_id) FROM dim_customer WHERE valid_to > '2024-05-01 02:00:00'"""

ERASURE_AUDIT_SQL = """
SELECT customer_id, count(*) AS requests, min(requested_at) AS first_requested_at,
       customer_id IN (SELECT customer_id FROM hub_customer) AS known,
       (SELECT count(*) FROM order_extract o WHERE o.customer_id = e.customer_id AND o.order_id IS NOT NULL) AS order_rows,
       (SELECT count(*) FROM fact_orders f WHERE f.customer_id = e.customer_id) AS fact_rows
FROM erasure_requests e WHERE action = 'erase' GROUP BY customer_id"""

DUPLICATES_SQL = " UNION ALL ".join(
    f"""
SELECT '{source}' AS source, batch_id, sum(n)::BIGINT AS rows, sum(variants)::BIGINT AS distinct_rows,
       rows - distinct_rows AS repeated_rows, count(*) FILTER ({key} IS NOT NULL AND variants > 1) AS conflicting_keys
FROM (SELECT batch_id, {key}, count(*) AS n, count(DISTINCT e) AS variants FROM {source} e GROUP BY ALL) GROUP BY batch_id"""
    for source, key in (
        ("customer_extract", "customer_id"), ("product_extract", "product_id"),
        ("order_extract", "order_id"), ("return_extract", "return_id"),
    )
)

STALE_CUSTOMERS_SQL = """
SELECT d.customer_id, d.valid_from, max(e.batch_id) AS last_seen_batch
FROM dim_customer d JOIN customer_extract e USING (customer_id)
WHERE d.is_current GROUP BY ALL HAVING last_seen_batch < (SELECT max(batch_id) FROM calendar)"""

ACTIVE_CUSTOMERS_SQL = """
SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
FROM fact_orders WHERE is_current AND order_date IS NOT NULL GROUP BY month"""

ORDER_CORRECTIONS_SQL = """
SELECT order_id, count(*) AS versions, min(load_ts) AS first_load, max(load_ts) AS last_load,
       (list(quantity ORDER BY load_ts, hash_diff DESC))[1] AS first_quantity,
       (list(quantity ORDER BY load_ts DESC, hash_diff DESC))[1] AS last_quantity
FROM sat_order GROUP BY order_id HAVING count(*) > 1"""

HISTORICAL_REVENUE_SQL = """
WITH firsts AS (
  SELECT link_hk, quantity * price AS r FROM fact_orders QUALIFY row_number() OVER (PARTITION BY link_hk ORDER BY valid_from) = 1
)
SELECT date_trunc('month', f.order_date)::DATE AS month, sum(firsts.r) AS revenue_as_loaded, sum(f.quantity * f.price) AS revenue_current
FROM fact_orders f JOIN firsts USING (link_hk) WHERE f.is_current AND f.order_date IS NOT NULL GROUP BY month"""

ORDERS_WITH_CUSTOMER_VERSION_SQL = """
SELECT l.order_id, l.customer_id, l.product_id, l.load_ts, d.valid_from AS customer_valid_from, d.email AS customer_email,
       d.is_current AS is_current_version
FROM link_order l LEFT JOIN dim_customer d
  ON d.customer_id = l.customer_id AND d.valid_from <= l.load_ts AND l.load_ts < d.valid_to
WHERE l.customer_id IS NOT NULL"""

FACT_ORDERS_AS_OF_SQL = """
SELECT * EXCLUDE (valid_to, is_current, batch_id, link_hk)
FROM fact_orders WHERE valid_from <= TIMESTAMP '2024-05-15' AND valid_to > TIMESTAMP '2024-05-15'"""

CUSTOMER_HISTORY_CHANGES_SQL = """
WITH v AS (
  SELECT *, row_number() OVER w AS position, lag(record_hk) OVER w AS previous,
         list(record_hk) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS older
  FROM dim_customer WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT c.batch_id, count(*) FILTER (position = 1) AS new_customers, count(*) FILTER (position > 1) AS changed_customers,
       count(*) FILTER (position > 1 AND list_contains(older, record_hk)) AS reverted
FROM calendar c LEFT JOIN v ON v.valid_from = c.load_ts GROUP BY c.batch_id"""

PIT_PRODUCT_SQL = """
SELECT h.product_hk, h.product_id, d.ref_ts, s.product_name, s.category, s.price, s.load_ts
FROM hub_product h
CROSS JOIN (SELECT load_ts AS ref_ts FROM calendar UNION ALL VALUES (TIMESTAMP '2023-12-31'), (TIMESTAMP '2024-02-15')) d
LEFT JOIN sat_product s ON s.product_id = h.product_id AND s.load_ts <= d.ref_ts
QUALIFY row_number() OVER (PARTITION BY h.product_id, d.ref_ts ORDER BY s.load_ts DESC NULLS LAST, s.hash_diff DESC) = 1"""

DUPLICATE_GRAIN_SQL = """
WITH o AS (SELECT order_id FROM sat_order QUALIFY load_ts = max(load_ts) OVER (PARTITION BY order_id)),
     c AS (SELECT customer_id FROM sat_customer QUALIFY load_ts = max(load_ts) OVER (PARTITION BY customer_id)),
     p AS (SELECT product_id FROM sat_product QUALIFY load_ts = max(load_ts) OVER (PARTITION BY product_id))
SELECT l.order_id, l.customer_id, l.product_id, count(*) AS rows
FROM link_order l JOIN o USING (order_id) JOIN c USING (customer_id) JOIN p USING (product_id)
GROUP BY ALL HAVING count(*) > 1"""

SAT_PRODUCT_AS_OF_SQL = """
SELECT * EXCLUDE (batch_id) FROM sat_product WHERE load_ts <= (SELECT load_ts FROM calendar WHERE batch_id = 3)"""

DIM_CUSTOMER_AS_OF_SQL = """
SELECT * EXCLUDE (batch_id) REPLACE (
  CASE WHEN valid_to > TIMESTAMP '2024-04-15 12:00:00' THEN TIMESTAMP '9999-12-31' ELSE valid_to END AS valid_to,
  valid_to > TIMESTAMP '2024-04-15 12:00:00' AS is_current)
FROM dim_customer WHERE valid_from <= TIMESTAMP '2024-04-15 12:00:00'"""

CHANGE_DETECTION_SQL = """
WITH present AS (
  SELECT DISTINCT 'sat_customer' AS table_name, batch_id, customer_id AS key FROM customer_extract WHERE customer_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'sat_product', batch_id, product_id FROM product_extract WHERE product_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'sat_order', batch_id, order_id FROM order_extract WHERE order_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'sat_return', batch_id, return_id FROM return_extract WHERE return_id IS NOT NULL
), stored AS (
  SELECT 'sat_customer' AS table_name, customer_id AS key, batch_id AS b FROM sat_customer
  UNION ALL SELECT 'sat_product', product_id, batch_id FROM sat_product
  UNION ALL SELECT 'sat_order', order_id, batch_id FROM sat_order
  UNION ALL SELECT 'sat_return', return_id, batch_id FROM sat_return
), keys AS (
  SELECT p.*, min(s.b) AS first, bool_or(s.b = p.batch_id) AS inserted
  FROM present p JOIN stored s USING (table_name, key) GROUP BY ALL
)
SELECT table_name, batch_id, count(*) FILTER (first = batch_id) AS new_keys,
       count(*) FILTER (first < batch_id AND inserted) AS changed_keys,
       count(*) FILTER (first < batch_id AND NOT inserted) AS unchanged_keys, new_keys + changed_keys > 0 AS write_needed
FROM keys GROUP BY ALL"""

BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM fact_orders WHERE is_current AND customer_id <> 'C000000000'),
     held AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
     pairs AS (SELECT a.product_id, b.product_id AS partner_id, count(*) AS both_customers
               FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY likeness DESC, partner_id) AS rank,
       partner_id, both_customers, likeness
FROM (SELECT p.*, both_customers / (h.n + o.n - both_customers) AS likeness
      FROM pairs p JOIN held h ON h.product_id = p.product_id JOIN held o ON o.product_id = p.partner_id)
QUALIFY rank <= 10"""
