WITH t AS (
  SELECT term_id, owner_id, product_id, start_date, expiry_date, renewal_window FROM service_terms
  WHERE term_status = 'active' AND renewal_window IN ('due_soon', 'renewal_due')
), r AS (
  SELECT DISTINCT t.term_id FROM t JOIN purchases p ON p.owner_id = t.owner_id AND p.product_id = t.product_id
  WHERE p.purchase_status = 'paid' AND CAST(p.purchase_ts AS DATE) > t.start_date
    AND CAST(p.purchase_ts AS DATE) BETWEEN t.expiry_date - INTERVAL 60 DAY AND t.expiry_date + INTERVAL 30 DAY
), g AS (
  SELECT t.product_id, t.renewal_window, COUNT(*) AS n, COUNT(r.term_id) AS k
  FROM t LEFT JOIN r ON r.term_id = t.term_id GROUP BY 1, 2
)
SELECT product_id, renewal_window, CAST(n AS BIGINT) AS terms, CAST(k AS BIGINT) AS renewed_terms,
       ((2 * k * 10000 + n) // (2 * n)) / 10000.0 AS renewal_rate
FROM g
