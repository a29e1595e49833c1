WITH t AS (SELECT DISTINCT touch_id, owner_id, channel, touch_ts FROM touches WHERE touch_status = 'delivered'),
p AS (
  SELECT purchase_id, owner_id, gross_revenue, CAST(purchase_ts AS DATE) AS pd
  FROM purchases WHERE purchase_status = 'paid'
), j AS (
  SELECT p.purchase_id, p.owner_id, p.gross_revenue, t.touch_id, t.channel, t.touch_ts,
         ROW_NUMBER() OVER (PARTITION BY p.purchase_id ORDER BY t.touch_ts, t.touch_id) AS rn_first,
         COUNT(*) OVER (PARTITION BY p.purchase_id) AS touch_count
  FROM p JOIN t ON t.owner_id = p.owner_id AND CAST(t.touch_ts AS DATE) <= p.pd
)
SELECT purchase_id, owner_id, gross_revenue, touch_id, channel, touch_ts,
       CAST(rn_first AS INTEGER) AS rn_first, CAST(touch_count - rn_first + 1 AS INTEGER) AS rn_last,
       CAST(touch_count AS INTEGER) AS touch_count
FROM j
