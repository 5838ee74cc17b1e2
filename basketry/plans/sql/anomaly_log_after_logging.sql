-- The anomaly log after putting every spending anomaly under (customer_id, transaction_id).
WITH st AS (
  SELECT customer_id, sum(purchase_amount) AS s, count(purchase_amount) AS n
  FROM receipts WHERE customer_id IS NOT NULL GROUP BY customer_id
), a AS (
  SELECT r.customer_id, r.transaction_id, r.purchase_amount, CAST(st.s AS DOUBLE) / st.n AS avg_spending,
         r.arrived_at
  FROM receipts r JOIN st ON r.customer_id = st.customer_id
  WHERE r.purchase_amount * st.n > st.s * 1.5
), items AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, transaction_id
        ORDER BY arrived_at DESC, purchase_amount DESC NULLS LAST, avg_spending DESC NULLS LAST) AS rn
    FROM a) WHERE rn = 1
)
SELECT l.* FROM anomaly_log l
WHERE NOT EXISTS (SELECT 1 FROM items i WHERE i.customer_id = l.customer_id AND i.transaction_id = l.transaction_id)
UNION ALL
SELECT customer_id, transaction_id, purchase_amount, avg_spending, true, CAST(NULL AS TIMESTAMPTZ) FROM items
