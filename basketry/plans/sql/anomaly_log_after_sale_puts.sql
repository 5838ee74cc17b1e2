-- The anomaly log after putting {customer_id, transaction_id, purchase_amount} of every sale with a buyer.
WITH items AS (
  SELECT * FROM (
    SELECT customer_id, transaction_id, purchase_amount,
           row_number() OVER (PARTITION BY customer_id, transaction_id
               ORDER BY arrived_at DESC, purchase_amount DESC NULLS LAST) AS rn
    FROM receipts WHERE customer_id IS NOT NULL) WHERE rn = 1
)
SELECT l.* FROM anomaly_log l
WHERE NOT EXISTS (SELECT 1 FROM items i WHERE i.customer_id = l.customer_id AND i.transaction_id = l.transaction_id)
UNION ALL
SELECT customer_id, transaction_id, purchase_amount, CAST(NULL AS DOUBLE), CAST(NULL AS BOOLEAN),
       CAST(NULL AS TIMESTAMPTZ) FROM items
