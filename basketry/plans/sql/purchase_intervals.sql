-- Each dated sale of a known customer with the previous sale's time and the gap in seconds.
WITH s AS (
  SELECT r.* FROM receipts r
  WHERE r.purchase_date IS NOT NULL AND r.customer_id IN (SELECT customer_id FROM shoppers)
), p AS (
  SELECT *, lag(purchase_date) OVER (PARTITION BY customer_id ORDER BY purchase_date,
         transaction_id, arrived_at, purchase_amount NULLS FIRST, store_code NULLS FIRST) AS previous_purchase_date
  FROM s
)
SELECT transaction_id, customer_id, purchase_amount, purchase_date, store_code, arrived_at,
       previous_purchase_date,
       CAST(floor(epoch(purchase_date)) AS BIGINT) - CAST(floor(epoch(previous_purchase_date)) AS BIGINT) AS purchase_interval
FROM p
