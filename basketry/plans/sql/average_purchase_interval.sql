-- Mean gap between consecutive dated sales of each known customer.
WITH s AS (
  SELECT customer_id, CAST(floor(epoch(purchase_date)) AS BIGINT) AS t,
         lag(CAST(floor(epoch(purchase_date)) AS BIGINT)) OVER (PARTITION BY customer_id
             ORDER BY purchase_date, transaction_id) AS prev
  FROM receipts
  WHERE purchase_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM shoppers)
)
SELECT customer_id, CAST(sum(t - prev) AS DOUBLE) / count(prev) AS avg_purchase_interval_seconds,
       CAST(sum(t - prev) AS DOUBLE) / count(prev) / 86400.0 AS avg_purchase_interval_days
FROM s GROUP BY customer_id
