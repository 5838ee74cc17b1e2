-- Known customers whose sales come on average less than 30 days apart.
WITH s AS (
  SELECT customer_id, CAST(floor(epoch(purchase_date)) AS BIGINT) AS t,
         lag(CAST(floor(epoch(purchase_date)) AS BIGINT)) OVER (PARTITION BY customer_id
             ORDER BY purchase_date, transaction_id) AS prev
  FROM receipts
  WHERE purchase_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM shoppers)
), a AS (
  SELECT customer_id, CAST(sum(t - prev) AS DOUBLE) / count(prev) AS secs
  FROM s GROUP BY customer_id HAVING count(prev) > 0
)
SELECT customer_id, secs AS avg_purchase_interval_seconds, secs / 86400.0 AS avg_purchase_interval_days
FROM a WHERE secs / 86400.0 < 30
