-- Churned known customers per spending tier.
WITH p AS (
  SELECT customer_id, sum(total_price) AS spend, max(transaction_date) AS last
  FROM purchases WHERE customer_id IN (SELECT customer_id FROM shoppers) GROUP BY customer_id
)
SELECT CASE WHEN spend <= 500 THEN 'Bronze' WHEN spend <= 1000 THEN 'Silver' ELSE 'Gold' END AS tier,
       CAST(count(*) AS BIGINT) AS churned_count
FROM p WHERE last < (SELECT max(transaction_date) FROM purchases) - INTERVAL 365 DAY
GROUP BY 1
