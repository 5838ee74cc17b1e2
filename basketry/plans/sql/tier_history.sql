-- Unbroken stretches of days in one spending tier, by running total.
WITH days AS (
  SELECT customer_id, transaction_date AS day, sum(total_price) AS spent FROM purchases
  WHERE transaction_date IS NOT NULL AND total_price IS NOT NULL AND customer_id IN (SELECT customer_id FROM shoppers) GROUP BY ALL
), totals AS (
  SELECT customer_id, day, sum(spent) OVER (PARTITION BY customer_id ORDER BY day) AS total FROM days
), tiers AS (
  SELECT *, CASE WHEN total <= 500 THEN 'Bronze' WHEN total <= 1000 THEN 'Silver' ELSE 'Gold' END AS tier FROM totals
), entered AS (
  SELECT * FROM tiers QUALIFY lag(tier) OVER (PARTITION BY customer_id ORDER BY day) IS DISTINCT FROM tier
)
SELECT customer_id, day AS valid_from, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS valid_to, tier,
       CAST(total AS DECIMAL(28,2)) AS total_spending FROM entered
