-- Mean of known customers' mean purchase gap in days, per spending tier.
WITH t AS (
  SELECT customer_id, sum(total_price) AS spend FROM purchases GROUP BY customer_id
), g AS (
  SELECT customer_id, CAST(floor(epoch(purchase_date)) AS BIGINT)
         - lag(CAST(floor(epoch(purchase_date)) AS BIGINT)) OVER (PARTITION BY customer_id
             ORDER BY purchase_date, transaction_id) AS gap
  FROM receipts WHERE purchase_date IS NOT NULL AND customer_id IS NOT NULL
), ga AS (
  SELECT customer_id, CAST(sum(gap) AS DOUBLE) / count(gap) / 86400.0 AS d FROM g
  GROUP BY customer_id HAVING count(gap) > 0
)
SELECT CASE WHEN t.spend <= 500 THEN 'Bronze' WHEN t.spend <= 1000 THEN 'Silver' ELSE 'Gold' END AS tier,
       CAST(count(*) AS BIGINT) AS customers, avg(ga.d) AS mean_interval_days
FROM t JOIN ga ON t.customer_id = ga.customer_id JOIN shoppers s ON s.customer_id = t.customer_id
GROUP BY 1
