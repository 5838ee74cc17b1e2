-- Known customers per profile segment and spending tier.
WITH t AS (
  SELECT customer_id, sum(total_price) AS spend FROM purchases GROUP BY customer_id
)
SELECT s.segment, CASE WHEN t.spend <= 500 THEN 'Bronze' WHEN t.spend <= 1000 THEN 'Silver' ELSE 'Gold' END AS tier,
       CAST(count(*) AS BIGINT) AS customers
FROM t JOIN shoppers s ON t.customer_id = s.customer_id GROUP BY 1, 2
