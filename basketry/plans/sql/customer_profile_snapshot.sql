-- One row per profile: purchase count, spend, tier, recency, inactivity, favorite category, mean gap.
WITH p AS (
  SELECT customer_id, count(*) AS n, sum(total_price) AS spend, max(transaction_date) AS last
  FROM purchases GROUP BY customer_id
), c AS (
  SELECT customer_id, product_category, count(product_category) AS k
  FROM purchases GROUP BY customer_id, product_category
), fav AS (
  SELECT customer_id, product_category FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY k DESC, product_category ASC NULLS LAST) AS rn
    FROM c) WHERE rn = 1
), g AS (
  SELECT customer_id, CAST(floor(epoch(purchase_date)) AS BIGINT)
         - lag(CAST(floor(epoch(purchase_date)) AS BIGINT)) OVER (PARTITION BY customer_id
             ORDER BY purchase_date, transaction_id) AS gap
  FROM receipts WHERE purchase_date IS NOT NULL AND customer_id IS NOT NULL
), ga AS (
  SELECT customer_id, CAST(sum(gap) AS DOUBLE) / count(gap) / 86400.0 AS d FROM g GROUP BY customer_id
)
SELECT s.customer_id, CAST(coalesce(p.n, 0) AS BIGINT) AS purchase_count,
       CAST(p.spend AS DECIMAL(28,2)) AS total_spending,
       CASE WHEN p.n IS NULL THEN NULL WHEN p.spend <= 500 THEN 'Bronze'
            WHEN p.spend <= 1000 THEN 'Silver' ELSE 'Gold' END AS tier,
       p.last AS last_purchase_date,
       date_diff('day', p.last, (SELECT max(transaction_date) FROM purchases)) > 180 AS inactive,
       fav.product_category AS favorite_category,
       ga.d AS avg_purchase_interval_days
FROM shoppers s LEFT JOIN p ON s.customer_id = p.customer_id
LEFT JOIN fav ON s.customer_id = fav.customer_id
LEFT JOIN ga ON s.customer_id = ga.customer_id
