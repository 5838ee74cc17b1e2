-- Churned known customers per favorite category.
WITH l AS (SELECT customer_id, max(transaction_date) AS last FROM purchases GROUP BY customer_id),
c AS (
  SELECT customer_id, product_category, count(product_category) AS n
  FROM purchases GROUP BY customer_id, product_category
), fav AS (
  SELECT customer_id, product_category FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_category ASC NULLS LAST) AS rn
    FROM c) WHERE rn = 1
)
SELECT fav.product_category AS favorite_category, CAST(count(*) AS BIGINT) AS churned_count
FROM l JOIN shoppers s ON l.customer_id = s.customer_id JOIN fav ON l.customer_id = fav.customer_id
WHERE l.last < (SELECT max(transaction_date) FROM purchases) - INTERVAL 365 DAY
GROUP BY 1
