-- Per exact category: buyers, buyers with two or more rows, and their share.
WITH b AS (
  SELECT product_category, customer_id, count(*) AS n FROM purchases
  WHERE customer_id IS NOT NULL AND product_category IS NOT NULL GROUP BY 1, 2
)
SELECT product_category, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM b GROUP BY 1
