-- Profiles with each buyer's favorite category set; new buyers get a bare profile.
WITH c AS (
  SELECT customer_id, product_category, count(product_category) AS n
  FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id, product_category
), fav AS (
  SELECT customer_id, product_category FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_category ASC NULLS LAST) AS rn
    FROM c) WHERE rn = 1
)
SELECT coalesce(s.customer_id, fav.customer_id) AS customer_id, s.full_name, s.email, s.signup_date,
       s.segment, s.address, s.tags, s.inactive, s.status,
       CASE WHEN fav.customer_id IS NOT NULL THEN fav.product_category ELSE s.favorite_category END AS favorite_category,
       s.updated_at
FROM shoppers s FULL OUTER JOIN fav ON s.customer_id = fav.customer_id
