-- Profiles after favorite category and activity status were brought up to date, new buyers included.
WITH counts AS (
  SELECT customer_id, product_category, count(product_category) AS n FROM purchases WHERE customer_id IS NOT NULL GROUP BY ALL
), favorite AS (
  SELECT customer_id, product_category AS favorite FROM counts
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_category NULLS LAST) = 1
), seen AS (
  SELECT customer_id, max(transaction_date) < (SELECT max(transaction_date) FROM purchases) - 180 AS gone
  FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
), buyers AS (SELECT * FROM favorite JOIN seen USING (customer_id))
SELECT customer_id, full_name, email, signup_date, segment, address, tags,
       CASE WHEN gone THEN true ELSE inactive END AS inactive,
       CASE WHEN NOT gone THEN 'active' ELSE status END AS status,
       CASE WHEN buyer IS NOT NULL THEN favorite ELSE favorite_category END AS favorite_category,
       updated_at
FROM shoppers FULL JOIN (SELECT *, customer_id AS buyer FROM buyers) b USING (customer_id)
