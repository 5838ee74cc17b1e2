-- Profiles with last_sale_at set for every buyer in the receipts; new buyers get a bare profile.
WITH c AS (
  SELECT customer_id, max(purchase_date) AS last_sale_at FROM receipts
  WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT coalesce(s.customer_id, c.customer_id) AS customer_id, s.full_name, s.email, s.signup_date,
       s.segment, s.address, s.tags, s.inactive, s.status, s.favorite_category, s.updated_at, c.last_sale_at
FROM shoppers s FULL OUTER JOIN c ON s.customer_id = c.customer_id
