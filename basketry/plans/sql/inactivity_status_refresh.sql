-- Profiles after writing inactive = true on inactive buyers and status = 'active' on active ones.
WITH f AS (
  SELECT customer_id,
         date_diff('day', max(transaction_date), (SELECT max(transaction_date) FROM purchases)) > 180 AS flag
  FROM purchases GROUP BY customer_id
)
SELECT s.customer_id, s.full_name, s.email, s.signup_date, s.segment, s.address, s.tags,
       CASE WHEN f.flag THEN true ELSE s.inactive END AS inactive,
       CASE WHEN f.flag = false THEN 'active' ELSE s.status END AS status,
       s.favorite_category, s.updated_at
FROM shoppers s LEFT JOIN f ON s.customer_id = f.customer_id
