-- High-value order lines of known customers with the customer's profile.
SELECT l.*, CAST(l.amount AS DECIMAL(18,2)) AS discounted_price,
       s.full_name, s.email, s.signup_date, s.segment, s.address, s.tags,
       s.inactive, s.status, s.favorite_category, s.updated_at
FROM order_lines l JOIN shoppers s ON l.customer_id = s.customer_id
WHERE l.amount > 1000
