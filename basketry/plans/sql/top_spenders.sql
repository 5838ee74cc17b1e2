-- The 20 known customers with the highest total spending.
WITH t AS (
  SELECT customer_id, sum(total_price) AS spend FROM purchases
  WHERE customer_id IN (SELECT customer_id FROM shoppers) GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS spend_rank, customer_id,
       CAST(spend AS DECIMAL(28,2)) AS total_spending
FROM t WHERE spend IS NOT NULL ORDER BY spend DESC, customer_id LIMIT 20
