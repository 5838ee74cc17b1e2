-- Gold-tier known customers inactive for more than 180 days.
WITH t AS (
  SELECT customer_id, sum(total_price) AS spend, max(transaction_date) AS last FROM purchases GROUP BY customer_id
)
SELECT t.customer_id, s.email, CAST(t.spend AS DECIMAL(28,2)) AS total_spending, t.last AS last_purchase_date
FROM t JOIN shoppers s ON t.customer_id = s.customer_id
WHERE (t.spend IS NULL OR t.spend > 1000)
  AND date_diff('day', t.last, (SELECT max(transaction_date) FROM purchases)) > 180
