-- Count and total of order lines above 1000 per known customer.
SELECT customer_id, CAST(count(*) AS BIGINT) AS high_value_lines, CAST(sum(amount) AS DECIMAL(28,2)) AS high_value_total
FROM order_lines WHERE amount > 1000 AND customer_id IN (SELECT customer_id FROM shoppers)
GROUP BY customer_id
