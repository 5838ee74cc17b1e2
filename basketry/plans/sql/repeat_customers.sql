-- Known customers with two or more transactions, most first.
SELECT customer_id, CAST(count(transaction_id) AS BIGINT) AS purchase_count
FROM purchases WHERE customer_id IN (SELECT customer_id FROM shoppers)
GROUP BY customer_id HAVING count(transaction_id) >= 2
ORDER BY purchase_count DESC, customer_id
