-- Activity of buyers with no customer profile.
SELECT customer_id, CAST(count(*) AS BIGINT) AS purchase_count, CAST(sum(total_price) AS DECIMAL(28,2)) AS total_spend,
       min(transaction_date) AS first_purchase_date, max(transaction_date) AS last_purchase_date
FROM purchases
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers)
GROUP BY customer_id
