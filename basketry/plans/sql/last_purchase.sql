-- Latest transaction date of every buyer, known or not.
SELECT customer_id, max(transaction_date) AS last_purchase_date FROM purchases GROUP BY customer_id
