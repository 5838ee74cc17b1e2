-- Known buyers whose last transaction is more than 365 days before the feed's last date.
WITH l AS (SELECT customer_id, max(transaction_date) AS last FROM purchases GROUP BY customer_id)
SELECT s.customer_id, s.full_name, s.email, s.segment, l.last AS last_transaction_date, true AS inactive
FROM l JOIN shoppers s ON l.customer_id = s.customer_id
WHERE l.last < (SELECT max(transaction_date) FROM purchases) - INTERVAL 365 DAY
