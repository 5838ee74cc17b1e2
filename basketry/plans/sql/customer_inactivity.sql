-- Known buyers flagged inactive when last seen more than 180 days before the feed's last date.
SELECT customer_id,
       date_diff('day', max(transaction_date), (SELECT max(transaction_date) FROM purchases)) > 180 AS inactive
FROM purchases WHERE customer_id IN (SELECT customer_id FROM shoppers)
GROUP BY customer_id
