-- Every profile and every other buyer, with the latest transaction date.
SELECT * FROM shoppers FULL JOIN
  (SELECT customer_id, max(transaction_date) AS last_purchase_date FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id)
  USING (customer_id)
