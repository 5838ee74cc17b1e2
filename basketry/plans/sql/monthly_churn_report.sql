-- Churned known customers by year and month of their last transaction.
WITH l AS (SELECT customer_id, max(transaction_date) AS last FROM purchases GROUP BY customer_id)
SELECT CAST(year(l.last) AS INTEGER) AS churn_year, CAST(month(l.last) AS INTEGER) AS churn_month,
       CAST(count(*) AS BIGINT) AS churn_count
FROM l JOIN shoppers s ON l.customer_id = s.customer_id
WHERE l.last < (SELECT max(transaction_date) FROM purchases) - INTERVAL 365 DAY
GROUP BY 1, 2 ORDER BY 1, 2
