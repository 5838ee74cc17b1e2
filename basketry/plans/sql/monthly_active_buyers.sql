-- Distinct buyers per calendar month of transaction date.
SELECT CAST(year(transaction_date) AS INTEGER) AS activity_year, CAST(month(transaction_date) AS INTEGER) AS activity_month,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers
FROM purchases WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2
