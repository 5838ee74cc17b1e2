-- Purchases and spend per buyer and calendar month.
SELECT customer_id, CAST(year(transaction_date) AS INTEGER) AS spend_year,
       CAST(month(transaction_date) AS INTEGER) AS spend_month,
       CAST(count(*) AS BIGINT) AS purchase_count, CAST(sum(total_price) AS DECIMAL(28,2)) AS spend
FROM purchases WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2, 3
