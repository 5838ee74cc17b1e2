-- Order line count and sales per UTC month and exact category.
SELECT CAST(year(timezone('UTC', ordered_at)) AS INTEGER) AS order_year,
       CAST(month(timezone('UTC', ordered_at)) AS INTEGER) AS order_month,
       product_category, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM order_lines GROUP BY ALL
