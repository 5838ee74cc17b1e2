-- Undiscounted sales of high-value order lines per exact category.
SELECT product_category, CAST(sum(amount) AS DECIMAL(28,2)) AS total_sales
FROM order_lines WHERE amount > 1000 GROUP BY product_category
