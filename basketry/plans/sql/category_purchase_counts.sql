-- Purchases per customer and exact category text; a NULL category counts 0.
SELECT customer_id, product_category, CAST(count(product_category) AS BIGINT) AS purchase_count
FROM purchases GROUP BY customer_id, product_category
