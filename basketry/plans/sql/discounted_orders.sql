-- High-value order lines with the price after a 10% discount, in cents.
SELECT *, CAST(round(amount * (1 - 0.1), 2) AS DECIMAL(18,2)) AS discounted_price
FROM order_lines WHERE amount > 1000
