-- Order lines with amount strictly above 1000.
SELECT * FROM order_lines WHERE amount > 1000
