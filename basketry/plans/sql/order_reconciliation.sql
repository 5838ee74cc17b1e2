-- Current transaction totals against the sums of their distinct order lines.
WITH t AS (
  SELECT transaction_id AS order_id, total_price FROM purchases QUALIFY row_number() OVER (PARTITION BY transaction_id
    ORDER BY ingested_at DESC, transaction_date DESC NULLS LAST, total_price DESC NULLS LAST) = 1
), l AS (
  SELECT order_id, count(*) AS line_count, sum(amount) AS lines_total, count(amount) AS amounts
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id
)
SELECT coalesce(t.order_id, l.order_id) AS order_id, total_price AS transaction_total, coalesce(line_count, 0) AS line_count,
       CAST(lines_total AS DECIMAL(28,2)) AS lines_total, CAST(total_price - lines_total AS DECIMAL(28,2)) AS difference,
       CASE WHEN t.order_id IS NULL THEN 'no_transaction' WHEN l.order_id IS NULL THEN 'no_lines'
            WHEN total_price IS NULL OR amounts < line_count THEN 'no_amount'
            WHEN total_price = lines_total THEN 'equal' ELSE 'different' END AS status
FROM t FULL JOIN l ON t.order_id = l.order_id
