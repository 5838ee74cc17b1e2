-- Sequences of two or three categories that 2 % of all buyers follow on rising days.
WITH d AS (
  SELECT DISTINCT customer_id, product_category AS c, transaction_date AS day FROM purchases
  WHERE customer_id IS NOT NULL AND product_category IS NOT NULL AND transaction_date IS NOT NULL
), least AS (SELECT 0.02 * count(DISTINCT customer_id) AS n FROM d),
one AS (SELECT c AS a, count(DISTINCT customer_id) AS customers FROM d GROUP BY ALL),
steps AS (SELECT x.customer_id, x.c AS a, y.c AS b, min(y.day) AS day FROM
          (SELECT customer_id, c, min(day) AS day FROM d GROUP BY ALL) x JOIN d y ON x.customer_id = y.customer_id AND y.day > x.day GROUP BY ALL),
two AS (SELECT a, b, count(*) AS customers FROM steps GROUP BY ALL),
three AS (SELECT a, b, d.c, count(DISTINCT steps.customer_id) AS customers FROM steps JOIN d ON d.customer_id = steps.customer_id AND d.day > steps.day GROUP BY ALL)
SELECT two.a AS first_category, b AS second_category, NULL::VARCHAR AS third_category, two.customers, two.customers / one.customers AS confidence
FROM two JOIN one ON one.a = two.a WHERE two.customers >= (SELECT n FROM least)
UNION ALL
SELECT three.a, three.b, c, three.customers, three.customers / two.customers
FROM three JOIN two ON three.a = two.a AND three.b = two.b WHERE three.customers >= (SELECT n FROM least)
