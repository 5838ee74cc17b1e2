-- Known customers by month of first purchase, counted active in each later month.
WITH a AS (
  SELECT DISTINCT customer_id, date_trunc('month', transaction_date) AS m FROM purchases
  WHERE transaction_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM shoppers)
), c AS (SELECT customer_id, min(m) AS cm FROM a GROUP BY customer_id),
sz AS (SELECT cm, count(*) AS cohort_size FROM c GROUP BY cm)
SELECT CAST(year(c.cm) AS INTEGER) AS cohort_year, CAST(month(c.cm) AS INTEGER) AS cohort_month,
       CAST((year(a.m) - year(c.cm)) * 12 + month(a.m) - month(c.cm) AS INTEGER) AS month_offset,
       CAST(any_value(sz.cohort_size) AS BIGINT) AS cohort_size,
       CAST(count(*) AS BIGINT) AS active_customers
FROM a JOIN c ON a.customer_id = c.customer_id JOIN sz ON sz.cm = c.cm
GROUP BY 1, 2, 3
