-- Spending anomalies per store and UTC month of the sale.
WITH st AS (
  SELECT customer_id, sum(purchase_amount) AS s, count(purchase_amount) AS n
  FROM receipts WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT r.store_code, CAST(year(timezone('UTC', r.purchase_date)) AS INTEGER) AS sale_year,
       CAST(month(timezone('UTC', r.purchase_date)) AS INTEGER) AS sale_month,
       CAST(count(*) AS BIGINT) AS anomalies
FROM receipts r JOIN st ON r.customer_id = st.customer_id
WHERE r.purchase_amount * st.n > st.s * 1.5
GROUP BY ALL
