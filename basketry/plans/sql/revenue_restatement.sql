-- Revenue by sales month as known at the end of each load month, from all rows loaded until then.
WITH p AS (
  SELECT *, CAST(date_trunc('month', ingested_at) AS DATE) AS loaded FROM purchases
), current AS (
  SELECT m.loaded, p.transaction_date, p.total_price FROM (SELECT DISTINCT loaded FROM p) m JOIN p ON p.loaded <= m.loaded
  QUALIFY row_number() OVER (PARTITION BY m.loaded, transaction_id
    ORDER BY ingested_at DESC, transaction_date DESC NULLS LAST, total_price DESC NULLS LAST) = 1
)
SELECT CAST(year(loaded) AS INT) AS load_year, CAST(month(loaded) AS INT) AS load_month,
       CAST(year(transaction_date) AS INT) AS sale_year, CAST(month(transaction_date) AS INT) AS sale_month,
       count(*) AS transactions, CAST(sum(total_price) AS DECIMAL(28,2)) AS revenue
FROM current WHERE transaction_date IS NOT NULL GROUP BY ALL
