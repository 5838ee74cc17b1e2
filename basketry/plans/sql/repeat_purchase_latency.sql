-- Exact median of days between a buyer's consecutive purchases in a category.
WITH g AS (
  SELECT product_category, transaction_date - lag(transaction_date) OVER (PARTITION BY customer_id, product_category ORDER BY transaction_date) AS gap
  FROM purchases WHERE customer_id IS NOT NULL AND product_category IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT product_category, count(gap) AS gaps, CAST(median(gap) AS DOUBLE) AS median_gap_days FROM g WHERE gap IS NOT NULL GROUP BY ALL
