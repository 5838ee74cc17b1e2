-- The most recently loaded row of each transaction id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC,
      customer_id DESC NULLS LAST, transaction_date DESC NULLS LAST, total_price DESC NULLS LAST,
      product_category DESC NULLS LAST, payment_method DESC NULLS LAST, store_code DESC NULLS LAST,
      channel DESC NULLS LAST) AS rn
  FROM purchases) WHERE rn = 1
