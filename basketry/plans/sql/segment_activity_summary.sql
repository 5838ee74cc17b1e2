-- Per profile segment: customers, buyers, repeat buyers and buyers inactive for over 180 days.
WITH p AS (
  SELECT customer_id, count(*) AS n, count(transaction_id) AS tx, max(transaction_date) AS last
  FROM purchases GROUP BY customer_id
)
SELECT s.segment, CAST(count(*) AS BIGINT) AS customers, CAST(count(p.n) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE p.tx >= 2) AS BIGINT) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE date_diff('day', p.last, (SELECT max(transaction_date) FROM purchases)) > 180) AS BIGINT)
           AS inactive_buyers
FROM shoppers s LEFT JOIN p ON s.customer_id = p.customer_id GROUP BY s.segment
