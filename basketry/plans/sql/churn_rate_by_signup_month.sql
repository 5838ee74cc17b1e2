-- Share of known buyers who churned, per month of profile signup.
WITH l AS (
  SELECT customer_id, max(transaction_date) AS last FROM purchases GROUP BY customer_id
)
SELECT CAST(year(s.signup_date) AS INTEGER) AS signup_year, CAST(month(s.signup_date) AS INTEGER) AS signup_month,
       CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE l.last < (SELECT max(transaction_date) FROM purchases) - INTERVAL 365 DAY) AS BIGINT) AS churned,
       CAST(count(*) FILTER (WHERE l.last < (SELECT max(transaction_date) FROM purchases) - INTERVAL 365 DAY) AS DOUBLE)
           / count(*) AS churn_rate
FROM l JOIN shoppers s ON l.customer_id = s.customer_id
WHERE l.last IS NOT NULL GROUP BY 1, 2
