-- Headcount and mean years of experience per department, as of today's UTC date.
SELECT department, CAST(count(*) AS BIGINT) AS employees, CAST(count(joining_date) AS BIGINT) AS dated,
       avg(date_diff('day', joining_date, CAST(timezone('UTC', now()) AS DATE)) / 365.0) AS mean_years
FROM staff GROUP BY department
