-- Years of experience of each employee as of today's UTC date.
SELECT *, date_diff('day', joining_date, CAST(timezone('UTC', now()) AS DATE)) / 365.0 AS years_of_experience FROM staff
