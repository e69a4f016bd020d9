WITH m AS (SELECT * FROM mart_payment_reliability)
SELECT month, failure_rate_pct, avg_attempts,
       failure_rate_pct - lag(failure_rate_pct) OVER (ORDER BY month) AS failure_rate_change,
       CAST(avg_attempts - lag(avg_attempts) OVER (ORDER BY month) AS DECIMAL(11,2)) AS avg_attempts_change
FROM m
