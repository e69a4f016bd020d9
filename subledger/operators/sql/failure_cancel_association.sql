WITH g AS (
    SELECT failed_invoices > 0 AS had_failure, has_cancel_intent = 1 AS had_cancel, count(*) AS n
    FROM mart_customer_360 GROUP BY ALL
)
SELECT had_failure, had_cancel, CAST(n AS BIGINT) AS customer_months,
       CAST(sum(CASE WHEN had_cancel THEN n ELSE 0 END) OVER (PARTITION BY had_failure) AS DOUBLE)
           / sum(n) OVER (PARTITION BY had_failure) AS cancel_rate
FROM g
