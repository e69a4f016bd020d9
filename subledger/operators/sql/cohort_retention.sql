WITH inv AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month
    FROM billing_events WHERE event_name = 'invoice_created' AND customer_id IS NOT NULL
), cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM inv GROUP BY customer_id),
sized AS (SELECT cohort_month, count(*) AS n FROM cohorts GROUP BY cohort_month),
kept AS (
    SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, i.month) AS INTEGER) AS months_since,
           count(*) AS r
    FROM inv i JOIN cohorts c USING (customer_id) GROUP BY ALL
)
SELECT k.cohort_month, k.months_since, CAST(s.n AS BIGINT) AS cohort_customers,
       CAST(k.r AS BIGINT) AS retained_customers, CAST(k.r AS DOUBLE) / s.n AS retention_rate
FROM kept k JOIN sized s USING (cohort_month)
