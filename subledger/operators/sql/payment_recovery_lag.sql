WITH per_inv AS (
    SELECT invoice_id,
           min(CASE WHEN event_name = 'payment_failed' THEN event_ts END) AS first_fail,
           min(CASE WHEN event_name = 'payment_succeeded' THEN event_ts END) AS first_success
    FROM payment_events
    WHERE invoice_id IS NOT NULL AND event_name IN ('payment_succeeded', 'payment_failed')
    GROUP BY invoice_id
), rec AS (
    SELECT invoice_id, CAST(epoch_us(first_success) - epoch_us(first_fail) AS DOUBLE) / 3600000000 AS lag_hours
    FROM per_inv WHERE first_success > first_fail
), inv AS (
    SELECT invoice_id, CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month, upper(plan_id) AS plan_id,
           row_number() OVER (PARTITION BY invoice_id ORDER BY event_ts, event_id) AS rn
    FROM billing_events
    WHERE event_name = 'invoice_created' AND customer_id IS NOT NULL AND invoice_id IS NOT NULL
)
SELECT i.month, i.plan_id, CAST(count(*) AS BIGINT) AS recovered_invoices,
       avg(r.lag_hours) AS avg_lag_hours, max(r.lag_hours) AS max_lag_hours
FROM rec r LEFT JOIN (SELECT * FROM inv WHERE rn = 1) i ON r.invoice_id = i.invoice_id
GROUP BY i.month, i.plan_id
