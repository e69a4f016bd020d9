WITH att AS (
    SELECT invoice_id, event_ts, status,
           row_number() OVER (PARTITION BY invoice_id ORDER BY attempt_number, event_ts, event_id) AS rn
    FROM payment_events WHERE invoice_id IS NOT NULL AND event_name = 'payment_attempted'
), paid AS (
    SELECT DISTINCT invoice_id FROM payment_events WHERE invoice_id IS NOT NULL AND event_name = 'payment_succeeded'
), f AS (
    SELECT CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month, trim(lower(status), ' ') = 'failed' AS ff,
           invoice_id IN (SELECT invoice_id FROM paid) AS p
    FROM att WHERE rn = 1
)
SELECT month, CAST(count(*) AS BIGINT) AS invoices_attempted,
       CAST(count(*) FILTER (WHERE ff) AS BIGINT) AS first_attempt_failed,
       CAST(count(*) FILTER (WHERE ff AND p) AS BIGINT) AS rescued_by_retry,
       CASE WHEN count(*) FILTER (WHERE ff) > 0
            THEN CAST(count(*) FILTER (WHERE ff AND p) AS DOUBLE) / count(*) FILTER (WHERE ff) END AS masked_share
FROM f GROUP BY month
