WITH inv AS (
    SELECT invoice_id, event_ts, upper(plan_id) AS plan_id, amount_usd,
           row_number() OVER (PARTITION BY invoice_id ORDER BY event_ts, event_id) AS rn
    FROM billing_events
    WHERE event_name = 'invoice_created' AND customer_id IS NOT NULL AND invoice_id IS NOT NULL
), unrec AS (
    SELECT invoice_id FROM payment_events WHERE invoice_id IS NOT NULL GROUP BY invoice_id
    HAVING max(CASE WHEN event_name = 'payment_failed' THEN 1 ELSE 0 END) = 1
       AND max(CASE WHEN event_name = 'payment_succeeded' THEN 1 ELSE 0 END) = 0
)
SELECT CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month, plan_id, CAST(count(*) AS BIGINT) AS failed_invoices,
       CAST(sum(amount_usd) AS DECIMAL(22,2)) AS failed_amount_usd,
       CAST(sum(amount_usd) AS DECIMAL(22,2)) AS recoverable_usd
FROM inv WHERE rn = 1 AND invoice_id IN (SELECT invoice_id FROM unrec)
GROUP BY ALL
