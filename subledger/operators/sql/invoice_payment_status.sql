WITH inv AS (
    SELECT invoice_id, event_ts, event_id, upper(plan_id) AS plan_id, amount_usd,
           row_number() OVER (PARTITION BY invoice_id ORDER BY event_ts, event_id) AS rn,
           count(*) OVER (PARTITION BY invoice_id) AS n
    FROM billing_events
    WHERE event_name = 'invoice_created' AND customer_id IS NOT NULL AND invoice_id IS NOT NULL
), first_inv AS (
    SELECT invoice_id, CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS invoice_month, plan_id, amount_usd, n FROM inv WHERE rn = 1
), pay AS (
    SELECT invoice_id,
           max(CASE WHEN event_name = 'payment_succeeded' THEN 1 ELSE 0 END) AS s,
           max(CASE WHEN event_name = 'payment_failed' THEN 1 ELSE 0 END) AS f,
           max(CASE WHEN event_name = 'payment_attempted' THEN attempt_number END) AS ma
    FROM payment_events WHERE invoice_id IS NOT NULL GROUP BY invoice_id
)
SELECT coalesce(i.invoice_id, p.invoice_id) AS invoice_id, i.invoice_month, i.plan_id, i.amount_usd,
       CAST(coalesce(i.n, 0) AS BIGINT) AS invoice_created_rows,
       CAST(coalesce(p.s, 0) AS INTEGER) AS has_success, CAST(coalesce(p.f, 0) AS INTEGER) AS has_failure,
       CAST(p.ma AS INTEGER) AS max_attempt,
       CASE WHEN coalesce(p.s, 0) = 1 AND coalesce(p.f, 0) = 1 THEN 'recovered'
            WHEN coalesce(p.s, 0) = 1 THEN 'paid' WHEN coalesce(p.f, 0) = 1 THEN 'failed' ELSE 'open' END AS status
FROM first_inv i FULL OUTER JOIN pay p ON i.invoice_id = p.invoice_id
