WITH inv AS (
    SELECT invoice_id, amount_usd,
           row_number() OVER (PARTITION BY invoice_id ORDER BY event_ts, event_id) AS rn
    FROM billing_events
    WHERE event_name = 'invoice_created' AND customer_id IS NOT NULL AND invoice_id IS NOT NULL
), unrec AS (
    SELECT invoice_id FROM payment_events WHERE invoice_id IS NOT NULL GROUP BY invoice_id
    HAVING max(CASE WHEN event_name = 'payment_failed' THEN 1 ELSE 0 END) = 1
       AND max(CASE WHEN event_name = 'payment_succeeded' THEN 1 ELSE 0 END) = 0
), last_fail AS (
    SELECT invoice_id,
           coalesce(CASE WHEN json_valid(raw_payload)
                         THEN nullif(trim(lower(json_extract_string(raw_payload, '$.failure_reason')), ' '), '') END,
                    'unknown') AS failure_reason,
           row_number() OVER (PARTITION BY invoice_id ORDER BY event_ts DESC, event_id DESC) AS rn
    FROM payment_events WHERE invoice_id IS NOT NULL AND event_name = 'payment_failed'
), agg AS (
    SELECT l.failure_reason, count(*) AS n, sum(i.amount_usd) AS amt
    FROM inv i JOIN last_fail l ON i.invoice_id = l.invoice_id AND l.rn = 1
    WHERE i.rn = 1 AND i.invoice_id IN (SELECT invoice_id FROM unrec)
    GROUP BY l.failure_reason
)
SELECT CAST(row_number() OVER (ORDER BY amt DESC NULLS LAST, failure_reason) AS INTEGER) AS rank,
       failure_reason, CAST(n AS BIGINT) AS failed_invoices, CAST(amt AS DECIMAL(22,2)) AS failed_amount_usd,
       CASE WHEN sum(amt) OVER () <> 0 THEN CAST(amt AS DOUBLE) / CAST(sum(amt) OVER () AS DOUBLE) END AS amount_share
FROM agg
