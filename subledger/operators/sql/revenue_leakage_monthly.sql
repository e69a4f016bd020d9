WITH created AS (
    SELECT invoice_id, CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month, upper(plan_id) AS plan_id,
           coalesce(amount_usd, 0) AS usd,
           CASE WHEN json_valid(raw_payload) THEN json_extract(raw_payload, '$.refund_flag')::VARCHAR IN ('1', '1.0')
                OR json_extract(raw_payload, '$.chargeback_flag')::VARCHAR IN ('1', '1.0') END AS returned
    FROM billing_events WHERE event_name = 'invoice_created' AND invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY event_ts, event_id) = 1
), fates AS (
    SELECT c.*, (SELECT CASE WHEN count(*) FILTER (event_name = 'payment_succeeded') = 0
                             THEN CASE WHEN count(*) FILTER (event_name = 'payment_failed') > 0 THEN 'lost' ELSE 'open' END
                             WHEN min(attempt_number) FILTER (event_name = 'payment_succeeded') <= 1 THEN 'first' ELSE 'retried' END
                 FROM payment_events p WHERE p.invoice_id = c.invoice_id) AS fate
    FROM created c
)
SELECT month, plan_id, CAST(sum(usd) AS DECIMAL(22,2)) AS billed_usd,
       CAST(coalesce(sum(usd) FILTER (fate = 'first'), 0) AS DECIMAL(22,2)) AS first_try_usd,
       CAST(coalesce(sum(usd) FILTER (fate = 'retried'), 0) AS DECIMAL(22,2)) AS retried_usd,
       CAST(coalesce(sum(usd) FILTER (fate = 'lost'), 0) AS DECIMAL(22,2)) AS lost_usd,
       CAST(coalesce(sum(usd) FILTER (fate = 'open'), 0) AS DECIMAL(22,2)) AS open_usd,
       CAST(coalesce(sum(usd) FILTER (fate IN ('first', 'retried') AND returned), 0) AS DECIMAL(22,2)) AS returned_usd
FROM fates GROUP BY ALL
