WITH s AS (
    SELECT *, CASE WHEN lower(final_status) IN ('succeeded', 'failed') THEN lower(final_status) ELSE 'succeeded' END AS st
    FROM base_invoices_payments
)
SELECT invoice_id, subscription_id, customer_id, invoice_date, plan_id, country, channel,
       CAST(amount_usd AS DECIMAL(12,2)) AS amount_usd,
       CAST(least(greatest(coalesce(attempts, 1), 1), 4) AS INTEGER) AS attempts, st AS final_status,
       CASE WHEN st = 'failed' THEN coalesce(failure_reason, 'unknown') END AS failure_reason,
       CAST(CASE WHEN st = 'failed' THEN 0 ELSE coalesce(refund_flag, 0) END AS INTEGER) AS refund_flag,
       CAST(CASE WHEN st = 'failed' THEN 0 ELSE coalesce(chargeback_flag, 0) END AS INTEGER) AS chargeback_flag
FROM s
