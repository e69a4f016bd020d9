SELECT event_id, event_ts, event_name, event_version, source_system, environment, customer_id,
       subscription_id, invoice_id, upper(plan_id) AS plan_id,
       CAST(amount_usd AS DECIMAL(12,2)) AS amount_usd, raw_payload
FROM billing_events
WHERE customer_id IS NOT NULL
