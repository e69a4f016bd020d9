SELECT event_id, event_ts, event_name, event_version, source_system, environment, customer_id,
       invoice_id, payment_id, CAST(attempt_number AS INTEGER) AS attempt_number,
       CAST(amount_usd AS DECIMAL(12,2)) AS amount_usd, lower(status) AS status,
       nullif(failure_reason, '') AS failure_reason, raw_payload
FROM payment_events
WHERE invoice_id IS NOT NULL
