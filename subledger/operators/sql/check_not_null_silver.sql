WITH b AS ({{stg_billing_events}}), p AS ({{stg_payment_events}}), u AS ({{stg_product_events}})
SELECT 'stg_billing_events' AS model, 'event_id' AS column_name, event_id FROM b WHERE event_id IS NULL
UNION ALL SELECT 'stg_billing_events', 'event_name', event_id FROM b WHERE event_name IS NULL
UNION ALL SELECT 'stg_billing_events', 'customer_id', event_id FROM b WHERE customer_id IS NULL
UNION ALL SELECT 'stg_payment_events', 'event_id', event_id FROM p WHERE event_id IS NULL
UNION ALL SELECT 'stg_payment_events', 'invoice_id', event_id FROM p WHERE invoice_id IS NULL
UNION ALL SELECT 'stg_payment_events', 'attempt_number', event_id FROM p WHERE attempt_number IS NULL
UNION ALL SELECT 'stg_product_events', 'event_id', event_id FROM u WHERE event_id IS NULL
UNION ALL SELECT 'stg_product_events', 'user_id', event_id FROM u WHERE user_id IS NULL
