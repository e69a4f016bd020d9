WITH g AS (
SELECT 'billing' AS log, event_id, ingested_ts,
       count(*) OVER (PARTITION BY event_ts, event_name, event_version, source_system, environment, customer_id, user_id, subscription_id, invoice_id, plan_id, old_plan_id, new_plan_id, amount_usd, raw_payload) AS copies,
       row_number() OVER (PARTITION BY event_ts, event_name, event_version, source_system, environment, customer_id, user_id, subscription_id, invoice_id, plan_id, old_plan_id, new_plan_id, amount_usd, raw_payload ORDER BY ingested_ts, event_id) AS rn,
       min(ingested_ts) OVER (PARTITION BY event_ts, event_name, event_version, source_system, environment, customer_id, user_id, subscription_id, invoice_id, plan_id, old_plan_id, new_plan_id, amount_usd, raw_payload) AS first_ingested_ts,
       max(ingested_ts) OVER (PARTITION BY event_ts, event_name, event_version, source_system, environment, customer_id, user_id, subscription_id, invoice_id, plan_id, old_plan_id, new_plan_id, amount_usd, raw_payload) AS last_ingested_ts
FROM billing_events
UNION ALL
SELECT 'payment' AS log, event_id, ingested_ts,
       count(*) OVER (PARTITION BY event_ts, event_name, event_version, source_system, environment, customer_id, user_id, invoice_id, payment_id, attempt_number, amount_usd, status, failure_reason, raw_payload) AS copies,
       row_number() OVER (PARTITION BY event_ts, event_name, event_version, source_system, environment, customer_id, user_id, invoice_id, payment_id, attempt_number, amount_usd, status, failure_reason, raw_payload ORDER BY ingested_ts, event_id) AS rn,
       min(ingested_ts) OVER (PARTITION BY event_ts, event_name, event_version, source_system, environment, customer_id, user_id, invoice_id, payment_id, attempt_number, amount_usd, status, failure_reason, raw_payload) AS first_ingested_ts,
       max(ingested_ts) OVER (PARTITION BY event_ts, event_name, event_version, source_system, environment, customer_id, user_id, invoice_id, payment_id, attempt_number, amount_usd, status, failure_reason, raw_payload) AS last_ingested_ts
FROM payment_events
UNION ALL
SELECT 'product' AS log, event_id, ingested_ts,
       count(*) OVER (PARTITION BY event_ts, event_name, event_version, source_system, environment, customer_id, user_id, session_id, feature_name, feature_action, channel, device, country, raw_payload) AS copies,
       row_number() OVER (PARTITION BY event_ts, event_name, event_version, source_system, environment, customer_id, user_id, session_id, feature_name, feature_action, channel, device, country, raw_payload ORDER BY ingested_ts, event_id) AS rn,
       min(ingested_ts) OVER (PARTITION BY event_ts, event_name, event_version, source_system, environment, customer_id, user_id, session_id, feature_name, feature_action, channel, device, country, raw_payload) AS first_ingested_ts,
       max(ingested_ts) OVER (PARTITION BY event_ts, event_name, event_version, source_system, environment, customer_id, user_id, session_id, feature_name, feature_action, channel, device, country, raw_payload) AS last_ingested_ts
FROM product_events
)
SELECT log, event_id AS kept_event_id, CAST(copies AS BIGINT) AS copies, first_ingested_ts, last_ingested_ts
FROM g WHERE rn = 1 AND copies >= 2
