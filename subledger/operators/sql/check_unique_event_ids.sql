SELECT 'stg_billing_events' AS model, event_id, CAST(count(*) AS BIGINT) AS cnt
FROM {{stg_billing_events}} WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'stg_payment_events', event_id, count(*)
FROM {{stg_payment_events}} WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'stg_product_events', event_id, count(*)
FROM {{stg_product_events}} WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
