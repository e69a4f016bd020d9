SELECT event_id, event_ts, event_name, event_version, source_system, environment, customer_id,
       user_id, session_id, feature_name, feature_action, lower(channel) AS channel,
       lower(device) AS device, upper(country) AS country, raw_payload
FROM product_events
WHERE customer_id IS NOT NULL
